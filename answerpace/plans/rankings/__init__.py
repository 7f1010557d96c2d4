"""Leaderboard variants: ranks, top-N lists and smoothed scores."""
