"""Standalone jobs for inspecting the output of each leaderboard pipeline step."""
