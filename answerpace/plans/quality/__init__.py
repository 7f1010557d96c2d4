"""Data quality checks for issues that would otherwise silently affect the leaderboard."""
