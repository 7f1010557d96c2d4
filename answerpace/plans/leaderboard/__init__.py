"""Answer-speed leaderboard jobs: read catalog tables or XML dumps, write tables or text reports."""
