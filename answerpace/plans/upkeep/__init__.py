"""Incremental table maintenance for new dumps, change logs and late-arriving rows."""
