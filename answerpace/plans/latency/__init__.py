"""Per-user and site-wide statistics on accepted-answer latency, beyond the mean."""
