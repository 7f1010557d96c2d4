"""Bounded-size summaries, sampling and confidence intervals."""
