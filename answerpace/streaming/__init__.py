"""Structured Streaming jobs.

Each job is a class that keeps its checkpoints and tables in its own folder. ``start`` takes any
streaming DataFrame with the required columns and ``read`` returns the current result. Restarting a
job on the same folder resumes it from its checkpoints with exactly-once semantics.

Functions decorated with ``@job`` replay a stored table through a job in several batches, stopping
the job after each one.
"""
