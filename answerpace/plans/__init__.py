"""Batch jobs, grouped by purpose.

Each module exposes its logic as functions that take DataFrames and paths. Functions decorated with
``@job`` run that logic on a directory of the site's tables. Jobs that write their own tables or
files accept a new output ``folder`` and default to scratch space.
"""
