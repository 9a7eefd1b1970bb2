"""Structured Streaming versions of the daily jobs.

Sources are file streams (new Parquet or text files as they land).  Every
query keeps its progress and state in a checkpoint folder, so a restart
resumes without losing or repeating input.  Aggregates are emitted in update
mode to idempotent per-batch changelogs (see ``changelog``); custom per-key
logic uses ``applyInPandasWithState`` with bounded state.
"""
