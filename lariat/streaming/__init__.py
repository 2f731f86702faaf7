"""Structured Streaming jobs for ingestion, scoring, running statistics and refitting.

Each job stores its checkpoint and tables in its own directory. `start` takes streaming DataFrames
from any source, and `read` returns the current results. Sources may deliver duplicate or arbitrarily
late rows, so no job uses a watermark: rows are deduplicated using keys kept in the state store.
"""
