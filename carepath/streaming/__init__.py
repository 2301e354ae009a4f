"""Structured Streaming upkeep of the cohort and of last lab values.

Results are versioned tables: each micro-batch writes only the rows it changed, as a new version (the
batch id). ``read_result`` returns the newest rows of every key.
"""

from carepath.streaming.snapshots import compact, read_result

__all__ = ["compact", "read_result"]
