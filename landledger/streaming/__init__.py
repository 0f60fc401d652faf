"""Structured Streaming jobs over the registry update feed.

The feed is read as a file stream (Parquet files arriving in a folder, in
``received_at`` order).  Progress and operator state live in a checkpoint
folder, so a stopped job restarts where it left off; output tables are
written per micro-batch in an idempotent way, so a batch replayed after a
failure does not apply anything twice.
"""

__all__ = [
]
