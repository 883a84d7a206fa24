"""Structured Streaming jobs over files landing in a folder."""

from cardwise.streaming.loads import (
    latest_totals,
    stream_dedup,
    stream_hourly_totals,
    stream_incremental_load,
    stream_scores,
)

__all__ = ["latest_totals", "stream_dedup", "stream_hourly_totals", "stream_incremental_load",
           "stream_scores"]
