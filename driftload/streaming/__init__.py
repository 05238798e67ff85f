"""Structured Streaming ingest: stamped appends and latest-version maintenance."""

from .append import checkpoint_path, source_stream, stream_append
from .latest import merge_latest, stream_latest, stream_latest_counted

__all__ = [
    "checkpoint_path",
    "merge_latest",
    "source_stream",
    "stream_append",
    "stream_latest",
    "stream_latest_counted",
]
