"""Structured Streaming: the raw ingest stream, stateful stream aggregates and sink helpers."""

from eventlake.streaming.ingest import (
    IngestTarget,
    batch_row_counts,
    run_to_end,
    saved_floors,
    start_ingest,
)
from eventlake.streaming.sinks import checkpoint_resume, micro_batch_sink, skip_empty_batch, trigger_stream

__all__ = [
    "IngestTarget",
    "batch_row_counts",
    "checkpoint_resume",
    "micro_batch_sink",
    "run_to_end",
    "saved_floors",
    "skip_empty_batch",
    "start_ingest",
    "trigger_stream",
]
