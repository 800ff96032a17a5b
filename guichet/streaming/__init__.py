"""Structured Streaming queries over the ticket topic."""

from guichet.streaming.clean_ingest import clean_tickets, quarantined, stream_clean_ingest
from guichet.streaming.queries import (
    await_queries,
    batch_log_schema,
    monitor_counts,
    raw_text,
    read_complete_table,
    running_count_by_type,
    running_decode_quality,
    start_append,
    start_batch_appender,
    start_complete,
    start_ticket_monitor,
    stream_count_by_type,
    stream_decode_quality,
    stream_enriched,
    stream_monitor,
    stream_raw_text,
    stream_to_jdbc,
)

__all__ = [
    "await_queries",
    "batch_log_schema",
    "clean_tickets",
    "monitor_counts",
    "quarantined",
    "raw_text",
    "read_complete_table",
    "running_count_by_type",
    "running_decode_quality",
    "start_append",
    "start_batch_appender",
    "start_complete",
    "start_ticket_monitor",
    "stream_clean_ingest",
    "stream_count_by_type",
    "stream_decode_quality",
    "stream_enriched",
    "stream_monitor",
    "stream_raw_text",
    "stream_to_jdbc",
]
