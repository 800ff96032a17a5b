"""Readers: the ticket topic (batch snapshot, live stream, replay) and exported files."""

from guichet.sources.files import csv_scan, jsonl_scan, parquet_scan
from guichet.sources.paths import finished_table, path_exists, scratch_dir, shared_dir
from guichet.sources.topic import (
    Topic,
    kafka_snapshot_options,
    kafka_start_json,
    kafka_stream_options,
    latest_offsets,
    only_new_messages,
    saved_start_offsets,
    topic_replay,
    topic_snapshot,
    topic_stream,
)

__all__ = [
    "Topic",
    "finished_table",
    "csv_scan",
    "jsonl_scan",
    "kafka_snapshot_options",
    "kafka_start_json",
    "kafka_stream_options",
    "latest_offsets",
    "only_new_messages",
    "parquet_scan",
    "path_exists",
    "saved_start_offsets",
    "scratch_dir",
    "shared_dir",
    "topic_replay",
    "topic_snapshot",
    "topic_stream",
]
