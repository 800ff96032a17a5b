"""Writers: file exports, database tables and topic publishing."""

from guichet.sinks.files import export_csv, export_jsonl, export_parquet
from guichet.sinks.jdbc import JdbcConnection, jdbc_append, jdbc_overwrite, read_jdbc_table
from guichet.sinks.topic import publish_batch, publish_stream, topic_publish, topic_records

__all__ = [
    "JdbcConnection",
    "export_csv",
    "export_jsonl",
    "export_parquet",
    "jdbc_append",
    "jdbc_overwrite",
    "publish_batch",
    "publish_stream",
    "read_jdbc_table",
    "topic_publish",
    "topic_records",
]
