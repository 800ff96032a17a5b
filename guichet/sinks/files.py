"""File exports. Each one replaces its target folder and raises on failure.

Spark writes one part file per task, in parallel; nothing is gathered on the
driver. A failed write raises the writer's error to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from guichet.sources.files import CSV_OPTIONS, JSON_OPTIONS


def export_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def export_jsonl(df: DataFrame, path: str, write_null_fields: bool = False) -> None:
    """Replace ``path`` with ``df`` as JSON Lines, UTF-8, non-ASCII unescaped.

    A null field is left out of its object unless ``write_null_fields``.
    """
    writer = df.write.mode("overwrite").options(**JSON_OPTIONS)
    writer.option("ignoreNullFields", str(not write_null_fields).lower()).json(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV, each file starting with a header line.

    Values holding the separator, quotes or line breaks are quoted, and
    leading and trailing spaces are kept, so every value survives whole.
    Null is written as an empty field.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
