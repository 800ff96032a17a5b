"""Readers of exported tickets and reports, always with a known schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from guichet.sources.paths import path_exists

# CSV layout shared by the writer in ``guichet.sinks.files``: RFC 4180 quoting
# (a quote inside a value is doubled), values may span lines, spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def _require(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"export not found: {path}")


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row of a Parquet export, with the stored names and types.

    A missing path is an error, never an empty result.
    """
    _require(spark, path)
    return spark.read.parquet(path)


def jsonl_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A JSON Lines export read with an explicit schema; a field left out reads as null."""
    _require(spark, path)
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A CSV export with a header line, read with an explicit schema.

    CSV cannot tell empty text from null, so both read back as null.
    """
    _require(spark, path)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
