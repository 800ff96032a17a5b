"""Small topics built by the tests, with the message envelope."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from guichet.functions.schema import ENVELOPE_SCHEMA

TOPIC = "client_tickets"

# Ticket payloads made up for the tests, clean and deliberately malformed.
DIRTY_PAYLOADS: list[str | None] = [
    '{"ticket_id":1,"client_id":1000,"created_at":"2026-03-20T10:15:30.123456","demande":"Probl\\u00e8me","type_demande":"technique","priorite":"haute"}',
    '{"ticket_id":1,"client_id":1000,"created_at":"2026-03-20T23:59:59","type_demande":"facturation","priorite":"basse"}',
    '{"ticket_id":3,"client_id":1001,"created_at":"2026-03-20T23:30:00-02:00","type_demande":"compte","priorite":"critique","extra":1}',
    '{"ticket_id":4,"client_id":1001,"created_at":"2026-02-30T00:00:00","type_demande":"Technique","priorite":"haute"}',
    '{"ticket_id":"5","client_id":1002,"created_at":"20/03/2026","type_demande":"compte"}',
    '{"ticket_id":3000000000,"client_id":1003,"created_at":"2026-03-21","type_demande":5}',
    '{"TICKET_ID":7}',
    '{"ticket_id":8,"client_id":1004',
    "not json",
    None,
]


def envelope_rows(payloads: list[str | None], partition: int = 0, first_offset: int = 100, start: datetime.datetime | None = None) -> list[tuple]:
    """Envelope rows of ``payloads``, at consecutive offsets of one partition."""
    base = start or datetime.datetime(2026, 3, 20, 12, 0, tzinfo=datetime.timezone.utc)
    rows = []
    for i, payload in enumerate(payloads):
        value = None if payload is None else bytearray(payload.encode("utf-8"))
        rows.append((None, value, TOPIC, partition, first_offset + i, base + datetime.timedelta(seconds=i), 0))
    return rows


def messages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def write_topic_part(spark: SparkSession, rows: list[tuple], folder: str) -> None:
    """Add a file of envelope rows to a file-backed topic folder."""
    messages(spark, rows).coalesce(1).write.mode("errorifexists").parquet(folder)
