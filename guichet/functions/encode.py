"""Ticket rows to JSON payloads, the way the producers send them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.functions.schema import TICKET_FIELDS


def ticket_payload() -> Column:
    """JSON object text of the six ticket fields of each row.

    Ints become JSON numbers and texts JSON strings; ``created_at`` goes in as
    its text, verbatim. Null fields are left out, so a row of six nulls gives
    ``{}``. Non-ASCII characters are written as UTF-8, not escaped.
    """
    fields = [F.col(name) for name in TICKET_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def encode_ticket_json(df: DataFrame, out: str = "value") -> DataFrame:
    """The six ticket fields unchanged, plus ``value``, their JSON payload text."""
    return df.select(*[F.col(name) for name in TICKET_FIELDS], ticket_payload().alias(out))
