"""From message payload bytes to ticket columns.

All three steps are plain Catalyst expressions, so they run unchanged on batch
and streaming DataFrames and stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.functions.schema import TICKET_FIELDS, TICKET_SCHEMA

# Payloads are read as the only element of an array that ends in null.
_ONE_TICKET = T.ArrayType(TICKET_SCHEMA)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: Column) -> Column:
    """The payload bytes read as UTF-8 text, unchanged; null stays null."""
    return value.cast("string")


def ticket_struct(text: Column) -> Column:
    """Decode JSON text against the six-field ticket schema.

    Field names match exactly (case counts) and extra fields are ignored. A
    number or object in a text field keeps its JSON text. Text that is not
    exactly one JSON object gives null. Spark's parser stops after the first
    value, so the text is parsed inside an array: anything after the object
    makes the array invalid, longer or shorter. The default PERMISSIVE mode
    never raises: a field of the wrong type becomes null while its siblings
    are kept.
    """
    tickets = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), _ONE_TICKET, _STRICT_JSON)
    return F.when((F.size(tickets) == 2) & tickets[1].isNull(), tickets[0])


def payload_to_text(df: DataFrame, value: str = "value") -> DataFrame:
    """Keep only the payload of each message, as text in ``json_value``."""
    return df.select(payload_text(F.col(value)).alias("json_value"))


def parse_ticket_json(df: DataFrame, value: str = "value") -> DataFrame:
    """One ``data`` struct per message, decoded from its payload."""
    return df.select(ticket_struct(payload_text(F.col(value))).alias("data"))


def flatten_ticket(df: DataFrame, value: str = "value") -> DataFrame:
    """The six ticket fields as flat columns, one row per message.

    A message whose payload does not decode gives a row of six nulls, so the
    row count always equals the message count.
    """
    data = ticket_struct(payload_text(F.col(value))).alias("data")
    return df.select(data).select(*[F.col("data." + name).alias(name) for name in TICKET_FIELDS])
