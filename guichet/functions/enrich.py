"""Decoded and enriched ticket tables, built in one projection over the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guichet.functions.decode import flatten_ticket, payload_text, ticket_struct
from guichet.functions.routing import route_team, route_team_compact
from guichet.functions.timeparse import parse_created_at


def enrich_tickets(messages: DataFrame) -> DataFrame:
    """Decoded fields, ``created_at_ts`` and the four-way ``equipe_support``.

    One row per message: retries, undecodable payloads and bad dates stay.
    """
    return route_team(parse_created_at(flatten_ticket(messages)))


def enrich_tickets_compact(messages: DataFrame) -> DataFrame:
    """Decoded fields, ``created_ts`` and the three-way ``support_team``.

    Columns are in the order of the database table ``tickets_enriched``.
    """
    return route_team_compact(parse_created_at(flatten_ticket(messages), out="created_ts"))


def decode_with_payload(messages: DataFrame) -> DataFrame:
    """``value``, the six ticket fields and ``created_at_ts``: what decode checks need."""
    data = ticket_struct(payload_text(F.col("value"))).alias("data")
    return parse_created_at(messages.select("value", data).select("value", "data.*"))
