"""Column-level building blocks: schemas, decoding, time parsing, routing, encoding."""

from guichet.functions.decode import flatten_ticket, parse_ticket_json, payload_to_text
from guichet.functions.encode import encode_ticket_json, ticket_payload
from guichet.functions.enrich import decode_with_payload, enrich_tickets, enrich_tickets_compact
from guichet.functions.routing import route_team, route_team_compact, team_for
from guichet.functions.schema import ENVELOPE_SCHEMA, TICKET_FIELDS, TICKET_SCHEMA
from guichet.functions.timeparse import (
    created_at_timestamp,
    parse_created_at,
    ticket_day,
    ticket_day_fallback,
    utc_date,
)

__all__ = [
    "ENVELOPE_SCHEMA",
    "TICKET_FIELDS",
    "TICKET_SCHEMA",
    "created_at_timestamp",
    "decode_with_payload",
    "encode_ticket_json",
    "enrich_tickets",
    "enrich_tickets_compact",
    "flatten_ticket",
    "parse_created_at",
    "parse_ticket_json",
    "payload_to_text",
    "route_team",
    "route_team_compact",
    "team_for",
    "ticket_day",
    "ticket_day_fallback",
    "ticket_payload",
    "utc_date",
]
