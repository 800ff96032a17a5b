"""Decoding of payloads: one row per message, never an error."""

from __future__ import annotations

from guichet.functions import decode, enrich
from tests.fixtures import DIRTY_PAYLOADS, envelope_rows, messages


def test_payload_to_text_keeps_bytes_as_text(spark):
    rows = envelope_rows(['{"demande":"caf\\u00e9 é 😡  "}', "  padded\t", None])
    texts = [r.json_value for r in decode.payload_to_text(messages(spark, rows)).collect()]
    assert texts == ['{"demande":"caf\\u00e9 é 😡  "}', "  padded\t", None]


def test_flatten_dirty_payloads(spark):
    got = [tuple(r) for r in decode.flatten_ticket(messages(spark, envelope_rows(DIRTY_PAYLOADS))).collect()]
    assert len(got) == len(DIRTY_PAYLOADS)
    assert got[0] == (1, 1000, "2026-03-20T10:15:30.123456", "Problème", "technique", "haute")
    assert got[1] == (1, 1000, "2026-03-20T23:59:59", None, "facturation", "basse")
    assert got[2] == (3, 1001, "2026-03-20T23:30:00-02:00", None, "compte", "critique")
    assert got[3] == (4, 1001, "2026-02-30T00:00:00", None, "Technique", "haute")
    assert got[4] == (None, 1002, "20/03/2026", None, "compte", None)
    assert got[5] == (None, 1003, "2026-03-21", None, "5", None)
    for row in got[6:]:
        assert row == (None,) * 6


def test_non_object_payloads_give_six_nulls(spark):
    payloads = ['[{"ticket_id":1}]', "[]", "{}", "5", '"text"', "", "   ", '{"ticket_id":1.5,"client_id":true}']
    got = [tuple(r) for r in decode.flatten_ticket(messages(spark, envelope_rows(payloads))).collect()]
    assert got == [(None,) * 6] * len(payloads)


def test_parse_ticket_json_struct(spark):
    rows = decode.parse_ticket_json(messages(spark, envelope_rows(DIRTY_PAYLOADS))).collect()
    assert rows[0].data.ticket_id == 1 and rows[0].data.demande == "Problème"
    assert rows[-1].data is None
    assert all(r.data is None or all(v is None for v in r.data) for r in rows[6:])


def test_enrich_keeps_one_row_per_message(spark):
    rows = envelope_rows(DIRTY_PAYLOADS) + envelope_rows(DIRTY_PAYLOADS, partition=1)
    enriched = enrich.enrich_tickets(messages(spark, rows))
    assert enriched.columns == [
        "ticket_id", "client_id", "created_at", "demande", "type_demande", "priorite", "created_at_ts", "equipe_support",
    ]
    assert enriched.count() == len(rows)
    compact = enrich.enrich_tickets_compact(messages(spark, rows))
    assert compact.columns[-2:] == ["created_ts", "support_team"]


def test_payloads_that_are_not_exactly_one_json_object(spark):
    # Deliberately malformed payloads.
    cases = ["{'ticket_id': 7}", '{"ticket_id": 7} trailing', '{"ticket_id":1} {"ticket_id":2}', '{"ticket_id":1} junk}', """{"ticket_id":7,'client_id':5}"""]
    cases += ['{"ticket_id":1},{"ticket_id":2}', '{"ticket_id":1}]', '{"ticket_id":1}],[{"ticket_id":2}', '{"ticket_id":1},', '{"ticket_id":1,"priorite":NaN}', "null"]
    rows = spark.createDataFrame([(c.encode(),) for c in [*cases, ' {"ticket_id": 7}\n']], "value binary").coalesce(1)
    assert [tuple(r) for r in decode.flatten_ticket(rows).collect()] == [(None,) * 6] * len(cases) + [(7, *[None] * 5)]
