"""Count reports, top-k and the decode quality report."""

from __future__ import annotations

import datetime

from guichet.functions import decode, enrich, timeparse
from guichet.operators import reports
from tests.fixtures import DIRTY_PAYLOADS, envelope_rows, messages


def _as_dict(df, key):
    return {row[key]: row["nb_tickets"] for row in df.collect()}


def _dirty(spark):
    return messages(spark, envelope_rows(DIRTY_PAYLOADS))


def test_reports_of_dirty_payloads(spark):
    tickets = decode.flatten_ticket(_dirty(spark))
    enriched = timeparse.ticket_day(enrich.enrich_tickets(_dirty(spark)))
    assert _as_dict(reports.tickets_by_type(tickets), "type_demande") == {
        None: 4, "compte": 2, "technique": 1, "facturation": 1, "Technique": 1, "5": 1,
    }
    assert _as_dict(reports.tickets_by_priority(tickets), "priorite") == {None: 6, "haute": 2, "basse": 1, "critique": 1}
    assert _as_dict(reports.tickets_by_team(enriched), "equipe_support") == {
        "Equipe Generale": 6, "Equipe Compte": 2, "Equipe Technique": 1, "Equipe Facturation": 1,
    }
    assert _as_dict(reports.tickets_by_day(enriched), "jour") == {
        None: 6, datetime.date(2026, 3, 20): 2, datetime.date(2026, 3, 21): 2,
    }
    top = [(r.client_id, r.nb_tickets) for r in reports.top_clients(tickets).collect()]
    assert top == [(None, 4), (1000, 2), (1001, 2), (1002, 1), (1003, 1)]


def test_reports_sum_to_message_count(spark):
    rows = envelope_rows(DIRTY_PAYLOADS) + envelope_rows(DIRTY_PAYLOADS[:3], partition=2)
    enriched = timeparse.ticket_day(enrich.enrich_tickets(messages(spark, rows)))
    for report in (
        reports.tickets_by_type(enriched),
        reports.tickets_by_priority(enriched),
        reports.tickets_by_team(enriched),
        reports.tickets_by_day(enriched),
        reports.tickets_by_client(enriched),
    ):
        assert sum(r.nb_tickets for r in report.collect()) == len(rows)


def test_top_clients_ties_by_client_id_with_null_last(spark):
    counts = spark.createDataFrame(
        [(None, 5), (30, 5), (10, 5), (20, 7), (40, 1), (50, 5)], "client_id int, nb_tickets bigint"
    )
    got = [(r.client_id, r.nb_tickets) for r in reports.top_clients(counts, k=4).collect()]
    assert got == [(20, 7), (10, 5), (30, 5), (50, 5)]
    all_rows = [(r.client_id, r.nb_tickets) for r in reports.top_clients(counts, k=10).collect()]
    assert all_rows[-2:] == [(None, 5), (40, 1)]


def test_top_clients_plans_a_per_task_top_k(spark):
    plan = reports.top_clients(decode.flatten_ticket(_dirty(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan


def test_no_python_udf_in_enrichment(spark):
    plan = enrich.enrich_tickets(_dirty(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_decode_quality_report(spark):
    rows = envelope_rows(DIRTY_PAYLOADS + ['{"ticket_id":9,"client_id":1005}', '{"created_at":""}', "{}"])
    snapshot = messages(spark, rows)
    decoded = timeparse.parse_created_at(_with_value(snapshot))
    got = _as_dict_category(reports.decode_quality_report(decoded))
    assert got == {"null_payload": 1, "undecoded": 4, "no_created_at": 1, "bad_created_at": 3, "ok": 4}


def _with_value(snapshot):
    from pyspark.sql import functions as F

    data = decode.ticket_struct(decode.payload_text(F.col("value"))).alias("data")
    return snapshot.select("value", data).select("value", "data.*")


def _as_dict_category(df):
    return {row.category: row.nb_messages for row in df.collect()}


def test_decode_quality_report_lists_every_category_on_empty_input(spark):
    decoded = timeparse.parse_created_at(_with_value(messages(spark, [])))
    got = _as_dict_category(reports.decode_quality_report(decoded))
    assert got == {"null_payload": 0, "undecoded": 0, "no_created_at": 0, "bad_created_at": 0, "ok": 0}


def test_report_counts_match_single_reports(spark):
    enriched = timeparse.ticket_day(enrich.enrich_tickets(_dirty(spark)))
    split = reports.split_reports(reports.report_counts(enriched))
    assert _as_dict(split["tickets_by_type"], "type_demande") == _as_dict(reports.tickets_by_type(enriched), "type_demande")
    assert _as_dict(split["tickets_by_day"], "jour") == _as_dict(reports.tickets_by_day(enriched), "jour")
    assert [tuple(r) for r in split["top_clients"].collect()] == [tuple(r) for r in reports.top_clients(enriched).collect()]
    assert split["tickets_by_day"].schema["jour"].dataType.typeName() == "date"
    assert split["top_clients"].schema["client_id"].dataType.typeName() == "integer"


def test_empty_input_gives_empty_reports(spark):
    enriched = timeparse.ticket_day(enrich.enrich_tickets(messages(spark, [])))
    assert reports.tickets_by_type(enriched).count() == 0
    assert reports.top_clients(enriched).count() == 0


def test_preview_returns_n_whole_rows(spark):
    long_text = "x" * 5000
    payloads = [f'{{"ticket_id":{i},"demande":"{long_text}"}}' for i in range(30)]
    preview = reports.ticket_preview(enrich.enrich_tickets(messages(spark, envelope_rows(payloads))), show=False)
    rows = preview.collect()
    assert len(rows) == 20
    assert len({r.ticket_id for r in rows}) == 20
    assert all(len(r.demande) == 5000 for r in rows)


def test_offset_gaps_counts_missing_offsets(spark):
    rows = envelope_rows(["{}"] * 3, partition=0, first_offset=10) + envelope_rows(["{}"] * 2, partition=1, first_offset=5)
    rows += envelope_rows(["{}"], partition=0, first_offset=20)
    got = {r.partition: (r.first_offset, r.last_offset, r.nb_messages, r.missing) for r in reports.offset_gaps(messages(spark, rows)).collect()}
    assert got == {0: (10, 20, 4, 7), 1: (5, 6, 2, 0)}


def test_arrival_lag_classes(spark):
    import datetime as dt

    sent = dt.datetime(2026, 3, 20, 12, 0, tzinfo=dt.timezone.utc)
    created = [None, sent + dt.timedelta(hours=1), sent - dt.timedelta(minutes=5), sent - dt.timedelta(hours=3),
               sent - dt.timedelta(days=2), sent - dt.timedelta(days=10)]
    df = spark.createDataFrame([(sent, c) for c in created], "timestamp timestamp, created_at_ts timestamp")
    got = {r.lag_class: r.nb_messages for r in reports.arrival_lag_report(df).collect()}
    assert got == {"unparsed": 1, "sent_before_created": 1, "within_1h": 1, "within_1d": 1, "within_7d": 1, "later": 1}


def test_a_client_with_a_third_of_all_tickets(spark):
    hot = '{"ticket_id":1,"client_id":4817,"created_at":"2026-09-01T10:00:00","type_demande":"technique","priorite":"haute"}'
    others = [
        f'{{"ticket_id":{i},"client_id":{1000 + i},"created_at":"2026-09-0{1 + i % 5}T10:00:00","type_demande":"compte","priorite":"basse"}}'
        for i in range(200)
    ]
    rows = envelope_rows([hot] * 100 + others, partition=0) + envelope_rows(others[:100], partition=1)
    enriched = timeparse.ticket_day(enrich.enrich_tickets(messages(spark, rows).repartition(8)))
    top = reports.top_clients(enriched).collect()
    assert (top[0].client_id, top[0].nb_tickets) == (4817, 100)
    assert sum(r.nb_tickets for r in reports.tickets_by_client(enriched).collect()) == len(rows)
    by_team_day = reports.tickets_by_day_and_team(enriched)
    assert sum(r.nb_tickets for r in by_team_day.collect()) == len(rows)
    plan = reports.tickets_by_client(enriched)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_stacked_reports_have_text_keys(spark):
    import datetime as dt

    import pytest

    by_day = spark.createDataFrame([(dt.date(2026, 3, 20), 2), (None, 1)], "jour date, nb_tickets bigint")
    top = spark.createDataFrame([(1000, 5)], "client_id int, nb_tickets bigint")
    stacked = reports.stack_reports({"tickets_by_day": by_day, "top_clients": top}, names=("tickets_by_day", "top_clients"))
    assert stacked.columns == ["report", "key", "nb_tickets"]
    assert sorted(map(tuple, stacked.collect()), key=str) == sorted(
        [("tickets_by_day", "2026-03-20", 2), ("tickets_by_day", None, 1), ("top_clients", "1000", 5)], key=str
    )
    with pytest.raises(ValueError):
        reports.stack_reports({}, names=())
