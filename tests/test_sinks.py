"""Exports: write, read back, compare; overwrite replaces; failures raise."""

from __future__ import annotations

import datetime
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from guichet.functions.schema import ARCHIVE_SCHEMA, TICKET_SCHEMA, report_schema
from guichet.operators.reports import offset_gaps
from guichet.sinks import files as sinks
from guichet.sinks import topic as topic_sink
from guichet.sinks.jdbc import JdbcConnection, jdbc_append, jdbc_overwrite
from guichet.sinks.topic import publish_batch
from guichet.sources import files as sources
from guichet.sources.topic import Topic, topic_snapshot

# Text values made up for the tests: separators, quotes, line breaks, spaces.
AWKWARD_TEXTS = [
    "plain",
    "with, comma",
    'with "quotes"',
    "line\nbreak",
    "  leading and trailing  ",
    "\ttab\t",
    "accents éàü « » and emoji 😡",
    "back\\slash",
    "",
    None,
]


def _archive_rows():
    return [
        (i, 1000 + i, "2026-05-01T10:00:00", text, "technique" if i % 2 else text, "haute", "Equipe Technique")
        for i, text in enumerate(AWKWARD_TEXTS)
    ]


def test_parquet_round_trip_and_overwrite(spark, workdir):
    rows = [
        (1, 1000, "2026-03-20T10:15:30.123456", "é" * 20000, "technique", "haute",
         datetime.datetime(2026, 3, 20, 10, 15, 30, 123456, tzinfo=datetime.timezone.utc), "Equipe Technique"),
        (None, None, None, None, None, None, None, "Equipe Generale"),
    ]
    df = spark.createDataFrame(rows, "ticket_id int, client_id int, created_at string, demande string, "
                               "type_demande string, priorite string, created_at_ts timestamp, equipe_support string")
    target = os.path.join(workdir, "tickets")
    sinks.export_parquet(df, target)
    sinks.export_parquet(df, target)
    back = sources.parquet_scan(spark, target)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_jsonl_omits_null_fields_and_keeps_accents(spark, workdir):
    report = spark.createDataFrame([("haute", 3), (None, 2), ("très urgente 😡", 1), ("", 4)], "priorite string, nb_tickets bigint")
    target = os.path.join(workdir, "by_priority")
    sinks.export_jsonl(report, target)
    sinks.export_jsonl(report, target)
    text = "".join(open(os.path.join(target, f), encoding="utf-8").read() for f in os.listdir(target) if f.endswith(".json"))
    assert "très urgente 😡" in text and "\\u" not in text
    assert '{"nb_tickets":2}' in text
    back = sources.jsonl_scan(spark, target, report_schema("priorite", report.schema["priorite"].dataType))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_jsonl_can_write_null_fields(spark, workdir):
    report = spark.createDataFrame([(None, 2)], "priorite string, nb_tickets bigint")
    target = os.path.join(workdir, "with_nulls")
    sinks.export_jsonl(report, target, write_null_fields=True)
    text = "".join(open(os.path.join(target, f), encoding="utf-8").read() for f in os.listdir(target) if f.endswith(".json"))
    assert '"priorite":null' in text


def test_csv_round_trip_keeps_awkward_values(spark, workdir):
    archive = spark.createDataFrame(_archive_rows(), ARCHIVE_SCHEMA)
    target = os.path.join(workdir, "archive_csv")
    sinks.export_csv(archive, target)
    sinks.export_csv(archive, target)
    back = sources.csv_scan(spark, target, ARCHIVE_SCHEMA)
    want = [tuple(None if v == "" else v for v in row) for row in _archive_rows()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)
    for name in os.listdir(target):
        if name.endswith(".csv"):
            with open(os.path.join(target, name), encoding="utf-8") as handle:
                first = handle.readline().strip()
            assert first == ",".join(ARCHIVE_SCHEMA.fieldNames())


def test_csv_report_with_null_day(spark, workdir):
    report = spark.createDataFrame([(datetime.date(2026, 3, 20), 2), (None, 6)], "jour date, nb_tickets bigint")
    target = os.path.join(workdir, "by_day")
    sinks.export_csv(report, target)
    back = sources.csv_scan(spark, target, "jour date, nb_tickets bigint")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_missing_export_is_an_error(spark, workdir):
    with pytest.raises(FileNotFoundError):
        sources.parquet_scan(spark, os.path.join(workdir, "absent"))
    with pytest.raises(FileNotFoundError):
        sources.jsonl_scan(spark, os.path.join(workdir, "absent"), "a string")


def test_failed_write_raises(spark, workdir):
    blocker = os.path.join(workdir, "a_file")
    with open(blocker, "w") as handle:
        handle.write("not a folder")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(Exception):
        sinks.export_parquet(df, os.path.join(blocker, "child"))


def test_jdbc_write_without_a_driver_raises(spark):
    df = spark.createDataFrame([(1, "a")], "id int, txt string")
    # A made-up connection: no driver accepts this URL, so nothing is contacted.
    conn = JdbcConnection(url="jdbc:nodriver:tickets", user="reader", password="not-a-secret")
    with pytest.raises(Exception):
        jdbc_overwrite(df, conn, "tickets_enriched_batch")
    with pytest.raises(Exception):
        jdbc_append(df, conn, "tickets_enriched")


def test_jdbc_options_carry_caller_credentials():
    conn = JdbcConnection(url="jdbc:example://db/support", user="u", password="p", driver="org.example.Driver", properties={"ssl": "true"})
    assert conn.options() == {"url": "jdbc:example://db/support", "user": "u", "password": "p", "driver": "org.example.Driver", "ssl": "true"}


def test_publishers_at_once_never_repeat_a_position(spark, workdir):
    target = Topic.files("tickets", f"{workdir}/topic")
    tickets = spark.range(0, 60, 1, 3).selectExpr(
        "int(id) as ticket_id", "1 as client_id", "'' as created_at", "'' as demande", "'' as type_demande", "'' as priorite"
    )
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda _: publish_batch(spark, tickets, target).count(), range(6)))
    sent = topic_snapshot(spark, target)
    assert sent.count() == sent.select("partition", "offset").distinct().count() == 360
    assert offset_gaps(sent).where("missing > 0 or first_offset > 0").isEmpty()


def test_publishing_reads_the_topic_at_most_once(spark, workdir, monkeypatch):
    target = Topic.files("tickets", f"{workdir}/topic")
    tickets = spark.createDataFrame([(1, 2, "a", "b", "c", "d")], TICKET_SCHEMA)
    publish_batch(spark, tickets, target)
    monkeypatch.setattr(topic_sink, "topic_snapshot", None)
    publish_batch(spark, tickets, target)
    assert topic_snapshot(spark, target).count() == 2
