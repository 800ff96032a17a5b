"""Streams over a file-backed topic: start positions, restarts, sinks."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from guichet.functions import decode, enrich
from guichet.operators import reports
from guichet.sources.topic import Topic, topic_replay, topic_stream
from guichet.streaming import queries as streams
from tests.fixtures import TOPIC, envelope_rows, write_topic_part

AVAILABLE_NOW = {"availableNow": True}


def _payload(i: int, kind: str, created_at: str = "2026-03-20T10:00:00") -> str:
    return f'{{"ticket_id":{i},"client_id":{1000 + i % 7},"created_at":"{created_at}","type_demande":"{kind}","priorite":"haute"}}'


def _part(start: int, count: int, partition: int = 0, first_offset: int = 0, late: bool = False):
    kinds = ["technique", "facturation", "compte", "Technique"]
    payloads = [_payload(i, kinds[i % 4], "2020-01-01T00:00:00" if late else "2026-03-20T10:00:00") for i in range(start, start + count)]
    return envelope_rows(payloads, partition=partition, first_offset=first_offset)


def _counts(df):
    return {r.type_demande: r.nb_tickets for r in df.collect()}


def test_stream_monitor_equals_batch_and_resumes(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    topic = Topic.files(TOPIC, topic_dir)
    write_topic_part(spark, _part(0, 40, partition=0, first_offset=0), f"{topic_dir}/p0")
    write_topic_part(spark, _part(40, 30, partition=1, first_offset=0), f"{topic_dir}/p1")
    positions = spark.createDataFrame([(TOPIC, 0, 10), (TOPIC, 1, 0)], "topic string, partition int, start_offset bigint")

    def run_once():
        stream = topic_stream(spark, topic, positions_dir=f"{workdir}/positions", start_offsets=positions, max_files_per_trigger=1)
        running = streams.stream_monitor(stream, f"{workdir}/rows", f"{workdir}/counts", f"{workdir}/checkpoints", trigger=AVAILABLE_NOW)
        streams.await_queries(running)

    run_once()
    # More messages arrive while stopped, one of them created long ago.
    write_topic_part(spark, _part(70, 12, partition=0, first_offset=40, late=True), f"{topic_dir}/p0-more")
    run_once()
    run_once()

    everything = spark.read.schema("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int").option("recursiveFileLookup", "true").parquet(topic_dir)
    expected_messages = everything.where((F.col("partition") == 1) | (F.col("offset") >= 10))
    counts = streams.read_complete_table(spark, f"{workdir}/counts", "type_demande string, nb_tickets bigint")
    assert _counts(counts) == _counts(reports.tickets_by_type(decode.flatten_ticket(expected_messages)))
    rows = spark.read.parquet(f"{workdir}/rows")
    want = enrich.enrich_tickets(expected_messages)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_first_start_at_latest_then_saved_position_wins(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    topic = Topic.files(TOPIC, topic_dir)
    write_topic_part(spark, _part(0, 5, first_offset=0), f"{topic_dir}/before")
    first = topic_stream(spark, topic, positions_dir=f"{workdir}/positions")
    write_topic_part(spark, _part(5, 3, first_offset=5), f"{topic_dir}/after")
    query = streams.start_append(first, f"{workdir}/cp", f"{workdir}/out", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    assert sorted(r.offset for r in spark.read.parquet(f"{workdir}/out").collect()) == [5, 6, 7]

    # A restart with another start table keeps the saved position.
    other = spark.createDataFrame([(TOPIC, 0, 0)], "topic string, partition int, start_offset bigint")
    write_topic_part(spark, _part(8, 2, first_offset=8), f"{topic_dir}/later")
    again = topic_stream(spark, topic, positions_dir=f"{workdir}/positions", start_offsets=other)
    query = streams.start_append(again, f"{workdir}/cp", f"{workdir}/out", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    assert sorted(r.offset for r in spark.read.parquet(f"{workdir}/out").collect()) == [5, 6, 7, 8, 9]


def test_partition_added_later_is_read_from_its_first_offset(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    topic = Topic.files(TOPIC, topic_dir)
    write_topic_part(spark, _part(0, 4, partition=0, first_offset=100), f"{topic_dir}/p0")
    write_topic_part(spark, _part(4, 3, partition=5, first_offset=7), f"{topic_dir}/p5")
    positions = spark.createDataFrame([(TOPIC, 0, 102)], "topic string, partition int, start_offset bigint")
    stream = topic_stream(spark, topic, positions_dir=f"{workdir}/positions", start_offsets=positions)
    query = streams.start_append(stream, f"{workdir}/cp", f"{workdir}/out", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(f"{workdir}/out").collect())
    assert got == [(0, 102), (0, 103), (5, 7), (5, 8), (5, 9)]


def test_replay_reads_the_backlog_once(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    topic = Topic.files(TOPIC, topic_dir)
    write_topic_part(spark, _part(0, 6), f"{topic_dir}/a")
    for _ in range(2):
        query = streams.stream_enriched(topic_replay(spark, topic), f"{workdir}/cp", f"{workdir}/rows", trigger=AVAILABLE_NOW)
        streams.await_queries([query])
    write_topic_part(spark, _part(6, 2, first_offset=6), f"{topic_dir}/b")
    query = streams.stream_enriched(topic_replay(spark, topic), f"{workdir}/cp", f"{workdir}/rows", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    assert sorted(r.ticket_id for r in spark.read.parquet(f"{workdir}/rows").collect()) == list(range(8))


def test_appender_logs_batches_and_skips_empty_ones(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    topic = Topic.files(TOPIC, topic_dir)
    write_topic_part(spark, _part(0, 5), f"{topic_dir}/a")
    written = []
    lines = []

    def write_batch(batch, batch_id):
        written.append((batch_id, batch.count()))

    positions = spark.createDataFrame([(TOPIC, 0, 1000)], "topic string, partition int, start_offset bigint")
    stream = enrich.enrich_tickets_compact(topic_stream(spark, topic, positions_dir=f"{workdir}/positions", start_offsets=positions))
    query = streams.start_batch_appender(stream, f"{workdir}/cp", write_batch, log_path=f"{workdir}/log", trigger=AVAILABLE_NOW, log=lines.append)
    streams.await_queries([query])
    assert written == []
    assert lines and all(line.endswith("wrote 0 tickets") for line in lines)

    stream = enrich.enrich_tickets_compact(topic_replay(spark, topic))
    query = streams.start_batch_appender(stream, f"{workdir}/cp2", write_batch, log_path=f"{workdir}/log2", trigger=AVAILABLE_NOW, log=lines.append)
    streams.await_queries([query])
    assert written == [(0, 5)]
    log = spark.read.parquet(f"{workdir}/log2").collect()
    assert [(r.batch_id, r.nb_rows) for r in log] == [(0, 5)]


def test_failing_query_stops_the_other(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    topic = Topic.files(TOPIC, topic_dir)
    write_topic_part(spark, _part(0, 3), f"{topic_dir}/a")

    def broken(batch, batch_id):
        raise RuntimeError("sink down")

    healthy = streams.start_append(topic_replay(spark, topic), f"{workdir}/cp1", f"{workdir}/out", trigger={"processingTime": "1 second"})
    failing = streams.start_batch_appender(topic_replay(spark, topic), f"{workdir}/cp2", broken, trigger={"processingTime": "1 second"}, log=lambda line: None)
    with pytest.raises(Exception):
        streams.await_queries([healthy, failing], timeout_seconds=120)
    assert not healthy.isActive and not failing.isActive


def test_console_sinks_start(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    write_topic_part(spark, _part(0, 3), f"{topic_dir}/a")
    topic = Topic.files(TOPIC, topic_dir)
    raw = streams.stream_raw_text(topic_replay(spark, topic), f"{workdir}/cp1", trigger=AVAILABLE_NOW)
    counts = streams.stream_count_by_type(topic_replay(spark, topic), f"{workdir}/cp2", trigger=AVAILABLE_NOW)
    streams.await_queries([raw, counts])
    assert raw.lastProgress is not None and counts.lastProgress is not None


def test_read_complete_table_before_first_batch_is_empty(spark, workdir):
    empty = streams.read_complete_table(spark, os.path.join(workdir, "none"), "type_demande string, nb_tickets bigint")
    assert empty.count() == 0


def test_late_ticket_counts_by_creation_day(spark, workdir):
    old = datetime.date(2020, 1, 1)
    topic_dir = os.path.join(workdir, "topic")
    write_topic_part(spark, _part(0, 2, late=True), f"{topic_dir}/a")
    tickets = enrich.enrich_tickets(topic_replay(spark, Topic.files(TOPIC, topic_dir)))
    query = streams.start_append(tickets, f"{workdir}/cp", f"{workdir}/rows", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    days = {r.created_at_ts.date() for r in spark.read.parquet(f"{workdir}/rows").collect()}
    assert days == {old}


def test_complete_table_keeps_the_newest_folders_of_a_run(spark, workdir, monkeypatch):
    topic_dir = os.path.join(workdir, "topic")
    monkeypatch.setattr(streams, "KEPT_TABLES", 2)
    for index in range(3):
        write_topic_part(spark, _part(index * 4, 4, first_offset=index * 4), f"{topic_dir}/part-{index}")
    topic = Topic.files(TOPIC, topic_dir)
    query = streams.stream_count_by_type(topic_replay(spark, topic, max_files_per_trigger=1), f"{workdir}/cp", f"{workdir}/counts", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    folders = sorted(name for name in os.listdir(f"{workdir}/counts") if name.startswith("batch-"))
    assert folders == ["batch-000000000001", "batch-000000000002"]
    counts = streams.read_complete_table(spark, f"{workdir}/counts", "type_demande string, nb_tickets bigint")
    # The table stays readable while the stream writes the next one.
    write_topic_part(spark, _part(12, 4, first_offset=12), f"{topic_dir}/part-3")
    streams.await_queries([streams.stream_count_by_type(topic_replay(spark, topic), f"{workdir}/cp", f"{workdir}/counts", trigger=AVAILABLE_NOW)])
    assert sum(r.nb_tickets for r in counts.collect()) == 12


def test_publish_stream_to_file_topic_repeats_nothing_on_restart(spark, workdir):
    from guichet.sinks.topic import publish_stream

    source_dir = os.path.join(workdir, "source")
    write_topic_part(spark, _part(0, 6), f"{source_dir}/a")
    tickets = decode.flatten_ticket(topic_replay(spark, Topic.files(TOPIC, source_dir)))
    target = Topic.files(TOPIC, os.path.join(workdir, "published"))
    for _ in range(2):
        query = publish_stream(tickets, target, f"{workdir}/cp", trigger=AVAILABLE_NOW)
        streams.await_queries([query])
    published = decode.flatten_ticket(spark.read.option("recursiveFileLookup", "true").parquet(target.path))
    assert sorted(r.ticket_id for r in published.collect()) == list(range(6))


def test_unfinished_positions_are_reported(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    write_topic_part(spark, _part(0, 2), f"{topic_dir}/a")
    os.makedirs(f"{workdir}/positions")
    with pytest.raises(RuntimeError):
        topic_stream(spark, Topic.files(TOPIC, topic_dir), positions_dir=f"{workdir}/positions")


def test_a_gap_in_offsets_stops_a_stream_unless_tolerated(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    topic = Topic.files(TOPIC, topic_dir)
    write_topic_part(spark, _part(0, 4), f"{topic_dir}/a")
    write_topic_part(spark, _part(6, 3, first_offset=6), f"{topic_dir}/b")
    positions = lambda start: spark.createDataFrame([(TOPIC, 0, start)], "topic string, partition int, start_offset bigint")
    with pytest.raises(RuntimeError, match="2 messages are missing"):
        topic_replay(spark, topic)
    with pytest.raises(RuntimeError, match="fail_on_data_loss"):
        topic_stream(spark, topic, f"{workdir}/positions", positions(2))
    # A gap before the start position doesn't concern the stream.
    topic_stream(spark, topic, f"{workdir}/positions-later", positions(6))
    tolerant = topic_stream(spark, topic, f"{workdir}/positions", fail_on_data_loss=False)
    streams.await_queries([streams.start_append(tolerant, f"{workdir}/cp", f"{workdir}/out", trigger=AVAILABLE_NOW)])
    assert sorted(r.offset for r in spark.read.parquet(f"{workdir}/out").collect()) == [2, 3, 6, 7, 8]


def test_a_new_checkpoint_replaces_the_running_count_at_once(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    topic = Topic.files(TOPIC, topic_dir)
    for run, part in enumerate([_part(0, 4), _part(4, 2, first_offset=4)]):
        write_topic_part(spark, part, f"{topic_dir}/{run}")
        streams.await_queries([streams.stream_count_by_type(topic_replay(spark, topic), f"{workdir}/old", f"{workdir}/counts", trigger=AVAILABLE_NOW)])
    other = Topic.files(TOPIC, f"{topic_dir}/0")
    streams.await_queries([streams.stream_count_by_type(topic_replay(spark, other), f"{workdir}/new", f"{workdir}/counts", trigger=AVAILABLE_NOW)])
    table = streams.read_complete_table(spark, f"{workdir}/counts", "type_demande string, nb_tickets bigint")
    assert table.agg({"nb_tickets": "sum"}).first()[0] == 4


def test_running_count_uses_few_state_partitions(spark, workdir):
    topic_dir = os.path.join(workdir, "topic")
    write_topic_part(spark, _part(0, 6), f"{topic_dir}/a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = streams.stream_count_by_type(topic_replay(spark, Topic.files(TOPIC, topic_dir)), f"{workdir}/cp", f"{workdir}/counts", trigger=AVAILABLE_NOW, state_partitions=3)
    streams.await_queries([query])
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with open(f"{workdir}/cp/offsets/0", encoding="utf-8") as handle:
        assert '"spark.sql.shuffle.partitions":"3"' in handle.read()
    assert sorted(name for name in os.listdir(f"{workdir}/cp/state/0") if name.isdigit()) == ["0", "1", "2"]


def test_database_stream_skips_empty_batches_and_raises_on_failed_writes(spark, workdir):
    from guichet.sinks.jdbc import JdbcConnection

    topic_dir = os.path.join(workdir, "topic")
    write_topic_part(spark, _part(0, 4), f"{topic_dir}/a")
    topic = Topic.files(TOPIC, topic_dir)
    # A made-up connection: no driver accepts this URL, so nothing is contacted.
    conn = JdbcConnection(url="jdbc:nodriver:support", user="writer", password="not-a-secret")
    past_the_end = spark.createDataFrame([(TOPIC, 0, 1000)], "topic string, partition int, start_offset bigint")
    empty = topic_stream(spark, topic, positions_dir=f"{workdir}/positions-empty", start_offsets=past_the_end)
    query = streams.stream_to_jdbc(empty, conn, f"{workdir}/cp-empty", log_path=f"{workdir}/log", trigger=AVAILABLE_NOW)
    streams.await_queries([query])
    assert [r.nb_rows for r in spark.read.parquet(f"{workdir}/log").collect()] == [0]

    with pytest.raises(Exception):
        query = streams.stream_to_jdbc(topic_replay(spark, topic), conn, f"{workdir}/cp-rows", trigger=AVAILABLE_NOW)
        streams.await_queries([query])


def test_decode_quality_stream_continues_across_restarts(spark, workdir):
    from tests.fixtures import DIRTY_PAYLOADS, envelope_rows

    topic_dir = os.path.join(workdir, "topic")
    topic = Topic.files(TOPIC, topic_dir)
    write_topic_part(spark, envelope_rows(DIRTY_PAYLOADS, first_offset=0), f"{topic_dir}/a")
    for index in range(2):
        query = streams.stream_decode_quality(topic_replay(spark, topic), f"{workdir}/cp", f"{workdir}/quality", trigger=AVAILABLE_NOW)
        streams.await_queries([query])
        if index == 0:
            write_topic_part(spark, envelope_rows(DIRTY_PAYLOADS[:3], first_offset=len(DIRTY_PAYLOADS)), f"{topic_dir}/b")
    table = streams.read_complete_table(spark, f"{workdir}/quality", "category string, nb_messages bigint")
    got = {r.category: r.nb_messages for r in table.collect()}
    assert got == {"null_payload": 1, "undecoded": 3, "no_created_at": 0, "bad_created_at": 2, "ok": 7}


def test_topic_publish_takes_a_batch_or_a_stream(spark, workdir):
    from guichet.sinks.topic import topic_publish

    source_dir = os.path.join(workdir, "source")
    write_topic_part(spark, _part(0, 5), f"{source_dir}/a")
    source = Topic.files(TOPIC, source_dir)
    target = Topic.files(TOPIC, os.path.join(workdir, "published"))
    sent = topic_publish(decode.flatten_ticket(topic_snapshot_of(spark, source)), target)
    assert sent.count() == 5
    query = topic_publish(decode.flatten_ticket(topic_replay(spark, source)), target, f"{workdir}/cp", AVAILABLE_NOW)
    streams.await_queries([query])
    with pytest.raises(ValueError):
        topic_publish(decode.flatten_ticket(topic_replay(spark, source)), target)
    published = decode.flatten_ticket(spark.read.option("recursiveFileLookup", "true").parquet(target.path))
    assert sorted(r.ticket_id for r in published.collect()) == sorted(list(range(5)) * 2)


def topic_snapshot_of(spark, topic):
    from guichet.sources.topic import topic_snapshot

    return topic_snapshot(spark, topic)


def test_losing_the_oldest_unread_messages_stops_the_stream(spark, workdir):
    topic_dir, base = f"{workdir}/topic", f"{workdir}/run"
    write_topic_part(spark, _part(0, 10, first_offset=0), f"{topic_dir}/a")
    positions = spark.createDataFrame([(TOPIC, 0, 4)], "topic string, partition int, start_offset bigint")

    def run(topic, **options):
        messages = topic_stream(spark, topic, positions_dir=f"{base}/start", start_offsets=positions, **options)
        streams.await_queries([streams.start_append(messages, f"{base}/cp", f"{base}/out", trigger=AVAILABLE_NOW)])
        return sorted(r["offset"] for r in spark.read.parquet(f"{base}/out").collect())

    # Messages from offset 4 on are unread; those before 6 are gone.
    write_topic_part(spark, _part(6, 4, first_offset=6), f"{workdir}/late/a")
    with pytest.raises(RuntimeError, match="2 messages are missing"):
        run(Topic.files(TOPIC, f"{workdir}/late"))
    assert run(Topic.files(TOPIC, topic_dir)) == list(range(4, 10))

    # After a stop, the next message is 12 instead of 10.
    write_topic_part(spark, _part(12, 3, first_offset=12), f"{topic_dir}/b")
    with pytest.raises(RuntimeError, match="2 messages are missing"):
        run(Topic.files(TOPIC, topic_dir))
    assert run(Topic.files(TOPIC, topic_dir), fail_on_data_loss=False) == [*range(4, 10), 12, 13, 14]
