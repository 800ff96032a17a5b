"""Topic readers: Kafka option building, snapshots of file-backed topics, file scans."""

from __future__ import annotations

import json
import os

import pytest

from guichet.sinks.topic import kafka_sink_options, topic_records
from guichet.sources.topic import (
    Topic,
    kafka_snapshot_options,
    kafka_start_json,
    kafka_stream_options,
    latest_offsets,
    topic_snapshot,
)
from tests.fixtures import DIRTY_PAYLOADS, TOPIC, envelope_rows, write_topic_part

KAFKA = Topic.kafka(TOPIC, "broker-1:9092,broker-2:9092", **{"kafka.security.protocol": "SSL"})


def test_kafka_snapshot_reads_earliest_to_a_fixed_end():
    options = kafka_snapshot_options(KAFKA, {1: 7, 0: 42, 2: 0}, 64)
    assert options == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": TOPIC,
        "startingOffsets": "earliest",
        "endingOffsets": '{"client_tickets": {"0": 42, "1": 7, "2": 0}}',
        "minPartitions": "64",
    }


def test_kafka_stream_options():
    live = kafka_stream_options(KAFKA, "latest", True, None)
    assert live["startingOffsets"] == "latest" and live["failOnDataLoss"] == "true"
    assert "maxOffsetsPerTrigger" not in live
    tolerant = kafka_stream_options(KAFKA, "earliest", False, 5000)
    assert tolerant["failOnDataLoss"] == "false" and tolerant["maxOffsetsPerTrigger"] == "5000"
    assert kafka_sink_options(KAFKA) == {**KAFKA.options, "topic": TOPIC}


def test_kafka_start_json_from_a_position_table(spark):
    positions = spark.createDataFrame(
        [(TOPIC, 0, 42), (TOPIC, 1, 7), ("other_topic", 0, 1)], "topic string, partition int, start_offset bigint"
    )
    # Partition 2 was added later: it is read from its earliest offset.
    assert json.loads(kafka_start_json(KAFKA, positions, [2, 0, 1])) == {TOPIC: {"0": 42, "1": 7, "2": -2}}


def test_keyless_records(spark):
    tickets = spark.createDataFrame([(1, None, None, None, None, None)], "ticket_id int, client_id int, created_at string, demande string, type_demande string, priorite string")
    row = topic_records(tickets).first()
    assert row.key is None and bytes(row.value) == b'{"ticket_id":1}'


def test_file_snapshot_is_fixed_when_created(spark, workdir):
    folder = os.path.join(workdir, "topic")
    write_topic_part(spark, envelope_rows(DIRTY_PAYLOADS), f"{folder}/a")
    snapshot = topic_snapshot(spark, Topic.files(TOPIC, folder))
    first = snapshot.count()
    write_topic_part(spark, envelope_rows(DIRTY_PAYLOADS, first_offset=500), f"{folder}/b")
    assert snapshot.count() == first == len(DIRTY_PAYLOADS)
    assert topic_snapshot(spark, Topic.files(TOPIC, folder)).count() == 2 * len(DIRTY_PAYLOADS)


def test_snapshot_keeps_only_its_topic_and_every_row(spark, workdir):
    folder = os.path.join(workdir, "topic")
    rows = envelope_rows(DIRTY_PAYLOADS) + envelope_rows(DIRTY_PAYLOADS)
    other = [(k, v, "other_topic", p, o, ts, t) for (k, v, _, p, o, ts, t) in envelope_rows(["{}"])]
    write_topic_part(spark, rows + other, f"{folder}/a")
    snapshot = topic_snapshot(spark, Topic.files(TOPIC, folder), min_partitions=4)
    assert snapshot.count() == len(rows)
    assert snapshot.rdd.getNumPartitions() >= 4


def test_latest_offsets(spark):
    from tests.fixtures import messages

    rows = envelope_rows(["{}"] * 3, partition=0, first_offset=10) + envelope_rows(["{}"], partition=2, first_offset=0)
    got = {(r.partition, r.start_offset) for r in latest_offsets(messages(spark, rows)).collect()}
    assert got == {(0, 13), (2, 1)}


def test_no_shuffle_unless_asked_for(spark, workdir):
    folder = os.path.join(workdir, "topic")
    write_topic_part(spark, envelope_rows(DIRTY_PAYLOADS), f"{folder}/a")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(topic_snapshot(spark, Topic.files(TOPIC, folder)))
    assert "Exchange" in plan(topic_snapshot(spark, Topic.files(TOPIC, folder), min_partitions=4))


def test_a_table_stored_as_a_folder(spark, tables_root, workdir):
    from guichet.plans import table_jobs

    for name in ("ticket_topic", "stream_start_offsets"):
        table = spark.read.parquet(os.path.join(tables_root, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    whole = os.path.join(tables_root, "sf0.001")
    for job in (table_jobs.topic_snapshot, table_jobs.tickets_by_type, table_jobs.topic_replay, table_jobs.topic_stream):
        expected = job(spark, whole)
        assert expected.count() > 0
        assert job(spark, workdir).exceptAll(expected).count() == 0 == expected.exceptAll(job(spark, workdir)).count()


def test_a_stream_reads_files_older_than_a_week(spark, workdir):
    import time

    from guichet.sources.topic import topic_replay
    from guichet.streaming import queries as streams

    folder = os.path.join(workdir, "topic")
    for part in ("a", "b"):
        write_topic_part(spark, envelope_rows(DIRTY_PAYLOADS), f"{folder}/{part}")
        for name in os.listdir(f"{folder}/{part}") if part == "b" else ():
            os.utime(f"{folder}/{part}/{name}", (time.time() - 864_000,) * 2)
        replay = topic_replay(spark, Topic.files(TOPIC, folder))
        streams.start_append(replay, f"{workdir}/cp", f"{workdir}/out", trigger={"availableNow": True}).awaitTermination()
    assert spark.read.parquet(f"{workdir}/out").count() == 2 * len(DIRTY_PAYLOADS)


def test_a_stream_started_after_a_publish_skips_it(spark, tables_root, workdir):
    from guichet.sinks.topic import publish_batch
    from guichet.sources.topic import topic_stream
    from guichet.streaming import queries as streams

    archive = spark.read.parquet(os.path.join(tables_root, "odd", "ticket_archive.parquet"))
    topic = Topic.files(TOPIC, os.path.join(workdir, "topic"))
    publish_batch(spark, archive, topic)

    def run():
        live = topic_stream(spark, topic, positions_dir=f"{workdir}/positions")
        streams.start_append(live, f"{workdir}/cp", f"{workdir}/out", trigger={"availableNow": True}).awaitTermination()
        return spark.read.parquet(f"{workdir}/out").count()

    assert run() == 0
    publish_batch(spark, archive.limit(7), topic)
    assert run() == 7
    sent = topic_snapshot(spark, topic).select("partition", "offset")
    assert sent.distinct().count() == archive.count() + 7


def test_finished_table_with_and_without_markers(spark, workdir):
    from guichet.sources.paths import finished_table

    folder = os.path.join(workdir, "table")
    spark.createDataFrame([(1,)], "x int").write.parquet(folder)
    assert finished_table(spark, folder)
    assert not finished_table(spark, os.path.join(workdir, "absent"))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.setBoolean("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    try:
        unmarked = os.path.join(workdir, "unmarked")
        spark.createDataFrame([(1,)], "x int").write.parquet(unmarked)
        assert not os.path.exists(os.path.join(unmarked, "_SUCCESS"))
        assert finished_table(spark, unmarked)
        os.makedirs(os.path.join(workdir, "empty"))
        assert not finished_table(spark, os.path.join(workdir, "empty"))
    finally:
        conf.setBoolean("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def test_published_messages_are_spread_evenly(spark, tables_root, workdir):
    from pyspark.sql import functions as F

    from guichet.sinks.topic import publish_batch

    archive = spark.read.parquet(os.path.join(tables_root, "odd", "ticket_archive.parquet"))
    target = Topic.files(TOPIC, os.path.join(workdir, "published"))
    publish_batch(spark, archive, target)
    snapshot = topic_snapshot(spark, target, min_partitions=4)
    sizes = [r["n"] for r in snapshot.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    assert sum(sizes) == archive.count()


def test_a_topic_given_as_one_file(spark, tables_root, workdir):
    from guichet.sources.topic import topic_replay
    from guichet.streaming import queries as streams

    table = os.path.join(tables_root, "sf0.001", "ticket_topic.parquet")
    topic = Topic.files(TOPIC, table)
    rows = spark.read.parquet(table).count()
    assert topic_snapshot(spark, topic).count() == rows
    query = streams.start_append(topic_replay(spark, topic), f"{workdir}/cp", f"{workdir}/out", trigger={"availableNow": True})
    streams.await_queries([query])
    assert spark.read.parquet(f"{workdir}/out").count() == rows
