"""The command line runs the jobs end to end on a file-backed topic."""

from __future__ import annotations

import os

import pytest

from guichet.cli import main
from guichet.plans.batch import BATCH_OUTPUTS, POST_ANALYSIS_OUTPUTS
from tests.fixtures import DIRTY_PAYLOADS, envelope_rows, write_topic_part


@pytest.fixture()
def topic_dir(spark, workdir):
    folder = os.path.join(workdir, "topic")
    write_topic_part(spark, envelope_rows(DIRTY_PAYLOADS), f"{folder}/a")
    return folder


def test_batch_report_then_post_analysis(spark, workdir, topic_dir):
    out = os.path.join(workdir, "out")
    assert main(["batch-report", "--topic-path", topic_dir, "--out", out], spark=spark) == 0
    for folder in BATCH_OUTPUTS.values():
        assert os.path.exists(os.path.join(out, folder, "_SUCCESS"))
    export = os.path.join(out, BATCH_OUTPUTS["tickets_enriched"])
    assert main(["report-from-parquet", "--export", export, "--out", out], spark=spark) == 0
    for folder in POST_ANALYSIS_OUTPUTS.values():
        assert os.path.exists(os.path.join(out, folder, "_SUCCESS"))


def test_monitor_and_replay_run_until_caught_up(spark, workdir, topic_dir):
    base = os.path.join(workdir, "monitor")
    assert main(["monitor", "--topic-path", topic_dir, "--base", base, "--available-now"], spark=spark) == 0
    replay_out = os.path.join(workdir, "replay")
    args = ["replay", "--topic-path", topic_dir, "--checkpoint", os.path.join(workdir, "cp"), "--out", replay_out, "--available-now"]
    assert main(args, spark=spark) == 0
    assert spark.read.parquet(replay_out).count() == len(DIRTY_PAYLOADS)


def test_a_topic_is_required(spark, workdir):
    with pytest.raises(SystemExit):
        main(["batch-type-report"], spark=spark)


def test_raw_text_keeps_positions_beside_the_checkpoint(spark, workdir, topic_dir):
    checkpoint = os.path.join(workdir, "raw")
    assert main(["raw-text", "--topic-path", topic_dir, "--checkpoint", checkpoint, "--available-now"], spark=spark) == 0
    assert os.path.exists(os.path.join(workdir, "raw-start_offsets", "_SUCCESS"))


def test_type_report_and_publish(spark, workdir, topic_dir, tables_root, capsys):
    assert main(["batch-type-report", "--topic-path", topic_dir], spark=spark) == 0
    archive = os.path.join(tables_root, "sf0.001", "ticket_archive.parquet")
    target = os.path.join(workdir, "published")
    assert main(["publish", "--export", archive, "--topic-path", target], spark=spark) == 0
    rows = spark.read.parquet(archive).count()
    assert f"published {rows} messages" in capsys.readouterr().out


def test_watch_quality_writes_complete_tables(spark, workdir, topic_dir):
    out = os.path.join(workdir, "quality")
    args = ["watch-quality", "--topic-path", topic_dir, "--checkpoint", os.path.join(workdir, "cp"), "--out", out,
            "--available-now", "--start-offsets", _positions_table(spark, workdir)]
    assert main(args, spark=spark) == 0
    assert any(name.startswith("batch-") for name in os.listdir(out))


def _positions_table(spark, workdir):
    # The first offset of the topic: a lower one would mean that messages are lost.
    path = os.path.join(workdir, "start")
    spark.createDataFrame([("client_tickets", 0, 100)], "topic string, partition int, start_offset bigint").write.parquet(path)
    return path


def test_stream_to_jdbc_fails_loudly_without_a_database(spark, workdir, topic_dir, monkeypatch):
    # A made-up connection: no driver accepts this URL, so nothing is contacted.
    monkeypatch.setenv("SUPPORT_DB_TEST_PASSWORD", "not-a-secret")
    args = ["stream-to-jdbc", "--topic-path", topic_dir, "--checkpoint", os.path.join(workdir, "cp"),
            "--url", "jdbc:nodriver:support", "--user", "writer", "--password-env", "SUPPORT_DB_TEST_PASSWORD",
            "--available-now", "--start-offsets", _positions_table(spark, workdir)]
    with pytest.raises(Exception):
        main(args, spark=spark)


def test_monitor_on_the_console(spark, workdir, topic_dir):
    base = os.path.join(workdir, "console")
    args = ["monitor", "--topic-path", topic_dir, "--base", base, "--available-now", "--console",
            "--start-offsets", _positions_table(spark, workdir)]
    assert main(args, spark=spark) == 0
    assert not os.path.exists(os.path.join(base, "enriched"))
    assert sorted(os.listdir(os.path.join(base, "checkpoints"))) == ["count_by_type", "enriched"]
    assert os.path.exists(os.path.join(base, "checkpoints", "enriched", "commits", "0"))
