"""Reports kept over several runs equal the batch reports over all messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from guichet.plans import batch_report, incremental, incremental_report, lost_messages
from guichet.sources.topic import Topic, topic_snapshot
from tests.compare import multiset_difference, spark_rows


def _topic(spark, tables_root, workdir, name, condition):
    whole = topic_snapshot(spark, Topic.files("client_tickets", f"{tables_root}/sf0.001/ticket_topic.parquet"))
    whole.where(condition).write.parquet(f"{workdir}/{name}")
    return Topic.files("client_tickets", f"{workdir}/{name}")


def test_runs_add_up_although_the_topic_forgets(spark, tables_root, workdir, monkeypatch):
    ends = topic_snapshot(spark, Topic.files("client_tickets", f"{tables_root}/sf0.001/ticket_topic.parquet")).agg(F.min("offset"), F.max("offset")).first()
    middle = sum(ends) // 2
    state, out = f"{workdir}/state", f"{workdir}/out"
    first = _topic(spark, tables_root, workdir, "first", f"offset < {middle} and partition != 2")
    second = _topic(spark, tables_root, workdir, "second", f"offset >= {middle} or partition = 2")
    incremental_report(spark, first, state, out)

    # A run that fails while it exports has saved its counts, and one that fails before has not.
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_merged", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_report(spark, second, state, out)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "write_reports", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_report(spark, second, state, out)
    found = spark_rows(incremental_report(spark, second, state, out))
    assert len(incremental.folder_names(spark, state)) == 2

    everything = _topic(spark, tables_root, workdir, "all", "true")
    want = spark_rows(batch_report(topic_snapshot(spark, everything), f"{workdir}/batch", show=False))
    assert multiset_difference(found, want) == ""
    exported = spark.read.schema("type_demande string, nb_tickets long").json(f"{out}/tickets_by_type_json")
    assert exported.agg(F.sum("nb_tickets")).first()[0] == topic_snapshot(spark, everything).count()
    assert lost_messages(spark, state).isEmpty()


def test_deleted_messages_are_reported(spark, tables_root, workdir):
    first = topic_snapshot(spark, Topic.files("client_tickets", f"{tables_root}/sf0.001/ticket_topic.parquet")).where("partition = 0").agg(F.min("offset")).first()[0]
    state, out = f"{workdir}/state", f"{workdir}/out"
    incremental_report(spark, _topic(spark, tables_root, workdir, "a", f"partition = 0 and offset < {first + 10}"), state, out)
    incremental_report(spark, _topic(spark, tables_root, workdir, "b", f"partition = 0 and offset >= {first + 13}"), state, out)
    assert [tuple(r) for r in lost_messages(spark, state).collect()] == [("client_tickets", 0, 3)]
