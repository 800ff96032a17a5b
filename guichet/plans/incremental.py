"""The five ticket reports kept complete by reading only new messages.

A topic deletes old messages, so a report over everything ever sent can't be made
from the topic alone. Each run counts the messages after the positions where the last
one ended and adds them to the saved counts. Counts and positions are saved together
as one table, so they are always in step: a run that fails leaves the last table as it
was, and the next one starts from there.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.functions.enrich import enrich_tickets
from guichet.functions.timeparse import ticket_day
from guichet.operators.reports import DEFAULT_TOP_K, offset_gaps, report_counts, split_reports, stack_reports
from guichet.plans.batch import BATCH_OUTPUTS, write_reports
from guichet.sources.paths import finished_table, folder_names
from guichet.sources.topic import Topic, latest_offsets, only_new_messages, topic_snapshot

# One table holds rows of three kinds: counts (report, key, nb), the next offset of each
# partition (topic, partition, nb), and messages lost before a run read them (topic, partition, nb).
STATE_SCHEMA = "kind string, report string, key string, topic string, partition int, nb bigint"
_RUN = re.compile(r"^run-(\d+)-")


def saved_state(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame]:
    """Number and table of the last finished run; 0 and an empty table before the first."""
    runs = sorted(((int(found[1]), name) for name in folder_names(spark, state_dir) if (found := _RUN.match(name))), reverse=True)
    for number, name in runs:
        if finished_table(spark, f"{state_dir}/{name}"):
            return number, spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/{name}")
    return 0, spark.createDataFrame([], STATE_SCHEMA)


def _rows(df: DataFrame, kind: str) -> DataFrame:
    have = set(df.columns)
    columns = [F.lit(kind).alias("kind")] + [F.col(name) if name in have else F.lit(None).alias(name) for name in ("report", "key", "topic", "partition", "nb")]
    return df.select(*columns)


def _merged(state: DataFrame, messages: DataFrame, positions: DataFrame) -> DataFrame:
    """The saved table with ``messages`` added."""
    counts = report_counts(ticket_day(enrich_tickets(messages))).withColumnRenamed("nb_tickets", "nb")
    ends = latest_offsets(messages).withColumnRenamed("start_offset", "nb")
    gaps = offset_gaps(messages).join(positions, ["topic", "partition"], "left")
    lost = gaps.withColumn("nb", F.col("missing") + F.coalesce(F.col("first_offset") - F.col("start_offset"), F.lit(0))).where("nb > 0")
    whole = state.unionByName(_rows(counts, "count")).unionByName(_rows(ends, "position")).unionByName(_rows(lost, "lost"))
    total = F.when(F.col("kind") == "position", F.max("nb")).otherwise(F.sum("nb"))
    return whole.groupBy("kind", "report", "key", "topic", "partition").agg(total.alias("nb"))


def incremental_report(spark: SparkSession, topic: Topic, state_dir: str, out: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Add the messages that arrived since the last run, replace the exported reports and return them.

    Reports are stacked as ``report, key, nb_tickets`` and exported as the
    main batch job does. The busiest clients are ranked over all runs, since
    the counts of all clients are saved. Messages deleted before a run could
    read them are reported; see ``lost_messages``. A run without new
    messages saves nothing.
    """
    number, state = saved_state(spark, state_dir)
    positions = state.where("kind = 'position'").select("topic", "partition", F.col("nb").alias("start_offset"))
    messages = only_new_messages(topic_snapshot(spark, topic), positions)
    if not messages.isEmpty():
        _merged(state, messages, positions).coalesce(1).write.parquet(f"{state_dir}/run-{number + 1:08d}-{uuid.uuid4().hex[:8]}")
        number, state = saved_state(spark, state_dir)
        for row in lost_messages(spark, state_dir).toLocalIterator():
            print(f"{row['nb_messages']} messages of {row['topic']}, partition {row['partition']}, were deleted before any run read them")
    counts = state.where("kind = 'count'").select("report", "key", F.col("nb").alias("nb_tickets"))
    reports = split_reports(counts, k)
    write_reports(reports, out, BATCH_OUTPUTS)
    return stack_reports(reports)


def lost_messages(spark: SparkSession, state_dir: str) -> DataFrame:
    """``topic, partition, nb_messages``: messages that no run has read, since the topic had deleted them."""
    state = saved_state(spark, state_dir)[1]
    return state.where("kind = 'lost'").select("topic", "partition", F.col("nb").alias("nb_messages"))
