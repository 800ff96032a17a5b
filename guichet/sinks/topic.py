"""Publishing ticket rows to a topic as keyless JSON messages.

Kafka assigns partitions, offsets and send times itself. In a file-backed
topic, each task of a publish (or of a stream's micro-batch) fills a new topic
partition with consecutive offsets from 0, and each publish writes its own
subfolder, which the topic readers pick up. Partition numbers are claimed in
blocks, one for each publish, by creating a file beside the messages. Two
publishers can't create the same file, so no position repeats.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from guichet.functions.encode import ticket_payload
from guichet.functions.schema import ENVELOPE_SCHEMA
from guichet.sources.paths import create_file, file_names, path_exists
from guichet.sources.topic import Topic, topic_snapshot

# Partitions, and so tasks, of one publish to a file-backed topic. Numbers last for two million publishes.
BLOCK_PARTITIONS = 1024
# Folder of the claimed blocks; readers skip names that start with an underscore.
_CLAIMS = "_partitions"


def kafka_sink_options(topic: Topic) -> dict[str, str]:
    """Options of Spark's Kafka sink: the caller's connection and the target topic."""
    return {**topic.options, "topic": topic.name}


def topic_records(tickets: DataFrame) -> DataFrame:
    """Producer records: no key, the ticket's JSON payload as UTF-8 bytes."""
    return tickets.select(F.lit(None).cast("binary").alias("key"), ticket_payload().cast("binary").alias("value"))


def _claimed_partitions(spark: SparkSession, topic: Topic) -> int:
    """The first number of a block of partitions that no other publish uses.

    Only the first claim reads the topic, to start above the partitions it has.
    """
    claims = f"{topic.path}/{_CLAIMS}"
    taken = [int(name) for name in file_names(spark, claims)]
    if taken:
        block = max(taken) + 1
    else:
        last = topic_snapshot(spark, topic).agg(F.max("partition").alias("last")).first()["last"] if path_exists(spark, topic.path) else None
        block = 0 if last is None else last // BLOCK_PARTITIONS + 1
    while not create_file(spark, f"{claims}/{block}"):
        block += 1
    return block * BLOCK_PARTITIONS


def _envelope(records: DataFrame, topic: Topic) -> DataFrame:
    first = _claimed_partitions(records.sparkSession, topic)
    types = {f.name: f.dataType for f in ENVELOPE_SCHEMA.fields}
    return records.coalesce(BLOCK_PARTITIONS).select(
        F.col("key"),
        F.col("value"),
        F.lit(topic.name).alias("topic"),
        (F.spark_partition_id() + first).cast(types["partition"]).alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).cast(types["offset"]).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def _new_folder(topic: Topic, label: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{topic.path}/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def publish_batch(spark: SparkSession, tickets: DataFrame, topic: Topic) -> DataFrame:
    """Send every row of ``tickets`` once; return what the publish added.

    The returned rows are ``key`` and ``value`` as text. For a file-backed
    topic they are read back from the files written; a Kafka topic returns
    the records as sent, since reading them back would need the broker's
    offsets.
    """
    records = topic_records(tickets)
    if topic.is_kafka:
        records.write.format("kafka").options(**kafka_sink_options(topic)).save()
        return records.select("key", F.col("value").cast("string").alias("value"))
    folder = _new_folder(topic, "publish")
    _envelope(records, topic).write.mode("errorifexists").format(topic.format).save(folder)
    written = spark.read.format(topic.format).schema(ENVELOPE_SCHEMA).load(folder)
    return written.select("key", F.col("value").cast("string").alias("value"))


def publish_stream(tickets: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of ticket rows; the checkpoint keeps its progress.

    For a file-backed topic every micro-batch writes the folder named after
    its batch id, replaced if the batch is replayed, so a restart repeats
    no message.
    """
    records = topic_records(tickets)
    if topic.is_kafka:
        writer = records.writeStream.format("kafka").options(**kafka_sink_options(topic))
    else:
        run = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            target = f"{topic.path}/stream-{run}-batch-{batch_id:012d}"
            _envelope(batch, topic).write.mode("overwrite").format(topic.format).save(target)

        writer = records.writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def topic_publish(
    tickets: DataFrame, topic: Topic, checkpoint: str | None = None, trigger: dict | None = None
) -> DataFrame | StreamingQuery:
    """Publish ticket rows as keyless JSON messages, from a batch or a stream.

    A batch DataFrame is sent at once and the messages added are returned
    (``publish_batch``); a streaming one starts a query on ``checkpoint``
    and returns it (``publish_stream``).
    """
    if tickets.isStreaming:
        if checkpoint is None:
            raise ValueError("publishing a stream needs a checkpoint")
        return publish_stream(tickets, topic, checkpoint, trigger)
    return publish_batch(tickets.sparkSession, tickets, topic)
