"""The ticket topic as a batch snapshot, a live stream or a replayed stream.

A ``Topic`` is either a Kafka topic or a folder of files holding the same
message envelope (``key, value, topic, partition, offset, timestamp,
timestampType``), read by Spark's own file source. Downstream code sees the
same columns either way.

Start positions of a live stream. Kafka keeps them in the query checkpoint.
For a file-backed topic, the position of each partition at first start
(its latest offset then, or a caller's table) is written once to a folder
beside the checkpoint. Every later start reads that folder back, so the
saved position wins over "latest" and nothing older is ever read. A
partition that appears later has no saved position and is read from its
first offset.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.functions.schema import ENVELOPE_SCHEMA
from guichet.operators.reports import offset_gaps
from guichet.sources.paths import finished_table, path_exists

# Position tables are broadcast to the scan when they have at most this many
# rows (one row per topic partition); larger ones are joined by a shuffle.
MAX_BROADCAST_POSITIONS = 100_000
# A file stream forgets, and then ignores, files so much older than its newest one. Spark's week would drop
# copied files that keep their times. The price is an entry in the driver's memory for every file read; a
# topic's own ``maxFileAge`` option bounds it.
MAX_FILE_AGE = "36500d"
ENVELOPE_COLUMNS: tuple[str, ...] = tuple(f.name for f in ENVELOPE_SCHEMA.fields)


@dataclass(frozen=True, eq=False)
class Topic:
    """Where the messages of one topic are read from and published to."""

    name: str
    format: str = "kafka"
    path: str | None = None
    file_pattern: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def kafka(cls, name: str, bootstrap_servers: str, **options: str) -> Topic:
        """A Kafka topic; ``options`` are passed to Spark's Kafka source and sink."""
        return cls(name=name, options={"kafka.bootstrap.servers": bootstrap_servers, **options})

    @classmethod
    def files(cls, name: str, path: str, file_pattern: str | None = None, format: str = "parquet", **options: str) -> Topic:
        """A file-backed topic: envelope files under ``path`` (subfolders included).

        ``file_pattern`` keeps only files whose name matches the glob. A
        ``path`` naming a single file is read as its folder and that name.
        """
        return cls(name=name, format=format, path=path, file_pattern=file_pattern, options=dict(options))

    @property
    def is_kafka(self) -> bool:
        """Whether the topic lives in Kafka rather than in files."""
        return self.format == "kafka"


def kafka_end_offsets(spark: SparkSession, topic: Topic) -> dict[int, int]:
    """Next offset of every partition of a Kafka topic now, asked once from the broker."""
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.HashMap()
    for key, value in topic.options.items():
        if key.startswith("kafka."):
            settings.put(key.removeprefix("kafka."), value)
    kafka = jvm.org.apache.kafka
    admin = kafka.clients.admin.Admin.create(settings)
    try:
        names = jvm.java.util.Collections.singletonList(topic.name)
        described = admin.describeTopics(names).allTopicNames().get().get(topic.name)
        wanted = jvm.java.util.HashMap()
        for partition in described.partitions():
            wanted.put(kafka.common.TopicPartition(topic.name, partition.partition()), kafka.clients.admin.OffsetSpec.latest())
        found = admin.listOffsets(wanted).all().get()
        return {entry.getKey().partition(): entry.getValue().offset() for entry in found.entrySet()}
    finally:
        admin.close()


def kafka_snapshot_options(topic: Topic, end_offsets: dict[int, int], min_partitions: int) -> dict[str, str]:
    """Options of Spark's Kafka source for a bounded read, earliest to fixed end offsets."""
    return {
        **topic.options,
        "subscribe": topic.name,
        "startingOffsets": "earliest",
        "endingOffsets": json.dumps({topic.name: {str(p): end for p, end in sorted(end_offsets.items())}}),
        "minPartitions": str(min_partitions),
    }


def kafka_stream_options(
    topic: Topic,
    starting_offsets: str,
    fail_on_data_loss: bool,
    max_offsets_per_trigger: int | None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for a stream; the checkpoint overrides the start."""
    options = {
        **topic.options,
        "subscribe": topic.name,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        options["minPartitions"] = str(min_partitions)
    return options


def _file_reader(reader, topic: Topic, **extra: str):
    reader = reader.format(topic.format).schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
    if topic.file_pattern:
        reader = reader.option("pathGlobFilter", topic.file_pattern)
    return reader.options(**extra).options(**topic.options)


def _resolved(spark: SparkSession, topic: Topic) -> Topic:
    """A file-backed topic given as one file becomes its folder and that file's name.

    Spark's streaming file source reads folders only; the batch reader then
    sees exactly the same files.
    """
    if topic.is_kafka or topic.path is None:
        return topic
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(topic.path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.isFile(path):
        return topic
    return Topic(topic.name, topic.format, path.getParent().toString(), path.getName(), dict(topic.options))


def _this_topic(messages: DataFrame, topic: Topic) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic.name)).select(*ENVELOPE_COLUMNS)


def topic_snapshot(spark: SparkSession, topic: Topic, min_partitions: int | None = None) -> DataFrame:
    """Every retained message, earliest to latest, envelope unchanged.

    The end is fixed once, when this is called, so every action on the
    result sees the same messages while producers keep sending: for Kafka
    by the end offset of each partition, for files by the listing Spark
    takes when the DataFrame is created.

    Kafka's offset ranges are split into at least ``min_partitions`` tasks
    (default: the cluster's default parallelism). A file-backed topic is
    read as its files split, with no shuffle; only if ``min_partitions`` is
    given is it spread round-robin, which helps where few large row groups
    would leave most of a cluster idle.
    """
    topic = _resolved(spark, topic)
    if topic.is_kafka:
        options = kafka_snapshot_options(topic, kafka_end_offsets(spark, topic), _wanted(spark, min_partitions))
        return spark.read.format("kafka").options(**options).load()
    messages = _this_topic(_file_reader(spark.read, topic).load(topic.path), topic)
    return _spread(messages, min_partitions)


def _spread(messages: DataFrame, partitions: int | None) -> DataFrame:
    """Spread messages round-robin over ``partitions`` tasks; unchanged without a number.

    Round-robin is even whatever the keys. Spark sorts each input split before dealing it
    out, so a retried task receives the same rows.
    """
    return messages.repartition(partitions) if partitions is not None else messages


def _wanted(spark: SparkSession, min_partitions: int | None) -> int:
    return min_partitions if min_partitions is not None else spark.sparkContext.defaultParallelism


def latest_offsets(messages: DataFrame) -> DataFrame:
    """``topic, partition, start_offset``: the next offset of every partition."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("start_offset"))


POSITIONS_SCHEMA = "topic string, partition int, start_offset bigint"


def saved_start_offsets(
    spark: SparkSession, topic: Topic, positions_dir: str, start_offsets: DataFrame | None = None
) -> DataFrame:
    """First-start positions of a stream, written once and then reused.

    If ``positions_dir`` holds a finished table (see ``finished_table``), it
    is returned as saved. Otherwise ``start_offsets`` (or, when
    not given, each partition's latest offset now) is written there first.
    A folder left unfinished by a failed first start is reported rather than
    replaced, since the stream's checkpoint may already depend on it.
    """
    if not finished_table(spark, positions_dir):
        if path_exists(spark, positions_dir):
            raise RuntimeError(f"unfinished start positions in {positions_dir}; check it before restarting")
        positions = start_offsets if start_offsets is not None else latest_offsets(topic_snapshot(spark, topic))
        positions.select(
            F.col("topic").cast("string"), F.col("partition").cast("int"), F.col("start_offset").cast("bigint")
        ).write.mode("errorifexists").parquet(positions_dir)
    return spark.read.schema(POSITIONS_SCHEMA).parquet(positions_dir)


def only_new_messages(messages: DataFrame, positions: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_POSITIONS) -> DataFrame:
    """Messages at or after their partition's start offset, in batch or streaming.

    A partition without a position is kept whole. The position table has
    one row per partition; it is broadcast when its size is within
    ``max_broadcast_rows``, so the message side is never shuffled by its few
    partition keys.
    """
    side = positions.select("topic", "partition", "start_offset")
    if side.count() <= max_broadcast_rows:
        side = F.broadcast(side)
    joined = messages.join(side, on=["topic", "partition"], how="left")
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return joined.where(keep).select(*ENVELOPE_COLUMNS)


def require_all_offsets(messages: DataFrame, positions: DataFrame | None = None) -> None:
    """Raise if messages are missing from a partition, in between or at the start.

    With ``positions`` (``topic, partition, start_offset``), the first
    message of a partition must stand at its position; one without a
    position may start anywhere. Reads two envelope columns and brings one
    row to the driver.
    """
    found = offset_gaps(messages)
    if positions is not None:
        found = found.join(positions.select("topic", "partition", "start_offset"), ["topic", "partition"], "left")
        found = found.withColumn("missing", F.col("missing") + F.coalesce(F.col("first_offset") - F.col("start_offset"), F.lit(0)))
        found = found.withColumn("first_offset", F.coalesce("start_offset", "first_offset"))
    gap = found.where("missing > 0").orderBy("partition").first()
    if gap is not None:
        raise RuntimeError(
            f"{gap['missing']} messages are missing from partition {gap['partition']} of {gap['topic']} between offsets "
            f"{gap['first_offset']} and {gap['last_offset']}; start with fail_on_data_loss=False to go on without them"
        )


def check_new_offsets(spark: SparkSession, topic: Topic, positions: DataFrame, checked_dir: str) -> None:
    """Raise if unread messages of a file-backed topic are missing; look only at those not checked before.

    The offsets checked so far are kept in ``checked_dir``, one row per
    partition and start. Files checked before are skipped by their offset
    statistics; a partition added since has a higher number than the others.
    """
    messages = topic_snapshot(spark, topic)
    if finished_table(spark, checked_dir):
        checked = spark.read.schema(POSITIONS_SCHEMA).parquet(checked_dir)
        positions = positions.unionByName(checked).groupBy("topic", "partition").agg(F.max("start_offset").alias("start_offset"))
        known = positions.where(F.col("topic") == topic.name).agg(F.min("start_offset").alias("least"), F.max("partition").alias("last")).first()
        if known["least"] is not None:
            messages = messages.where((F.col("offset") >= known["least"]) | (F.col("partition") > known["last"]))
    messages = only_new_messages(messages, positions)
    require_all_offsets(messages, positions)
    latest_offsets(messages).write.mode("append").parquet(checked_dir)


def kafka_start_json(topic: Topic, start_offsets: DataFrame, partitions: Iterable[int]) -> str:
    """``startingOffsets`` JSON that names every partition of the topic.

    A partition without a row in ``start_offsets`` is read from its earliest
    offset (-2); rows of partitions that the topic lacks are left out.
    """
    known = start_offsets.where(F.col("topic") == topic.name).select("partition", "start_offset")
    saved = {r["partition"]: int(r["start_offset"]) for r in known.toLocalIterator()}
    return json.dumps({topic.name: {str(p): saved.get(p, -2) for p in sorted(partitions)}})


def topic_stream(
    spark: SparkSession,
    topic: Topic,
    positions_dir: str | None = None,
    start_offsets: DataFrame | None = None,
    fail_on_data_loss: bool = True,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Unbounded read of the messages that arrive after the first start.

    Kafka starts at ``latest`` (or at ``start_offsets``) on the first start
    and at the checkpoint afterwards. A file-backed topic needs
    ``positions_dir`` to keep its first-start positions (see
    ``saved_start_offsets``). By default lost data stops the query: offsets
    deleted from Kafka, files listed but gone, or, at each start of a
    file-backed stream, offsets missing after those checked at the start
    before, the oldest ones included. So keep a file until the stream has
    been started again after reading it. With
    ``fail_on_data_loss=False`` the missing messages are simply absent.

    ``min_partitions`` works as in ``topic_snapshot``, for each micro-batch.
    Files of any age are read (see ``MAX_FILE_AGE``).
    """
    if topic.is_kafka:
        start = "latest" if start_offsets is None else kafka_start_json(topic, start_offsets, kafka_end_offsets(spark, topic))
        options = kafka_stream_options(topic, start, fail_on_data_loss, max_offsets_per_trigger, _wanted(spark, min_partitions))
        return spark.readStream.format("kafka").options(**options).load()
    if positions_dir is None:
        raise ValueError("a file-backed topic stream needs positions_dir beside its checkpoint")
    positions = saved_start_offsets(spark, topic, positions_dir, start_offsets)
    if fail_on_data_loss:
        check_new_offsets(spark, topic, positions, f"{positions_dir.rstrip('/')}-checked")
    messages = only_new_messages(_file_stream(spark, topic, fail_on_data_loss, max_files_per_trigger), positions)
    return _spread(messages, min_partitions)


def _file_stream(spark: SparkSession, topic: Topic, fail_on_data_loss: bool, max_files_per_trigger: int | None) -> DataFrame:
    topic = _resolved(spark, topic)
    extra = {"ignoreMissingFiles": str(not fail_on_data_loss).lower(), "maxFileAge": MAX_FILE_AGE}
    if max_files_per_trigger is not None:
        extra["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return _this_topic(_file_reader(spark.readStream, topic, **extra).load(topic.path), topic)


def topic_replay(
    spark: SparkSession,
    topic: Topic,
    fail_on_data_loss: bool = True,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The whole backlog from the earliest offset, then every new message.

    Only the first start begins at the earliest offset; afterwards the query
    checkpoint holds the position, as a consumer group would. Lost data is
    treated as in ``topic_stream``.
    """
    if topic.is_kafka:
        options = kafka_stream_options(topic, "earliest", fail_on_data_loss, max_offsets_per_trigger, _wanted(spark, min_partitions))
        return spark.readStream.format("kafka").options(**options).load()
    if fail_on_data_loss:
        require_all_offsets(topic_snapshot(spark, topic))
    messages = _file_stream(spark, topic, fail_on_data_loss, max_files_per_trigger)
    return _spread(messages, min_partitions)
