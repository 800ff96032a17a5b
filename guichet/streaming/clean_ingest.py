"""Live ingestion that stores every new ticket once.

Producers send a message again when they get no answer. A copy sent at most
``RETRY_SECONDS`` after the previous one is a retry, in whatever partition it
lands; a later copy is a new ticket. So a ticket stands for a run of close copies.

A late message can start a run, lengthen one, or join two runs that were already
stored as two tickets. Stored rows are never changed: each micro-batch appends the
tickets that its messages add, and the ones they take back, marked ``stored`` or
``withdrawn``. ``clean_tickets`` reads the net result.

To count runs, time is cut into slots of ``RETRY_SECONDS``. Per payload and slot the
first and last send times are kept, in a table by day. Within a slot all copies are
close, so only the first can start a run, and only the slot before decides. A
micro-batch reads the days around its own messages and nothing else.

Every micro-batch writes folders of its own, replaced if it is replayed after a
failure, and never reads those of its own number. So restarts lose and repeat nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from guichet.functions.decode import payload_text, ticket_struct
from guichet.functions.routing import route_team
from guichet.functions.schema import ENRICHED_SCHEMA
from guichet.functions.timeparse import parse_created_at
from guichet.operators.history import RETRY_SECONDS, no_ticket
from guichet.sources.paths import path_exists

_POSITION = ["topic", "partition", "offset"]
_DAY_MICROS = 86_400_000_000
SENDS_SCHEMA = "digest binary, slot bigint, first bigint, last bigint, day int, batch bigint"
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value binary, batch bigint"


def _runs(sends: DataFrame, pause: int) -> Column:
    """Whether a slot's first copy starts a run, ``before`` and ``after`` the micro-batch."""
    previous = F.max("last").over(Window.partitionBy("state", "digest").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    return F.when(previous.isNull() | (F.col("first") - previous > pause), F.col("state")).otherwise(F.lit(0))


def changed_runs(sent: DataFrame, earlier: DataFrame, pause: int) -> DataFrame:
    """``digest, change, at``: how many runs each payload gains or loses.

    ``sent`` holds the slots of new messages, ``earlier`` those stored
    before. ``at`` is the position of a message with that payload.
    """
    near = sent.select("digest", F.explode(F.array(F.col("slot") - pause, "slot", F.col("slot") + pause)).alias("slot")).distinct()
    earlier = earlier.join(near, ["digest", "slot"], "left_semi").select("digest", "slot", "first", "last")
    later = earlier.unionByName(sent.select("digest", "slot", "first", "last"))
    both = earlier.withColumn("state", F.lit(-1)).unionByName(later.withColumn("state", F.lit(1)))
    slots = both.groupBy("state", "digest", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    changes = slots.withColumn("change", _runs(slots, pause)).groupBy("digest").agg(F.sum("change").alias("change")).where("change != 0")
    return changes.join(sent.groupBy("digest").agg(F.min("at").alias("at")), "digest")


def _earlier_sends(spark: SparkSession, folder: str, days: list[int], batch_id: int) -> DataFrame:
    """Slots of the given days stored by earlier micro-batches."""
    found = [path for path in (f"{folder}/day={day}" for day in days) if path_exists(spark, path)]
    if not found:
        return spark.createDataFrame([], SENDS_SCHEMA)
    return spark.read.schema(SENDS_SCHEMA).option("basePath", folder).parquet(*found).where(F.col("batch") < batch_id)


def ingest_batch(messages: DataFrame, batch_id: int, base: str, retry_seconds: int = RETRY_SECONDS) -> None:
    """Store one micro-batch of messages under ``base``."""
    spark, pause = messages.sparkSession, retry_seconds * 1_000_000
    sent_at = F.unix_micros("timestamp")
    decoded = messages.select(*_POSITION, "timestamp", "value", ticket_struct(payload_text(F.col("value"))).alias("data"))
    decoded = decoded.select("*", "data.*").drop("data").withColumn("digest", F.unhex(F.sha2("value", 256))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = decoded.where(no_ticket()).select(*_POSITION, "timestamp", "value")
        quarantine.write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}")

        slot = sent_at - F.pmod(sent_at, F.lit(pause))
        sends = decoded.where(~no_ticket()).groupBy("digest", slot.alias("slot"))
        sends = sends.agg(F.min(sent_at).alias("first"), F.max(sent_at).alias("last"), F.min(F.struct("partition", "offset")).alias("at"))
        day = F.floor(F.col("slot") / _DAY_MICROS).cast("int")
        sends = sends.withColumn("day", day).persist(StorageLevel.MEMORY_AND_DISK)
        near = F.explode(F.array(*(F.floor((F.col("slot") + shift) / _DAY_MICROS) for shift in (-pause, 0, pause))))
        days = sorted(int(r["day"]) for r in sends.select(near.alias("day")).distinct().collect())

        changes = changed_runs(sends, _earlier_sends(spark, f"{base}/sends", days, batch_id), pause)
        changes = changes.select("change", F.col("at.partition").alias("partition"), F.col("at.offset").alias("offset"))
        tickets = route_team(parse_created_at(decoded.join(changes, ["partition", "offset"])))
        stands = F.when(F.col("change") > 0, "stored").otherwise("withdrawn").alias("status")
        copies = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("change").cast("long")))
        tickets = tickets.select(*ENRICHED_SCHEMA.names, "digest", stands, copies.alias("copy")).drop("copy")
        tickets.write.mode("overwrite").parquet(f"{base}/tickets/batch={batch_id}")

        kept = sends.select("digest", "slot", "first", "last", "day", F.lit(batch_id).cast("long").alias("batch"))
        by_day = kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch")
        by_day.parquet(f"{base}/sends")
        sends.unpersist()
    finally:
        decoded.unpersist()


def stream_clean_ingest(messages: DataFrame, base: str, trigger: dict | None = None, retry_seconds: int = RETRY_SECONDS) -> StreamingQuery:
    """Start, or resume, the ingestion of a message stream into the tables under ``base``.

    ``tickets`` holds stored and withdrawn tickets, ``quarantine`` every
    message without a ticket, retries included, and ``sends`` what is needed
    to know retries. The checkpoint lies beside them.
    """
    writer = messages.writeStream.option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, base, retry_seconds))
    return (writer.trigger(**trigger) if trigger else writer).start()


def clean_tickets(spark: SparkSession, base: str) -> DataFrame:
    """The enriched tickets under ``base``, each once, without those withdrawn.

    Only payloads with a withdrawn ticket are compared; the others pass as they are.
    """
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENRICHED_SCHEMA)
    found = spark.read.schema(f"{fields}, digest binary, status string, batch bigint").parquet(f"{base}/tickets")
    withdrawn = found.where("status = 'withdrawn'")
    stored = found.where("status = 'stored'")
    touched = withdrawn.select("digest").distinct()
    rest = stored.join(touched, "digest", "left_semi").select("digest", *ENRICHED_SCHEMA.names)
    net = rest.exceptAll(withdrawn.select("digest", *ENRICHED_SCHEMA.names))
    return stored.join(touched, "digest", "left_anti").select(*ENRICHED_SCHEMA.names).unionByName(net.select(*ENRICHED_SCHEMA.names))


def quarantined(spark: SparkSession, base: str) -> DataFrame:
    """Messages under ``base`` that hold no ticket, with their payload and topic position."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{base}/quarantine").drop("batch")
