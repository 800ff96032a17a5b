"""Live ticket streams: raw text, enriched rows, running counts, database appends.

The transformations are the batch ones (``guichet.functions``,
``guichet.operators``) applied to a streaming DataFrame. This module adds
the sinks and the life cycle:

* append sinks: Spark's file sink, exactly once through its commit log,
  or the console;
* complete-mode tables (running counts): every micro-batch writes the whole
  table into a folder named after its batch id, replaced if the batch is
  replayed; readers take the newest finished folder;
* the database appender: ``foreachBatch`` that logs the batch id and row
  count, skips empty batches and appends the rest. It delivers at least
  once, so a batch replayed after a failure is appended again.

Every query has its own checkpoint folder, and restarting on the same
folder resumes from the saved offsets and state.
"""

from __future__ import annotations

import datetime
import re
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from guichet.functions.decode import flatten_ticket
from guichet.functions.enrich import decode_with_payload, enrich_tickets, enrich_tickets_compact
from guichet.operators.reports import decode_quality_report, tickets_by_type
from guichet.sinks.jdbc import JdbcConnection, jdbc_append
from guichet.sources.paths import finished_table
from guichet.sources.topic import Topic, topic_stream

CONSOLE_ROWS = 20
# State partitions of the running count: its state is one row per request
# type, so a handful of partitions serve any cluster.
STATE_PARTITIONS = 8
_BATCH_FOLDER = re.compile(r"^batch-(\d+)$")
_START_LOCK = threading.Lock()


@contextmanager
def _shuffle_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a query with its own number of shuffle (and state) partitions.

    A streaming query takes its configuration when it starts, and a
    stateful one keeps that number in its checkpoint for good, so the
    session setting is changed only around ``start()`` and then restored.
    """
    if partitions is None:
        yield
        return
    with _START_LOCK:
        key = "spark.sql.shuffle.partitions"
        previous = spark.conf.get(key)
        spark.conf.set(key, str(partitions))
        try:
            yield
        finally:
            spark.conf.set(key, previous)


# Complete tables that a running query keeps.
KEPT_TABLES = 20


def batch_log_schema() -> T.StructType:
    """One log line per micro-batch of the appender."""
    return T.StructType(
        [
            T.StructField("batch_id", T.LongType(), False),
            T.StructField("nb_rows", T.LongType(), False),
            T.StructField("logged_at", T.TimestampType(), False),
        ]
    )


def raw_text(messages: DataFrame) -> DataFrame:
    """``value``: each message's payload as UTF-8 text, unparsed."""
    return messages.select(F.col("value").cast("string").alias("value"))


def running_count_by_type(messages: DataFrame) -> DataFrame:
    """Count per exact ``type_demande`` since the first start; the only stateful step.

    There is no watermark: nothing expires, and a late ticket counts like
    any other. The state holds one row per distinct type.
    """
    return tickets_by_type(flatten_ticket(messages))


def _with_trigger(writer, trigger: dict | None, name: str | None):
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer


def start_append(
    df: DataFrame,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    trigger: dict | None = None,
    name: str | None = None,
    console_rows: int = CONSOLE_ROWS,
) -> StreamingQuery:
    """Start an append-mode query into files at ``path`` or onto the console.

    The console shows ``console_rows`` untruncated rows per batch.
    """
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "console":
        writer = writer.format("console").option("numRows", str(console_rows)).option("truncate", "false")
    else:
        if path is None:
            raise ValueError("a file sink needs a path")
        writer = writer.format(fmt).option("path", path)
    return _with_trigger(writer, trigger, name).start()


def start_complete(
    df: DataFrame,
    checkpoint: str,
    path: str | None = None,
    trigger: dict | None = None,
    name: str | None = None,
    console_rows: int = CONSOLE_ROWS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a complete-mode query: the whole result table every batch.

    With ``path``, batch ``n`` writes ``path/batch-<n>`` as Parquet, replaced
    on replay; see ``read_complete_table``. The last ``KEPT_TABLES`` tables of
    this run stay, so that a table can be read while newer ones are written;
    older ones are removed. Without ``path``, the table goes
    to the console. ``state_partitions`` sets the number of state partitions
    on the first start; later starts keep the checkpoint's.
    """
    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if path is None:
        writer = writer.format("console").option("numRows", str(console_rows)).option("truncate", "false")
    else:
        written: list[str] = []

        def write_table(batch: DataFrame, batch_id: int) -> None:
            target = f"{path}/batch-{batch_id:012d}"
            batch.write.mode("overwrite").parquet(target)
            written.append(target)
            while len(written) > KEPT_TABLES:
                _remove_folder(batch.sparkSession, written.pop(0))

        writer = writer.foreachBatch(write_table)
    with _shuffle_partitions(df.sparkSession, state_partitions):
        return _with_trigger(writer, trigger, name).start()


def _remove_folder(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_complete_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The finished table that ``start_complete`` wrote last; empty before the first.

    Write times decide, since the batches of a new checkpoint count from 0 again.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches: list[tuple[int, int, str]] = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            match = _BATCH_FOLDER.match(status.getPath().getName())
            if match and status.isDirectory():
                written = max((file.getModificationTime() for file in fs.listStatus(status.getPath())), default=0)
                batches.append((written, int(match.group(1)), status.getPath().toString()))
    for *_, folder in sorted(batches, reverse=True):
        if finished_table(spark, folder):
            return spark.read.schema(schema).parquet(folder)
    return spark.createDataFrame([], schema)


def start_batch_appender(
    df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    log_path: str | None = None,
    trigger: dict | None = None,
    name: str | None = None,
    log: Callable[[str], None] = print,
) -> StreamingQuery:
    """Append each micro-batch with ``write_batch``; at least once.

    Every batch is logged once written, with its id and row count (to ``log`` and, with
    ``log_path``, as a row appended to a Parquet log). An empty batch writes
    nothing. The batch is persisted so that counting and writing read the
    source once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = batch.count()
            if rows > 0:
                write_batch(batch, batch_id)
            log(f"micro-batch {batch_id}: wrote {rows} tickets")
        finally:
            batch.unpersist()
        if log_path is not None:
            spark = batch.sparkSession
            line = spark.createDataFrame([(int(batch_id), int(rows), _utc_now())], batch_log_schema())
            line.write.mode("append").parquet(log_path)

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _with_trigger(writer, trigger, name).start()


def _utc_now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def await_queries(queries: Sequence[StreamingQuery], poll_seconds: float = 1.0, timeout_seconds: float | None = None) -> None:
    """Wait until every query has stopped; if one fails, stop the others and raise."""
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while True:
            for query in queries:
                if not query.isActive and query.exception() is not None:
                    raise query.exception()
            active = [q for q in queries if q.isActive]
            if not active:
                return
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError("streaming queries still running")
            active[0].awaitTermination(poll_seconds)
    except BaseException:
        for query in queries:
            if query.isActive:
                query.stop()
        raise


def stream_raw_text(messages: DataFrame, checkpoint: str, path: str | None = None, fmt: str = "console", trigger: dict | None = None) -> StreamingQuery:
    """Show (or write) each new message's payload as text, in append mode."""
    return start_append(raw_text(messages), checkpoint, path, fmt, trigger, name=None)


def stream_enriched(messages: DataFrame, checkpoint: str, path: str | None = None, fmt: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Emit each new message's enriched ticket once, without state."""
    return start_append(enrich_tickets(messages), checkpoint, path, fmt, trigger)


def stream_count_by_type(
    messages: DataFrame,
    checkpoint: str,
    path: str | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Running count per request type, the whole table every batch."""
    return start_complete(running_count_by_type(messages), checkpoint, path, trigger, state_partitions=state_partitions)


def running_decode_quality(messages: DataFrame) -> DataFrame:
    """Messages per decode outcome since the first start; state is five counts."""
    return decode_quality_report(decode_with_payload(messages))


def stream_decode_quality(
    messages: DataFrame, checkpoint: str, path: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Watch producers live: running counts of null, undecodable and badly dated messages.

    The whole five-row table is emitted every batch, to ``path`` or the console.
    """
    return start_complete(running_decode_quality(messages), checkpoint, path, trigger)


def stream_monitor(
    messages: DataFrame,
    rows_path: str | None,
    counts_path: str | None,
    checkpoint_root: str,
    trigger: dict | None = None,
    rows_format: str = "parquet",
) -> list[StreamingQuery]:
    """Start the enriched rows and the running count over one stream definition.

    Each query has its own checkpoint under ``checkpoint_root``. Wait on
    them with ``await_queries``, which stops both when either fails.
    """
    rows = stream_enriched(messages, f"{checkpoint_root}/enriched", rows_path, rows_format, trigger)
    try:
        counts = stream_count_by_type(messages, f"{checkpoint_root}/count_by_type", counts_path, trigger)
    except BaseException:
        rows.stop()
        raise
    return [rows, counts]


def start_ticket_monitor(
    spark: SparkSession,
    topic: Topic,
    base: str,
    start_offsets: DataFrame | None = None,
    trigger: dict | None = None,
    fail_on_data_loss: bool = True,
    max_files_per_trigger: int | None = None,
    console: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start, or resume after a stop, the enriched-row and running-count streams.

    Everything lives under ``base``: ``start_offsets/`` (first-start
    positions of a file-backed topic), ``checkpoints/``, ``enriched/`` and
    ``counts/``. Calling it again on the same ``base`` continues from the
    saved offsets and counts: nothing before the first-start position is
    read, and no message is lost or repeated in the enriched rows. With
    ``console``, both go to the console instead (20 untruncated enriched
    rows and the whole count table per batch); only the positions and
    checkpoints are kept under ``base``. ``max_offsets_per_trigger`` (Kafka)
    and ``max_files_per_trigger`` bound a micro-batch.
    """
    messages = topic_stream(
        spark,
        topic,
        positions_dir=f"{base}/start_offsets",
        start_offsets=start_offsets,
        fail_on_data_loss=fail_on_data_loss,
        max_files_per_trigger=max_files_per_trigger,
        max_offsets_per_trigger=max_offsets_per_trigger,
    )
    if console:
        return stream_monitor(messages, None, None, f"{base}/checkpoints", trigger, rows_format="console")
    return stream_monitor(messages, f"{base}/enriched", f"{base}/counts", f"{base}/checkpoints", trigger)


def monitor_counts(spark: SparkSession, base: str) -> DataFrame:
    """The newest running count by type of the monitor under ``base``."""
    return read_complete_table(spark, f"{base}/counts", "type_demande string, nb_tickets bigint")


def stream_to_jdbc(
    messages: DataFrame,
    conn: JdbcConnection,
    checkpoint: str,
    table: str = "tickets_enriched",
    log_path: str | None = None,
    trigger: dict | None = None,
    num_partitions: int | None = None,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append each new message's compact enriched row to a database table.

    Delivery is at least once: a replayed micro-batch is appended again.
    ``num_partitions`` caps the connections a micro-batch opens and
    ``batch_size`` the rows per insert round trip.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        jdbc_append(batch, conn, table, num_partitions=num_partitions, batch_size=batch_size)

    return start_batch_appender(enrich_tickets_compact(messages), checkpoint, write_batch, log_path, trigger)
