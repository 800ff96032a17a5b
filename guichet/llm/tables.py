"""Working tables and row numbering shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guichet.sources.paths import scratch_dir

# Rows of one key are numbered in this many independent buckets.
NUMBER_BUCKETS = 1024
# Side tables with at most this many rows may be broadcast.
MAX_BROADCAST_ROWS = 100_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Cuts the lineage, so a lost executor costs a reread and generated row
    ids stay what they were.
    """
    folder = scratch_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def running_total(df: DataFrame, within: list[str], order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the same ``within`` key.

    Rows are ordered by a hash bucket, then by ``order``. Only one bucket of
    a key meets in a task, so a key that holds most rows is still spread.
    ``within`` columns must not be null.
    """
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(NUMBER_BUCKETS))).withColumn("_amount", amount)
    keys = [*within, "_bucket"]
    sums = spread.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = spread.withColumn("_before", F.coalesce(F.sum("_amount").over(before), F.lit(0)))
    total = (F.col("_offset") + F.col("_before")).cast("long")
    return local.join(offsets, keys).withColumn(name, total).drop("_bucket", "_amount", "_before", "_offset")


def numbered(df: DataFrame, within: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each ``within`` key."""
    return running_total(df, within, order, F.lit(1), name)


def ranked(df: DataFrame, within: list[str], order: list[str], rank: str, size: str) -> DataFrame:
    """Add ``rank``, gapless from 0 in the order of ``order`` within each ``within`` key, and ``size``, the key's rows.

    Rows are sorted by range, so a key that holds most rows is spread over
    many tasks. ``df`` is read twice and should be a stored table. ``within``
    columns must not be null.
    """
    by = [*within, *order]
    laid = staged(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    laid = laid.withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = laid.groupBy(*within, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")
    runs = runs.select(*within, "_part", before.alias("_shift"), F.sum("_rows").over(Window.partitionBy(*within)).alias(size))
    placed = laid.join(small_side(staged(runs, "ranked-runs")), [*within, "_part"])
    return placed.withColumn(rank, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
