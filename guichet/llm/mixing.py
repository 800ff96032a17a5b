"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guichet.llm.tables import small_side, staged

WORD = r"[^\x20\x09-\x0D]+"
# Resharing ends after one pass per newly capped group of sources; this many is never reached in practice.
MAX_PASSES = 1000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to ``source, weight, source_size``: its share of all sizes by weight.

    A target stops at ``max_repeats`` times the source's size. The excess is
    shared among the other sources by weight, again and again until none is
    above. Only three sums per pass reach the driver.
    """
    most = F.col("source_size") * F.lit(float(max_repeats))
    total = sources.agg(F.sum("source_size").alias("n")).first()["n"] or 0
    level = 0.0
    for _ in range(MAX_PASSES):
        capped = most <= F.col("weight") * F.lit(level)
        sums = sources.agg(
            F.sum(F.when(capped, most)).alias("fixed"), F.sum(F.when(~capped, F.col("weight"))).alias("weight")
        ).first()
        if not sums["weight"]:
            break
        risen = (total - (sums["fixed"] or 0.0)) / sums["weight"]
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(level)))


def copy_plan(documents: DataFrame, weights: DataFrame, size: Column, key: list[str], max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """Every document with ``size, source_size, target, copies``.

    ``weights`` has one row per source: ``source, weight`` (null is a source
    of its own). A source's rate is its target over its size. Each document
    gets the whole part of the rate in copies and one more with probability
    equal to the fraction, drawn from a hash of ``seed`` and ``key``: reruns
    agree, and repeated rows share their draw. Documents of a source without
    weight get no copy. Input columns with the names of added ones are
    replaced.
    """
    sized = documents.withColumn("size", size)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    weighted = weighted.select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    targets = source_targets(staged(weighted, "source-sizes"), max_repeats)
    side = small_side(targets.select(F.col("source").alias("_source"), "source_size", "target"))
    joined = sized.drop("source_size", "target", "copies").join(side, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    rate = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int"))


def mixed(plan: DataFrame) -> DataFrame:
    """One row for every copy of the plan, numbered by ``copy`` from 1."""
    return plan.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight``: the weights repeating over the sources by code point, null last.

    Sources are ranked within their first characters and offset by the
    counts of the earlier ones, so the ranking is spread.
    """
    heads = sources.select("source").distinct().withColumn("head", F.substring("source", 1, 4))
    before = Window.orderBy(F.col("head").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = heads.groupBy("head").count().select(F.col("head").alias("_head"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("head").orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = heads.withColumn("rank", rank).join(offsets, F.col("head").eqNullSafe(F.col("_head")))
    place = F.pmod(F.col("offset") + F.col("rank"), F.lit(len(weights))).cast("int")
    return ranked.select("source", F.get(F.array(*map(F.lit, weights)), place).alias("weight"))
