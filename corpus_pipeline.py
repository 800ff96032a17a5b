"""A training corpus in five stages: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage
before it kept and ``folder`` holds the tables. All but the last return the
columns of ``documents``. Columns that the operators don't know pass through every
stage unchanged, whatever their names; only ``shard`` and ``slot`` are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.llm.decontaminate import contamination
from guichet.llm.mixing import copy_plan, cycled_weights, mixed, word_count
from guichet.llm.quality_rules import judged, too_short_or_repetitive
from guichet.llm.sharding import balanced_shards
from guichet.llm.simhash import one_per_group
from guichet.llm.tables import staged

SHARDS = 24
KNOWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def unmixed(stage: Stage) -> Stage:
    """``stage`` with the columns it doesn't know set aside in one, so that none meets a column it makes."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [name for name in docs.columns if name not in KNOWN_COLUMNS]
        if not others:
            return stage(spark, docs, folder)
        known = [name for name in docs.columns if name in KNOWN_COLUMNS]
        kept = stage(spark, docs.select(*known, F.struct(*(F.col(f"`{name}`") for name in others)).alias("other_columns")), folder)
        added = [name for name in kept.columns if name not in (*known, "other_columns")]
        back = [F.col(name) if name in known else F.col(f"other_columns.`{name}`").alias(name) for name in docs.columns if name not in added]
        return kept.select(*back, *added)

    return run_stage


@unmixed
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judged(docs, labels, too_short_or_repetitive()).where("kept").select(*docs.columns)


@unmixed
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_per_group(docs)


@unmixed
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination(docs, benchmark).where("not contaminated").select(*docs.columns)


@unmixed
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources."""
    plan = copy_plan(docs, cycled_weights(docs), word_count(F.col("text")), ["doc_id"])
    return mixed(plan).select(*docs.columns)


@unmixed
def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their slot in it; copies share a shard where they fit."""
    return balanced_shards(docs, F.xxhash64(F.coalesce("text", F.lit(""))), SHARDS)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
