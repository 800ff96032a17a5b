"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

Each reads whole tables (``documents``, ``benchmark``, ``labels``) and returns
one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guichet.llm.decontaminate import contamination
from guichet.llm.infilling import verified
from guichet.llm.line_chunks import without_repeated_chunks
from guichet.llm.lm_scores import cross_entropy_difference
from guichet.llm.merkle import leaf_digest, proof_digest, proven
from guichet.llm.minhash import similar_groups
from guichet.llm.mixing import copy_plan, cycled_weights, word_count
from guichet.llm.quality_rules import judged, too_short_or_repetitive
from guichet.llm.secrets import KINDS, secret_spans
from guichet.llm.sharding import balanced_shards
from guichet.llm.simhash import hex_fingerprint, near_duplicates
from guichet.llm.token_counts import token_counts
from guichet.sources.paths import shared_dir

SHARDS = 24
MAX_TOKENS = 512
TOKENIZER = "byte_bpe_50k.json"
# One in this many documents is presented with a changed length, to show that its proof then fails.
TAMPERED = 7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of equal row counts, equal texts together where they fit.

    ``size`` is the UTF-8 length of the text plus 8. ``grown_shard`` is null:
    the law is about rows, not keys.
    """
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link")
    )
    sharded = balanced_shards(documents, F.col("link"), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secret_spans(_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(count, KINDS[:-1]), F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark, and the items found."""
    found = contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated", "spans")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed by the weights 1, 2, 3 in turn."""
    documents = _table(spark, folder, "documents")
    plan = copy_plan(documents.select("doc_id", "text", "source"), cycled_weights(documents), word_count(F.col("text")), ["doc_id"])
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document resembles the good, harmless labelled documents than the whole corpus."""
    targets = _table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return cross_entropy_difference(_table(spark, folder, "documents"), targets)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    verdict = judged(documents, _table(spark, folder, "labels"), too_short_or_repetitive(), keep_text=False)
    return verdict.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines, or of one long line, that stand in an earlier one."""
    return without_repeated_chunks(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    The tokenizer file is looked up in the folder that ``TOKENIZER_DIR`` names.
    Counts are kept for later runs in ``guichet/token-counts`` under the shared folder.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = token_counts(_table(spark, folder, "documents"), tokenizer, f"{shared_dir(spark)}/guichet/token-counts")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped where they share at least 80% of their four-word shingles."""
    return similar_groups(_table(spark, folder, "documents"), 4)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest of the table, by language, and whether its proof holds.

    One document in seven is presented with a changed length and fails,
    unless it has none.
    """
    leaf = lambda n_chars: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    longer = F.col("n_chars").cast("decimal(20,0)") + 1
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0
    presented = F.when(tampered, leaf(longer)).otherwise(leaf(F.col("n_chars")))
    found = proven(_table(spark, folder, "documents"), leaf(F.col("n_chars")), F.col("lang"), presented)
    holds = (F.col("folded_root") == F.col("root")).alias("verified")
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", holds)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    found = verified(_table(spark, folder, "documents"))
    middle = (F.col("end") - F.col("start")).alias("middle_chars")
    return found.select("doc_id", "n", "form", F.col("start").alias("prefix_chars"), middle, "output_sha256", "restored_sha256")
