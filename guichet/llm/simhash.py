"""Near-duplicates by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.llm.arrow import map_pieces
from guichet.llm.tables import staged

# A-Z become a-z; every other byte stays.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
HASHES_AT_ONCE = 1 << 16
HALF_BITS = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are ``shingle`` consecutive lower-case words, repeats included;
    a shorter text is one shingle, and a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, count, HASHES_AT_ONCE):
        stop = min(count, start + HASHES_AT_ONCE)
        shifted = [words[start + k : stop + k] for k in range(min(shingle, len(words)))]
        hashes = np.array([digest(join(s), SEED) for s in zip(*shifted)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, shingle: int = 3, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all but the text) and ``fingerprint``, a long with the 64 bits."""
    names = keep if keep is not None else [c for c in documents.columns if c not in (text_col, "fingerprint")]
    schema = T.StructType([*(documents.schema[name] for name in names), T.StructField("fingerprint", T.LongType())])

    def apply(columns: dict[str, list]) -> dict[str, list]:
        prints = np.array([fingerprint(text, shingle) for text in columns[text_col]], dtype=np.uint64)
        return {name: columns[name] for name in names} | {"fingerprint": prints.view(np.int64)}

    return map_pieces(documents.select(*dict.fromkeys([*names, text_col])), apply, schema)


def _ball(radius: int) -> list[int]:
    """Every mask of ``HALF_BITS`` bits with at most ``radius`` of them set."""
    return [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(HALF_BITS), size)]


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: every two distinct fingerprints that differ in 1 to ``max_distance`` bits, once.

    A fingerprint has two segments of 32 bits. If two fingerprints are that
    close, their first segments differ in at most half the distance, or
    their second ones in less than what is left. So the ball of that radius
    around each segment is enumerated and looked up among the segments of
    all fingerprints, and the whole distance is verified. Of two segments
    only the lower looks for the higher, which halves the lookups.
    """
    segment = lambda value, index: F.shiftrightunsigned(value, HALF_BITS) if index == 0 else value.bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    first = max_distance // 2
    value = F.col("fingerprint")
    table, lookups = [], []
    for index, radius in enumerate((first, max_distance - first - 1)):
        if radius < 0:
            continue
        own = segment(value, index)
        ball = F.transform(F.lit(_ball(radius)).cast("array<bigint>"), lambda mask: own.bitwiseXOR(mask))
        table.append(F.struct(F.lit(index).alias("segment"), own.alias("key")))
        lookups.append(F.transform(F.filter(ball, lambda key: key >= own), lambda key: F.struct(F.lit(index).alias("segment"), key.alias("key"))))
    entries = prints.select(value.alias("b"), F.inline(F.array(*table)))
    probes = prints.select(value.alias("a"), F.inline(F.concat(*lookups)))
    same_segment = segment(F.col("a"), 0) == segment(F.col("b"), 0)
    same_other = segment(F.col("a"), 1) == segment(F.col("b"), 1)
    once = F.when(F.when(entries["segment"] == 0, same_segment).otherwise(same_other), F.col("a") < F.col("b")).otherwise(F.lit(True))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    joined = probes.join(entries, (probes["segment"] == entries["segment"]) & (probes["key"] == entries["key"]) & close & once)
    return joined.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable over the edges ``a, b``, for every node in them.

    Alternates two steps until nothing changes: each node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.
    The edges shrink to stars around the roots in a few rounds. Every round
    is written to the shared folder.
    """
    edges = staged(edges.select("a", "b"), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("root").alias("a"), "b").where("a < b").distinct()
        large = staged(large, "links")
        least = large.groupBy("b").agg(F.min("a").alias("root"))
        small = large.join(least, "b").select("root", "a", "b")
        linked = small.select(F.col("root").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a < b").distinct()
        edges = staged(linked, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest id reachable over fingerprints that
    differ in at most ``max_distance`` bits; equal fingerprints are linked,
    texts without words (all 0) included. Null ids take part in linking but
    never name a component. Repeated rows stay rows of their own.
    """
    prints = staged(with_fingerprint(documents, shingle, text_col, [id_col]), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "fingerprint-classes")
    roots = components(close_pairs(classes, max_distance))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(id_col, "fingerprint", "component_id")


def one_per_group(documents: DataFrame, shingle: int = 3, max_distance: int = 2, text_col: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, repeated rows included."""
    rows = staged(documents.withColumn("_row", F.monotonically_increasing_id()), "fingerprint-rows")
    groups = near_duplicates(rows, shingle, max_distance, "_row", text_col)
    return rows.join(groups.where("_row = component_id").select("_row"), "_row", "left_semi").select(*documents.columns)


def hex_fingerprint(value: Column) -> Column:
    """The 64 bits as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
