"""Near-duplicates by word shingles: circulant MinHash finds candidates, full sets confirm them.

Every shingle is a position on a circle of 2^32 places, given by a first
permutation. A second permutation numbers the places; coordinate k of a signature
is the smallest number among the set's places after the circle has been turned by
k. So two permutations give all coordinates.

Sets that share a band of coordinates are candidates. Small bands compare all their
sets. In a crowded band that would grow with the square of its sets, so there a
set is compared with the two best connected members only. What that may miss is
found by shared rare shingles: two sets as similar as asked for must share one of
their rarest shingles, so looking only those up loses nothing. Most sets of a
crowded band are in one component by then, and pairs inside it need no comparison.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.llm.arrow import map_pieces
from guichet.llm.simhash import components
from guichet.llm.tables import small_side, staged

# Sets with a similarity of 0.8 share a band with a probability of 0.99995.
BANDS, BAND_ROWS = 25, 5
# Bands with more sets than this are crowded.
CROWD = 16
# Members that every set of a crowded band is compared with.
HUBS = 2
# Pairs that share a text are joined with it in lots of this size.
PAIRS_AT_ONCE = 4096
SIMILAR_PERCENT = 80

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SHINGLES_AT_ONCE = 4096


def shingles(text: str | None, size: int) -> set[bytes]:
    """Distinct runs of ``size`` lower-case words; a shorter text is one run, and one without words has none."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if len(words) <= size:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def _permuted(places: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit numbers: odd factors and shifts, all of which can be undone."""
    places = (places ^ (places >> np.uint32(16))) * np.uint32(first)
    places = (places ^ (places >> np.uint32(15))) * np.uint32(second)
    return places ^ (places >> np.uint32(16))


def signature(found: set[bytes]) -> np.ndarray:
    """The circulant MinHash coordinates of a set with at least one shingle."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    places = _permuted((hashes >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    turns = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)
    least = np.full(len(turns), np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(places), _SHINGLES_AT_ONCE):
        turned = places[start : start + _SHINGLES_AT_ONCE, None] + turns
        np.minimum(least, _permuted(turned, 0x21F0AAAD, 0xD35A2D97).min(axis=0), out=least)
    return least


def bands(found: set[bytes]) -> list[int]:
    """One signed 64-bit key for each band of the signature."""
    rows = signature(found).reshape(BANDS, BAND_ROWS)
    keys = [xxhash.xxh3_64_intdigest(row.tobytes(), seed=band) for band, row in enumerate(rows)]
    return np.array(keys, dtype=np.uint64).view(np.int64).tolist()


def keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key, text, text_hash`` of each document."""
    return documents.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))


def with_signatures(documents: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``key, text_hash, set, n_shingles, bands, row``: the digest of each document's set, null if it is empty, and its bands."""
    added = [T.StructField("set", T.BinaryType()), T.StructField("n_shingles", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    schema = T.StructType([T.StructField("key", documents.schema[id_col].dataType), T.StructField("text_hash", T.LongType()), *added])

    def sign(columns: dict[str, list]) -> dict[str, list]:
        sets = [shingles(text, size) for text in columns["text"]]
        digests = [xxhash.xxh3_128_digest(b"\n".join(sorted(found))) if found else None for found in sets]
        return columns | {"set": digests, "n_shingles": [len(found) for found in sets], "bands": [bands(found) if found else None for found in sets]}

    return map_pieces(keyed(documents, id_col, text_col), sign, schema).withColumn("row", F.monotonically_increasing_id())


def candidate_texts(documents: DataFrame, met: DataFrame) -> DataFrame:
    """``row, text`` for the rows of ``met``, found again among ``keyed`` documents by ``key`` and ``text_hash``."""
    wanted = small_side(met.withColumnRenamed("key", "wanted").withColumnRenamed("text_hash", "wanted_hash"))
    same = F.col("key").eqNullSafe(F.col("wanted")) & (F.col("text_hash") == F.col("wanted_hash"))
    texts = staged(documents.join(wanted, same).select("row", "text"), "candidate-texts")
    # Only rows that repeat both id and text are found more than once.
    return texts if texts.count() == met.count() else staged(texts.dropDuplicates(["row"]), "candidate-texts")


def _similar(a: set, b: set, percent: int) -> bool:
    return 100 * len(a & b) >= percent * len(a | b)


def _fits(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.lit(100) * F.least(a, b) >= F.lit(percent) * F.greatest(a, b)


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of rows whose full shingle sets are similar enough.

    The text of a row that stands in very many pairs is joined in lots, so that no task gets them all.
    """
    pairs = staged(pairs.select("a", "b").distinct(), "candidate-pairs")

    def with_text(found: DataFrame, side: str) -> DataFrame:
        lots = found.groupBy(side).agg(F.floor(F.count("*") / PAIRS_AT_ONCE).alias("lots"))
        lot = F.explode(F.sequence(F.lit(0).cast("long"), "lots")).alias("lot")
        own = texts.select(F.col("row").alias(side), "text").join(lots, side).select(side, lot, F.col("text").alias(f"text_{side}"))
        other = "b" if side == "a" else "a"
        dealt = found.join(lots, side).withColumn("lot", F.pmod(F.xxhash64(other), F.col("lots") + 1))
        return dealt.drop("lots").join(own, [side, "lot"]).drop("lot")

    def compare(columns: dict[str, list]) -> dict[str, list]:
        known = {text: shingles(text, size) for text in {*columns["text_a"], *columns["text_b"]}}
        kept = [i for i, (a, b) in enumerate(zip(columns["text_a"], columns["text_b"])) if _similar(known[a], known[b], percent)]
        return {"a": [columns["a"][i] for i in kept], "b": [columns["b"][i] for i in kept]}

    return map_pieces(with_text(with_text(pairs, "b"), "a"), compare, T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def band_pairs(entries: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs ``a, b``, and the ``row`` of every set in a crowded band.

    ``entries`` holds ``row, n, band`` for sets that share a band with others, and ``members``, the band's sets.
    """
    few = entries.where(F.col("members") <= CROWD)
    other = few.select("band", F.col("row").alias("b"), F.col("n").alias("n_b"))
    all_pairs = few.join(other, "band").where(F.col("row") < F.col("b")).where(_fits(F.col("n"), F.col("n_b"), percent)).select(F.col("row").alias("a"), "b")

    crowded = entries.where(F.col("members") > CROWD)
    # A set in many large bands is close to many others.
    rows = staged(crowded.groupBy("row").agg(F.sum("members").alias("links")), "crowded-sets")
    best = staged(crowded.join(rows, "row").groupBy("band").agg(F.max_by("row", F.struct("links", "row")).alias("hub"), F.max("links").alias("hub_links")), "crowded-bands")
    choice = F.slice(F.sort_array(F.collect_set(F.struct("hub_links", "hub")), False), 1, HUBS)
    hubs = crowded.join(best, "band").where("row != hub").groupBy("row").agg(choice.alias("hubs")).select("row", F.explode("hubs.hub").alias("hub"))
    return all_pairs.unionByName(hubs.select(*_ordered(F.col("row"), F.col("hub")))), rows.select("row")


def rare_pairs(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of ``sets`` from different components that share one of their rarest shingles.

    ``sets`` holds ``row, text, component``. Two sets with ``percent`` in common share that much of the larger one.
    If each set's shingles stand in one order, rarest first, the sets meet before the last ``percent`` of either begin,
    and from where they first meet, both still have as many shingles as the two must share.
    """
    schema = T.StructType([T.StructField(name, T.LongType()) for name in ("row", "component", "n", "shingle")])

    def spread(columns: dict[str, list]) -> dict[str, list]:
        out = {name: [] for name in schema.names}
        for row, component, text in zip(columns["row"], columns["component"], columns["text"]):
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shingles(text, size)), dtype=np.uint64).view(np.int64).tolist()
            for name, values in (("row", [row] * len(hashes)), ("component", [component] * len(hashes)), ("n", [len(hashes)] * len(hashes)), ("shingle", hashes)):
                out[name] += values
        return out

    found = staged(map_pieces(sets.select("row", "component", "text"), spread, schema), "shingles")
    known = staged(found.groupBy("shingle").agg(F.count("*").alias("sets")), "shingle-counts")
    place = F.row_number().over(Window.partitionBy("row").orderBy("sets", "shingle"))
    first = found.join(known, "shingle").withColumn("place", place).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    first = staged(first.where("sets > 1").select("shingle", "row", "component", "n", "place"), "rare-shingles")
    # The largest component of a shingle is only looked up, never looking: its own sets need no comparison.
    parts = first.groupBy("shingle", "component").agg(F.count("*").alias("sets"))
    largest = staged(parts.groupBy("shingle").agg(F.max_by("component", F.struct("sets", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1"), "shingle-components")
    mixed = staged(first.join(largest, "shingle"), "mixed-shingles")
    other = mixed.select("shingle", F.col("row").alias("b"), F.col("component").alias("component_b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    left = F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b")) + 1
    enough = (100 + percent) * left >= percent * (F.col("n") + F.col("n_b"))
    met = mixed.where("component != largest").join(other, "shingle").where("component != component_b").where(enough)
    return met.select(*_ordered(F.col("row"), F.col("b")))


def similar_groups(documents: DataFrame, size: int = 5, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every document.

    Two documents are linked if their sets of ``size``-word shingles have at
    least ``percent`` of their union in common. ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the document that
    bears it. A text without words, or null, is linked with nothing. Null ids
    take part but name a component only if it has no other. Repeated rows
    are rows of their own. ``documents`` is read twice, so that only texts
    of sets with a candidate are written to the working folder.
    """
    signed = staged(with_signatures(documents, size, id_col, text_col), "signatures")
    classes = staged(signed.where("set is not null").groupBy("set").agg(F.min("row").alias("row"), F.min("key").alias("least")), "shingle-sets")
    sets = staged(signed.select("row", "key", "text_hash", "n_shingles", "bands").join(classes.select("row"), "row"), "distinct-sets")
    entries = sets.select("row", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = staged(entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "shared-bands")
    entries = staged(entries.join(shared, "band"), "band-entries")
    met = staged(sets.select("row", "key", "text_hash").join(entries.select("row").distinct(), "row"), "sets-with-candidates")
    texts = candidate_texts(keyed(documents, id_col, text_col), met)

    pairs, crowded = band_pairs(entries, percent)
    links = staged(confirmed(pairs, texts, size, percent), "similar-pairs")
    found = components(links)
    if not crowded.isEmpty():
        labelled = texts.join(crowded, "row").join(found, F.col("row") == F.col("node"), "left").select("row", "text", F.coalesce("root", "row").alias("component"))
        more = staged(confirmed(rare_pairs(labelled, size, percent), texts, size, percent), "similar-pairs")
        if not more.isEmpty():
            found = components(links.unionByName(more))

    rooted = staged(classes.join(found, F.col("row") == F.col("node"), "left").select("set", "least", F.coalesce("root", "row").alias("root")), "set-components")
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = staged(rooted.join(names, "root").select("set", "component_id"), "named-sets")
    alone = signed.where("set is null").select("key", "n_shingles", F.col("key").alias("component_id"))
    grouped = signed.where("set is not null").select("key", "n_shingles", "set").join(named, "set").select("key", "n_shingles", "component_id")
    whole = alone.unionByName(grouped)
    return whole.select(F.col("key").alias(id_col), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
