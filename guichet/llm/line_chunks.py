"""Remove passages of whole lines that repeat across the documents of a corpus.

A passage is a run of lines with more than ``MIN_WORDS`` words. It may go where it
stands, whole, in an earlier document too. Passages go, the longest first, until what
is left of a document holds none.

A hash rolls over every two neighbouring lines. In each shortest run that is long
enough for a passage, the smallest hash marks a chunk boundary. The boundary
depends on that run alone, so a copied passage has it at the same line wherever it
stands. On one side of it more than half a passage's words follow, and those lines
make a chunk. Only chunks that several documents share are followed up: each is
extended to the passages around it, and those are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.llm.arrow import map_pieces
from guichet.llm.tables import staged

# A passage has more words than this.
MIN_WORDS = 50


def worded_lines(text: str | None) -> list[tuple[int, str]]:
    """The lines of a text that hold a word, with their numbers."""
    return [(i, line) for i, line in enumerate((text or "").split("\n")) if line.strip()]


def shortest_runs(counts: list[int], words: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Runs (start, end exclusive) of just over ``words`` words: the shortest from each start, and the shortest to each end."""
    forward, backward = [], []
    start, total = 0, 0
    for end, count in enumerate(counts, 1):
        total += count
        while total > words:
            forward.append((start, end))
            total -= counts[start]
            start += 1
        if start and total + counts[start - 1] > words:
            backward.append((start - 1, end))
    return forward, backward


def chunks(lines: list[str]) -> Iterator[tuple[int, int, int]]:
    """Start, end and signed 64-bit digest of the chunks beside each boundary."""
    counts = [len(line.split()) for line in lines]
    hashes = [xxhash.xxh3_64_digest(line) for line in lines]
    rolling = [xxhash.xxh3_64_intdigest(a + b) for a, b in zip(hashes, hashes[1:])]
    found, boundaries = set(), set()
    for start, end in shortest_runs(counts, MIN_WORDS)[0]:
        if end - start == 1:
            found.add((start, end))
        else:
            boundaries.add(min(range(start, end - 1), key=rolling.__getitem__) + 1)
    after, before = shortest_runs(counts, MIN_WORDS // 2)
    found.update(run for run in after if run[0] in boundaries)
    found.update(run for run in before if run[1] in boundaries)
    for start, end in found:
        digest = xxhash.xxh3_64_intdigest(b"".join(hashes[start:end]))
        yield start, end, digest - (1 << 64) if digest >> 63 else digest


def passages(text: str | None, shared: set[int]) -> Iterator[tuple[int, int, str]]:
    """Start, end and lines of every shortest passage around a chunk in ``shared``; lines without words don't count."""
    lines = [line for _, line in worded_lines(text)]
    ends = {}
    for start, end, digest in chunks(lines):
        if digest in shared:
            ends[start] = min(end, ends.get(start, end))
    forward, backward = shortest_runs([len(line.split()) for line in lines], MIN_WORDS)
    for start, end in sorted({*forward, *backward}):
        if any(ends.get(i, end + 1) <= end for i in range(start, end)):
            yield start, end, "\n".join(lines[start:end])


def whole_passages(found: list[dict]) -> list[tuple[int, int]]:
    """Ranges that stand whole in one earlier document: shortest passages joined where they also meet there."""
    whole: list[tuple[int, int]] = []
    place = None
    for source, shift, start, end in sorted((f["source"], f["shift"], f["start"], f["end"]) for f in found):
        if place == (source, shift) and start <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(whole[-1][1], end))
        else:
            whole.append((start, end))
        place = (source, shift)
    return whole


def chosen(ranges: list[tuple[int, int]], counts: list[int]) -> list[tuple[int, int]]:
    """Ranges to cut: the longest in words first, and of later ones what is left, while that is still a passage."""
    gone, cut = [False] * len(counts), []
    waiting = [(-sum(counts[start:end]), start, end) for start, end in set(ranges)]
    heapify(waiting)
    while waiting:
        _, start, end = heappop(waiting)
        left = [(key, [i for i, _ in lines]) for key, lines in groupby(((i, gone[i]) for i in range(start, end)), itemgetter(1))]
        if len(left) == 1 and not left[0][0]:
            cut.append((start, end))
            gone[start:end] = [True] * (end - start)
            continue
        for is_gone, lines in left:
            words = sum(counts[lines[0] : lines[-1] + 1])
            if not is_gone and words > MIN_WORDS:
                heappush(waiting, (-words, lines[0], lines[-1] + 1))
    return sorted(cut)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``_id, _hash, start, end, source, shift``: shortest passages of ``_id, _hash, text`` that stand in an earlier document.

    ``source`` is a hash of the first such document, and ``shift`` how many lines later the passage starts here than there.
    """
    own = [documents.schema["_id"], documents.schema["_hash"]]

    def cut(columns: dict[str, list]) -> dict[str, list]:
        rows = [(key, h, d) for key, h, text in zip(*columns.values()) for d in {digest for *_, digest in chunks([line for _, line in worded_lines(text)])}]
        return {name: [row[i] for row in rows] for i, name in enumerate(("_id", "_hash", "chunk"))}

    document = F.struct("_id", "_hash")
    found = staged(map_pieces(documents, cut, T.StructType([*own, T.StructField("chunk", T.LongType())])), "line-chunks")
    shared = staged(found.groupBy("chunk").agg(F.min(document).alias("a"), F.max(document).alias("b")).where("a != b").select("chunk"), "shared-chunks")
    followed = staged(found.join(shared, "chunk").groupBy("_id", "_hash").agg(F.collect_set("chunk").alias("shared")), "documents-with-shared-chunks")

    def extend(columns: dict[str, list]) -> dict[str, list]:
        rows = [
            (key, h, start, end, xxhash.xxh3_128_digest(lines), lines)
            for key, h, text, shared in zip(*(columns[name] for name in ("_id", "_hash", "text", "shared")))
            for start, end, lines in passages(text, set(shared))
        ]
        return {field.name: [row[i] for row in rows] for i, field in enumerate(schema)}

    schema = T.StructType(
        [*own, T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("digest", T.BinaryType()), T.StructField("lines", T.StringType())]
    )
    followed = followed.withColumnsRenamed({"_id": "_followed", "_hash": "_followed_hash"}).hint("shuffle_hash")
    around = documents.join(followed, F.col("_id").eqNullSafe(F.col("_followed")) & (F.col("_hash") == F.col("_followed_hash")))
    runs = staged(map_pieces(around.select("_id", "_hash", "text", "shared"), extend, schema), "shared-passages")
    same_bytes = F.min("lines") == F.max("lines")
    first = runs.groupBy("digest").agg(F.min(F.struct("_id", "_hash", "start")).alias("kept"), F.max(document).alias("last"), same_bytes.alias("same"))
    kept = F.struct("kept._id", "kept._hash")
    first = staged(first.where("same").where(kept != F.col("last")).select("digest", "kept"), "first-passages")
    later = runs.join(first, "digest").where(~document.eqNullSafe(kept))
    return later.select("_id", "_hash", "start", "end", F.xxhash64("kept._id", "kept._hash").alias("source"), (F.col("start") - F.col("kept.start")).alias("shift"))


def without_repeated_chunks(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that stand, whole, in an earlier one.

    What is left of a document has no run of over ``MIN_WORDS`` words that
    stands in an earlier one, and each range cut stands there whole. Documents are ordered by id, then by a hash of the text. Passages are
    compared over their lines with words; blank lines inside go with them.
    What repeats only within one document stays, and so does every run of
    ``MIN_WORDS`` words or fewer. Every distinct line stays somewhere. Adds
    ``n_lines``, ``n_removed_lines`` and ``removed``, the removed line
    ranges (end exclusive) of the input text. Null stays null. Rows equal in
    id and text count as one document. Input columns with the names of added
    ones are replaced.
    """
    keyed = documents.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"), F.col(text_col).alias("text"))
    later = repeated_passages(keyed).groupBy("_id", "_hash").agg(F.collect_set(F.struct("start", "end", "source", "shift")).alias("_found"))

    own = [f for f in documents.schema.fields if f.name.lower() not in ("n_lines", "n_removed_lines", "removed")]
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    joined = documents.select(*(f.name for f in own)).join(later.hint("shuffle_hash"), same, "left").drop("_id", "_hash")
    lines = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("after", T.IntegerType())]))
    added = [T.StructField("n_lines", T.LongType()), T.StructField("n_removed_lines", T.LongType()), T.StructField("removed", lines)]

    def cut(columns: dict[str, list]) -> dict[str, list]:
        out = {f.name: columns[f.name] for f in own} | {text_col: [], "n_lines": [], "n_removed_lines": [], "removed": []}
        for text, found in zip(columns[text_col], columns["_found"]):
            numbered = worded_lines(text) if found else []
            cuts = chosen(whole_passages(found or []), [len(line.split()) for _, line in numbered])
            ranges = [(numbered[start][0], numbered[end - 1][0] + 1) for start, end in cuts]
            kept = text.split("\n") if text is not None else []
            out["n_lines"].append(len(kept))
            for first, after in reversed(ranges):
                del kept[first:after]
            out[text_col].append(None if text is None else "\n".join(kept))
            out["n_removed_lines"].append(sum(after - first for first, after in ranges))
            out["removed"].append([{"first": first, "after": after} for first, after in ranges])
        return out

    return map_pieces(joined, cut, T.StructType([*own, *added]))
