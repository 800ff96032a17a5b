"""Score documents by the difference of two language models' losses.

A target model learns from chosen documents, a background model from the
whole corpus. Both predict a word from the one before it, over the vocabulary
of all words of the corpus, with the same smoothing and as if trained on the
same amount of text. Each word's loss under the background is subtracted from
its loss under the target; a low mean means that a document is more like the
target than like the rest.

The counts of words and word pairs grow with the corpus, so no task holds
them all. Documents are dealt into blocks of bounded size. Each block counts
its own words and pairs, by their hashes. The counts meet by ranges of hashes,
and each block gets the corpus-wide counts of what it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text in a block on average.
BLOCK_BYTES = 8 << 20
# Longer texts are split into words in parts of about this many characters.
PART_CHARS = 1 << 20
# Texts are scored in lots of about this many symbols.
SYMBOLS_AT_ONCE = 1 << 16
SMOOTHING = 4.0
# The symbol that ends every text and stands before its first word.
END = np.array([xxhash.xxh3_64_intdigest("")], dtype=np.uint64)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """The hash of every word asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def words(text: str | None) -> Iterator[list[str]]:
    """The lower-case words between white space, in lists of bounded length."""
    start, text = 0, text or ""
    while start < len(text):
        end = text.find(" ", start + PART_CHARS)
        end = len(text) if end < 0 else end
        yield text[start:end].lower().split()
        start = end


class Block:
    """Documents of one block as a row of symbols, each text followed by the end symbol.

    ``sizes`` holds the words of every document. ``of``, ``before`` and
    ``marked`` tell for each symbol its text, the place of the symbol before
    it, and whether its text is a target. Texts without words have no symbols.
    """

    def __init__(self, rows: pa.Table):
        is_target = pc.is_null(rows["is_document"])
        documents, targets = rows.filter(pc.invert(is_target)), rows.filter(is_target)
        self.ids = documents["id"]
        chosen = pc.is_in(self.ids, value_set=targets["id"].combine_chunks()).to_numpy()
        hashes, parts, sizes = _Hashes(), [np.zeros(0, dtype=np.uint64)], []
        for text in documents["text"]:
            own = [np.fromiter(map(hashes.__getitem__, w), dtype=np.uint64, count=len(w)) for w in words(text.as_py())]
            sizes.append(sum(map(len, own)))
            if sizes[-1]:
                parts += [*own, END]
        self.sizes = np.array(sizes, dtype=np.int64)
        self.symbols = np.concatenate(parts)
        lengths = self.sizes[self.sizes > 0] + 1
        self.ends = np.cumsum(lengths) - 1
        self.starts = self.ends - lengths + 1
        self.of = np.repeat(np.arange(len(lengths)), lengths)
        self.marked = np.repeat(chosen[self.sizes > 0].astype(np.int64), lengths)
        self.before = np.arange(len(self.symbols)) - 1
        self.before[self.starts] = self.ends

    def grams(self, span: slice = slice(None)) -> np.ndarray:
        """The symbols of a span, and each one's pair with the symbol before it."""
        symbols = self.symbols[span]
        return np.stack([symbols, self.symbols[self.before[span]] * _PAIR + symbols])

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct grams in order, and their counts in all and in target texts. The first gram, 0, counts all symbols."""
        grams = self.grams()
        distinct, times = np.unique(grams, return_counts=True)
        counts = np.zeros((2, len(distinct)), dtype=np.int64)
        counts[0] = times
        chosen, times = np.unique(grams[:, self.marked == 1], return_counts=True)
        counts[1, np.searchsorted(distinct, chosen)] = times
        if len(distinct):
            distinct = np.concatenate([np.zeros(1, dtype=np.uint64), distinct])
            counts = np.concatenate([[[len(self.symbols)], [self.marked.sum()]], counts], axis=1)
        return distinct, counts

    def lots(self) -> Iterator[tuple[slice, slice]]:
        """Neighbouring texts with at most ``SYMBOLS_AT_ONCE`` symbols, or a single longer text, and the span of their symbols."""
        first = 0
        while first < len(self.starts):
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + SYMBOLS_AT_ONCE)))
            yield slice(first, last), slice(self.starts[first], self.ends[last - 1] + 1)
            first = last


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones, and so on: small numbers compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(column: pa.ChunkedArray, kind: type = np.int64) -> list[np.ndarray]:
    """The numbers in each row of a column of ``packed`` values."""
    return [np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for data in column.to_pylist()]


def block_counts(rows: pa.Table, ranges: int) -> pa.Table:
    """``range, block, grams, background, target``: the counts of one block, a row for each range of grams that it has."""
    distinct, counts = Block(rows).tally()
    held, firsts = np.unique(distinct // np.uint64((2**64 - 1) // ranges), return_index=True)
    columns = {"grams": distinct, "background": counts[0], "target": counts[1]}
    return pa.table({
        "range": held.astype(np.int64),
        "block": np.full(len(held), rows["block"][0].as_py(), dtype=np.int64),
        **{name: pa.array([packed(part) for part in np.split(values, firsts)[1:]], pa.binary()) for name, values in columns.items()},
    })


def range_totals(parts: pa.Table) -> pa.Table:
    """The counts of all blocks in one range of grams, with each count replaced by its sum over the blocks."""
    grams = unpacked(parts["grams"], np.uint64)
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    ends = np.cumsum([len(g) for g in grams])[:-1]
    out = {"range": parts["range"], "block": parts["block"]}
    for name in ("background", "target"):
        sums = np.zeros(len(distinct), dtype=np.int64)
        np.add.at(sums, place, np.concatenate(unpacked(parts[name])))
        out[name] = pa.array([packed(own) for own in np.split(sums[place], ends)], pa.binary())
    return pa.table(out)


def _bits(counts: np.ndarray, places: np.ndarray, of: np.ndarray, marked: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The bits of each symbol under both models, without the counts of its own text.

    ``places`` tells where in ``counts`` a symbol's three grams stand: the one
    of all symbols, the symbol, and its pair with the symbol before it.
    """
    background, target = counts[:, 0]
    scale = np.array([[target / max(1, background)], [1.0]])
    chance, context = 1 / (background + 1), None
    for place in places:
        _, again, times = np.unique(of * counts.shape[1] + place, return_inverse=True, return_counts=True)
        seen = counts[:, place] - times[again] * np.stack([np.ones_like(marked), marked])
        if context is None:
            context = seen
        else:
            chance = (scale * seen + SMOOTHING * chance) / (scale * context + SMOOTHING)
            context = seen[:, before]
    return -np.log2(chance)


def block_losses(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """``id, n_tokens, target_loss, background_loss`` of one block's documents.

    ``totals`` has the corpus-wide counts of the block's grams, in their
    order. A document's own words are taken out of both models before it is
    scored, so that target documents aren't recognised by heart.
    """
    block = Block(rows)
    distinct = np.unique(block.grams())
    totals = totals.sort_by("range")
    counts = np.stack([np.concatenate([np.zeros(0, dtype=np.int64), *unpacked(totals[name])]) for name in ("background", "target")])
    losses = np.zeros((2, len(block.starts)))
    for texts, span in block.lots():
        own, again = np.unique(block.grams(span), return_inverse=True)
        places = np.zeros((3, span.stop - span.start), dtype=np.int64)
        places[1:] = (np.searchsorted(distinct, own) + 1)[again].reshape(2, -1)
        bits = _bits(counts, places, block.of[span], block.marked[span], block.before[span] - span.start)
        bits[:, block.ends[texts] - span.start] = 0
        losses[:, texts] = np.add.reduceat(bits, block.starts[texts] - span.start, axis=1)
    means = np.full((2, len(block.sizes)), np.nan)
    worded = block.sizes > 0
    means[:, worded] = losses / block.sizes[worded]
    background_loss, target_loss = (pa.array(m, from_pandas=True) for m in means)
    return pa.table({"id": block.ids, "n_tokens": block.sizes, "target_loss": target_loss, "background_loss": background_loss})


def cross_entropy_difference(
    documents: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``id_col, n_tokens, target_loss, background_loss, score`` for every document.

    ``targets`` holds the ids of target documents. Losses are mean bits per
    word over the whole text, and ``score`` is their difference. A null or
    empty text has no words and null losses. Without target documents both
    models know nothing and every score is 0. Rows that repeat an id are
    scored one by one, in the same block; null ids are never targets.
    """
    kind = documents.schema[id_col].dataType
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = 1 + size // block_bytes
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(True).alias("is_document"))
    chosen = targets.select(F.col(id_col).cast(kind).alias("id"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("boolean").alias("is_document"))
    rows = rows.unionByName(chosen.where("id is not null").distinct())
    rows = rows.withColumn("block", F.pmod(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), F.lit(blocks)))

    counts = rows.groupBy("block").applyInArrow(lambda part: block_counts(part, blocks), "range long, block long, grams binary, background binary, target binary")
    # A gram is in a range once for each block, however often it occurs.
    totals = counts.groupBy("range").applyInArrow(range_totals, "range long, block long, background binary, target binary")
    schema = T.StructType([
        T.StructField("id", kind), T.StructField("n_tokens", T.LongType()),
        T.StructField("target_loss", T.DoubleType()), T.StructField("background_loss", T.DoubleType()),
    ])
    scored = rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(block_losses, schema)
    return scored.withColumnRenamed("id", id_col).withColumn("score", F.col("target_loss") - F.col("background_loss"))
