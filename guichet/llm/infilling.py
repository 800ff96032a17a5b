"""Fill-in-the-middle training texts, assembled from pieces in sorted order.

A text is cut at two places into prefix, middle and suffix, which are put in
another order behind markers, so that a model learns to write what lies between
two given parts. Each part becomes pieces of bounded length, keyed by document
and position in the output. Repartitioning by document and sorting within the
partitions brings the pieces of a document together in order, so that outputs of
any length are written or hashed piece by piece. The same pieces, sorted back
into the order of the text, prove that the output still holds all of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.llm.arrow import map_pieces, map_stream

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Which part of the text a marker opens.
_PART = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
# Characters in a piece.
PIECE_CHARS = 4096
# Shares, in percent, of texts that are transformed, and of those that start with the suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20


def plan(key: object, text: str) -> tuple[str, int, int]:
    """``form, start, end``: the order of the parts, and the range of the middle.

    All is drawn from the key alone, so reruns agree. Texts that are empty or
    contain a marker stay ``plain``, since their parts couldn't be told apart.
    """
    seed = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    first, second, transformed, order = (int(seed[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(marker in text for marker in _PART) or transformed % 100 >= TRANSFORMED:
        return "plain", 0, 0
    start, end = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    return ("spm" if order % 100 < SUFFIX_FIRST else "psm"), start, end


def parts(text: str, form: str, start: int, end: int) -> list[str]:
    """Markers and parts of the output, in order."""
    if form == "plain":
        return [text]
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    return [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle] if form == "spm" else [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]


def restored(output: str, form: str) -> str:
    """The text that an output was made from."""
    if form == "plain":
        return output
    order = (SUFFIX, PREFIX, MIDDLE) if form == "spm" else (PREFIX, SUFFIX, MIDDLE)
    found = {}
    for marker in reversed(order):
        output, _, found[marker] = output.rpartition(marker)
    return found[PREFIX] + found[MIDDLE] + found[SUFFIX]


_DOCUMENT = [T.StructField("form", T.StringType()), T.StructField("n", T.LongType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
_PIECE = [T.StructField("row", T.LongType()), T.StructField("place", T.LongType()), T.StructField("piece", T.StringType())]


def output_pieces(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, form, n, start, end, row, place, piece``: the outputs of all documents in pieces, unordered.

    Joined by ``place``, the pieces of a ``row`` are its output; ``start`` and
    ``end`` bound the middle and are null for plain texts. A null text is
    empty, and every row has a piece. Rows are told apart by number, so
    ``documents`` should be a stored table, which gives a repeated task the same rows.
    """
    keyed = documents.select(F.col(id_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    schema = T.StructType([T.StructField("key", documents.schema[id_col].dataType), *_DOCUMENT, *_PIECE])

    def cut(columns: dict[str, list]) -> dict[str, list]:
        out = []
        for key, text, row in zip(columns["key"], columns["text"], columns["row"]):
            form, start, end = plan(key, text)
            bounds = (None, None) if form == "plain" else (start, end)
            pieces = (part[i : i + PIECE_CHARS] for part in parts(text, form, start, end) for i in range(0, len(part), PIECE_CHARS))
            out += [(key, form, len(text), *bounds, row, place, piece) for place, piece in enumerate(pieces if text else [""])]
        return dict(zip(schema.names, zip(*out))) if out else {name: [] for name in schema.names}

    return map_pieces(keyed, cut, schema)


def _in_order(pieces: DataFrame) -> DataFrame:
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def infilled(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, form, text``: every document with its training text."""
    schema = T.StructType([T.StructField("key", documents.schema[id_col].dataType), T.StructField("form", T.StringType()), T.StructField("text", T.StringType())])

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, form, *_), pieces in _by_row(rows):
            yield key, form, "".join(pieces)

    found = map_stream(_in_order(output_pieces(documents, id_col, text_col)), join, schema)
    return found.select(F.col("key").alias(id_col), "form", F.col("text").alias(text_col))


def _by_row(rows: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator[str]]]:
    """Each document's columns with its pieces, which must be used up before the next."""
    pending = next(rows, None)

    def pieces() -> Iterator[str]:
        nonlocal pending
        row = pending[5]
        while pending is not None and pending[5] == row:
            yield pending[7]
            pending = next(rows, None)

    while pending is not None:
        yield pending[:6], pieces()


def verified(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, form, n, start, end, output_sha256, restored_sha256`` for every document.

    The second digest is of the text rebuilt from the output's pieces: their
    markers tell which part follows, and sorting by part and place restores
    the order. No output or text is held whole.
    """
    schema = T.StructType([T.StructField("key", documents.schema[id_col].dataType), *_DOCUMENT, *_PIECE])

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Digest each output, and number its pieces by their place in the text; a last piece holds the digest."""
        for columns, pieces in _by_row(rows):
            digest, part, place = hashlib.sha256(), 0, 0
            for piece in pieces:
                digest.update(piece.encode())
                if columns[1] != "plain" and piece in _PART:
                    part = _PART[piece]
                else:
                    yield *columns, part << 40 | place, piece
                    place += 1
            yield *columns, len(_PART) << 40, digest.hexdigest()

    result = T.StructType([schema[0], *_DOCUMENT, T.StructField("output_sha256", T.StringType()), T.StructField("restored_sha256", T.StringType())])

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        for columns, pieces in _by_row(rows):
            digest, last = hashlib.sha256(), next(pieces)
            for piece in pieces:
                digest.update(last.encode())
                last = piece
            yield *columns[:5], last, digest.hexdigest()

    written = map_stream(_in_order(output_pieces(documents, id_col, text_col)), write, schema)
    # The pieces of a document still share a partition, so sorting is enough.
    found = map_stream(written.sortWithinPartitions("row", "place"), restore, result)
    return found.withColumnRenamed("key", id_col)
