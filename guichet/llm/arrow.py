"""Run a function over the rows of Arrow batches, in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes handed to a function at once, unless a single row has more.
PIECE_BYTES = 4 << 20


def map_pieces(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: StructType) -> DataFrame:
    """``function`` applied to pieces of ``df`` as columns of Python values.

    It returns the columns of ``schema``; their length may differ from the input's.
    """
    arrow_schema = to_arrow_schema(schema)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                piece = batch.slice(start, rows)
                columns = {name: piece.column(i).to_pylist() for i, name in enumerate(piece.schema.names)}
                out = function(columns)
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow_schema], schema=arrow_schema)

    return df.mapInArrow(pieces, schema)


def map_stream(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """``function`` applied to the rows of each partition as one stream, in their order.

    It may keep state between rows. Rows go in and out in pieces of about
    ``PIECE_BYTES``, so a partition is never held whole.
    """
    arrow_schema = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            size = max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, size):
                yield from zip(*(column.to_pylist() for column in batch.slice(start, size).columns))

    def packed(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*found), arrow_schema)], schema=arrow_schema)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for row in function(rows(batches)):
            waiting.append(row)
            size += 64 + sum(len(value) for value in row if isinstance(value, (str, bytes)))
            if size > PIECE_BYTES:
                yield packed(waiting)
                waiting, size = [], 0
        if waiting:
            yield packed(waiting)

    return df.mapInArrow(stream, schema)
