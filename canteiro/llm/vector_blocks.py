"""Tables of vectors as tables of blocks, so that tasks multiply matrices.

A block holds some thousand rows in one binary value. A search brings every
block of queries to every block of rows: few large values meet, not pairs of
rows. Each task keeps only its best finds, so what it returns depends on the
number of queries, not on the number of pairs.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 4096                      # most rows in a block
SLICES = 8                       # tasks that share the rows, for each partition of queries


def is_finite(vector: str) -> Column:
    """Whether an array is not null and has no null, infinite or NaN component."""
    v, limit = F.col(vector), F.lit(float("inf"))
    inside = (F.array_max(v) < limit) & (F.array_min(v) > -limit)
    return F.coalesce((F.size(F.array_compact(v)) == F.size(v)) & F.coalesce(inside, F.lit(True)), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector, with zeros after the end of shorter ones."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    return rows


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    """``rows`` with columns of zeros up to ``width``."""
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))


def pack_blocks(rows: DataFrame, build: Callable[[pa.RecordBatch], Any], size: int = ROWS) -> DataFrame:
    """A table of ``block``: what ``build`` makes of at most ``size`` rows each.

    It is written to the shared checkpoint folder: searches read it many times.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                block = pickle.dumps(build(batch.slice(start, size)), protocol=5)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    return rows.mapInArrow(pack, "block binary").checkpoint()


def spread(queries: DataFrame, size: int = ROWS) -> DataFrame:
    """``queries`` in as many even partitions as they fill blocks."""
    return queries.repartition(max(1, -(-queries.count() // size)))


def search_blocks(rows: DataFrame, queries: DataFrame, schema: str, search: Callable[
        [Iterable[tuple[Any, Any]]], Iterator[pa.RecordBatch]], slices: int = SLICES) -> DataFrame:
    """``search`` over all pairs of a block of ``rows`` and a block of ``queries``.

    Each call gets the pairs of one partition of queries with one of
    ``slices`` parts of the rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[tuple[Any, Any]]:
            loaded: dict[str, tuple[bytes, Any]] = {}
            for batch in batches:
                for at in range(batch.num_rows):
                    for side in batch.schema.names:
                        data = batch[side][at].as_py()
                        if side not in loaded or loaded[side][0] != data:
                            loaded[side] = data, pickle.loads(data)
                    yield loaded["rows"][1], loaded["queries"][1]
        return search(blocks())

    pairs = (rows.select(F.col("block").alias("rows")).coalesce(slices).hint("shuffle_replicate_nl")
             .crossJoin(queries.select(F.col("block").alias("queries"))))
    return pairs.mapInArrow(run, schema)
