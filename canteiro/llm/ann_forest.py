"""Approximate nearest neighbours by largest inner product, with a hash-prefix forest.

Each vector gets one long hash string per tree. A character names the axis,
with its sign, that the vector lies nearest to after a random rotation, so
near vectors often share characters and, in some trees, long prefixes. A tree
is the array of its strings in sorted order: all strings with a given prefix
are neighbours in it. A query descends every tree to its longest matching
prefix; then all trees ascend together, one character at a time, until they
hold enough candidates. Their inner products decide.

The forest is built in blocks of the table, each with all trees over its rows,
so the vectors are stored once and every row is indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteiro.llm.vector_blocks import is_finite, matrix, pack_blocks, search_blocks, spread, widened

TREES = 64
CHARACTERS = 8                   # in a hash string; one byte each
AXES = 64                        # that a character tells apart, at most
SHARE = 0.35                     # the ascent ends with this share of a block's rows as candidates,
PER_NEIGHBOUR = 25               # and this many for each neighbour wanted (a row counts once per tree)
SEED = 42


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """Hash strings as numbers in the strings' order, one row per tree.

    There are as many rotations as trees. Each tree's string begins with the
    character of its own rotation and goes on with those of others.
    """
    dims = vectors.shape[1]
    draw = np.random.default_rng(SEED)
    letters = np.empty((TREES, len(vectors)), np.uint64)
    for tree in range(TREES):
        rotation = np.linalg.qr(draw.normal(size=(dims, dims)))[0][:, :AXES].astype(np.float32)
        along = vectors @ rotation
        axis = np.abs(along).argmax(axis=1)
        letters[tree] = 2 * axis + (along[np.arange(len(vectors)), axis] > 0)
    strings = np.zeros_like(letters)
    for place in range(CHARACTERS):
        others = (np.arange(TREES) * (2 * place + 1) + place * place) % TREES if place else np.arange(TREES)
        strings = (strings << np.uint64(8)) | letters[others]
    return strings


def directions(vectors: np.ndarray, longest: float | None = None) -> np.ndarray:
    """Unit vectors whose angles order rows as inner products do.

    Rows get one more component that brings them all to the length of the
    longest; queries (no ``longest``) get a zero there.
    """
    squares = np.square(vectors, dtype=np.float64).sum(axis=1)
    more = np.zeros(len(vectors)) if longest is None else np.sqrt(np.maximum(longest ** 2 - squares, 0))
    scale = np.sqrt(squares) if longest is None else longest
    return (np.column_stack([vectors, more]) / np.reshape(scale, (-1, 1))).astype(np.float32)


class Forest:
    """The sorted hash strings of one block of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        longest = np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1).max())
        strings = hash_strings(directions(vectors, longest))
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.uint16)
        self.strings = np.take_along_axis(strings, self.order.astype(np.intp), axis=1)

    def candidates(self, strings: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """For each query, given its strings by tree, the rows that the ascent reaches."""
        first = np.zeros((CHARACTERS + 1, *strings.shape), np.int64)
        last = np.full_like(first, len(self.ids))
        for length in range(1, CHARACTERS + 1):
            rest = np.uint64((1 << 8 * (CHARACTERS - length)) - 1)
            for tree, array in enumerate(self.strings):
                first[length, tree] = np.searchsorted(array, strings[tree] & ~rest, "left")
                last[length, tree] = np.searchsorted(array, strings[tree] | rest, "right")
        enough = (last - first).sum(axis=1) >= max(SHARE * len(self.ids), PER_NEIGHBOUR * k)
        enough[0] = True
        depth = CHARACTERS - enough[::-1].argmax(axis=0)
        for query, length in enumerate(depth):
            if not length:
                yield np.arange(len(self.ids))
                continue
            reached = np.zeros(len(self.ids), bool)
            for order, start, end in zip(self.order, first[length, :, query], last[length, :, query]):
                reached[order[start:end]] = True
            yield np.flatnonzero(reached)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows found with the largest inner product, for each query.

    Returns ``query_id, rank, id, score``; the score is the inner product of the
    original vectors in double precision, and ties go to the smaller id. A row
    with the query's own id is no neighbour.

    Rows with a null id, or whose vector is null, zero, or has a null or
    non-finite component, take no part; shorter vectors count as ending in
    zeros. A repeated row is a find of its own, a repeated query counts once.
    An empty table gives no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        zero = (F.array_max("vector") == 0) & (F.array_min("vector") == 0)
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .filter(F.col("id").isNotNull() & is_finite("vector") & (F.size("vector") > 0) & ~zero))

    def forest(batch: pa.RecordBatch) -> Forest:
        batch = batch.sort_by("id")
        return Forest(batch["id"].to_numpy(zero_copy_only=False), matrix(batch["vector"]))

    def query_block(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch["id"].to_numpy(zero_copy_only=False), matrix(batch["vector"])

    def search(pairs: Iterable[tuple[Any, Any]]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for trees, (query_ids, vectors) in pairs:
            width = max(trees.vectors.shape[1], vectors.shape[1])
            here, asked = widened(trees.vectors, width), widened(vectors, width).astype(np.float64)
            strings = hash_strings(directions(widened(vectors, trees.vectors.shape[1])[:, :trees.vectors.shape[1]]))
            for query_id, vector, near in zip(query_ids.tolist(), asked, trees.candidates(strings, k)):
                near = near[trees.ids[near] != query_id]
                scores = (here[near] * vector).sum(axis=1)
                ids = trees.ids[near]
                if query_id in best:
                    scores, ids = np.append(best[query_id][0], scores), np.append(best[query_id][1], ids)
                if len(ids) > k:
                    fits = scores >= np.partition(scores, -k)[-k]
                    scores, ids = scores[fits], ids[fits]
                    first = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[first], ids[first]
                best[query_id] = scores, ids
        if best:
            counts = [len(ids) for _, ids in best.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(list(best), counts), pa.int64()),
                 pa.array(np.concatenate([ids for _, ids in best.values()]), pa.int64()),
                 pa.array(np.concatenate([scores for scores, _ in best.values()]), pa.float64())],
                ["query_id", "id", "score"])

    found = search_blocks(pack_blocks(usable(rows), forest),
                          pack_blocks(spread(usable(queries).dropDuplicates(["id"])), query_block),
                          "query_id long, id long, score double", search)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "id", "score").filter(F.col("rank") <= k)
