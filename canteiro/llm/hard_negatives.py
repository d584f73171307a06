"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are exact inner products of whole numbers. Several candidates share
each multiplication (Kronecker substitution): their components, made positive
by a bias, stand in separate fields of one wide integer, one such integer per
dimension. Multiplied by the anchor's component and summed, every field holds
the sum for its own candidate, since fields are wide enough never to overflow.
A double holds whole numbers of 53 bits exactly, so these products run as
ordinary matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteiro.llm.vector_blocks import is_finite, matrix, pack_blocks, search_blocks, spread, widened

DOUBLE_BITS = 53                 # of a whole number that a double holds exactly
LARGEST_SCORE = 1 << 59          # scores beyond are held at this bound
ANCHORS = 1024                   # most anchors in a block
NONE = -(1 << 62)                # the score of an empty place


def pack_fields(rows: np.ndarray, bias: int, width: int) -> np.ndarray:
    """Integers with a field of ``width`` bits for each of several ``rows``.

    As many rows as fit share an integer: two or more in a double, and eight in
    a Python integer where a single field outgrows a double.
    """
    fields = DOUBLE_BITS // width
    kind, fields = (np.float64, fields) if fields else (object, 8)
    biased = (rows + bias).astype(kind)
    biased = np.concatenate([biased, np.zeros((-len(rows) % fields, rows.shape[1]), kind)])
    groups = biased.reshape(-1, fields, rows.shape[1])
    return sum(groups[:, at] * kind(1 << width * at) if kind is np.float64 else groups[:, at] * (1 << width * at)
               for at in range(fields))


def packed_scores(anchors: np.ndarray, packed: np.ndarray, sums: np.ndarray, bias: int, width: int) -> np.ndarray:
    """Inner products of every anchor with every packed row."""
    kind = packed.dtype
    totals = (anchors + bias).astype(kind) @ packed.T
    if kind != object:
        totals = totals.astype(np.int64)
    fields = DOUBLE_BITS // width or 8
    parts = np.stack([(totals >> width * at) & ((1 << width) - 1) for at in range(fields)], axis=2)
    biased = parts.reshape(len(anchors), -1)[:, :len(sums)]
    scores = biased - bias * (anchors.sum(axis=1)[:, None] + sums) - anchors.shape[1] * bias * bias
    return np.clip(scores, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)


class Leaders:
    """The ``k`` best finds of each of ``count`` searches: higher scores first, then smaller ids."""

    def __init__(self, count: int, k: int):
        self.scores = np.full((count, k), NONE)
        self.ids = np.full((count, k), np.iinfo(np.int64).max)

    def offer(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Offer each search of ``at`` the rows ``allowed`` to it; ``ids`` ascend."""
        allowed = allowed & (scores >= self.scores[at, -1:])
        some = allowed.any(axis=1)
        if not some.any():
            return
        at, found = at[some], np.where(allowed[some], scores[some], NONE)
        best = np.argsort(~found, axis=1, kind="stable")[:, :self.scores.shape[1]]
        found = np.take_along_axis(found, best, axis=1)
        new_ids = np.where(found == NONE, np.iinfo(np.int64).max, ids[best])
        both, both_ids = np.hstack([self.scores[at], found]), np.hstack([self.ids[at], new_ids])
        order = np.lexsort((both_ids, ~both))[:, :self.scores.shape[1]]
        self.scores[at] = np.take_along_axis(both, order, axis=1)
        self.ids[at] = np.take_along_axis(both_ids, order, axis=1)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5,
                        at_least: tuple[int, int] = (4, 5), scale: int = 256) -> DataFrame:
    """The best ``negatives`` of ``rows`` for each anchor and each of its positives.

    ``anchors`` are some of the rows. Components count as floor(``scale`` * x),
    and a row's score is its inner product with the anchor. An anchor's
    positives are its ``positives`` best other rows of the same label; a
    negative has another label and scores at most as high as the positive, and
    at least the share ``at_least`` of it. Equal scores go by smaller id.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; pairs without negatives give no row.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part; shorter vectors count as ending in zeros. A
    repeated row is a find of its own, but not for an anchor with its id.
    Scores beyond 2**59 count as 2**59. An empty table gives no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
                .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite("vector")))

    rows, anchors = usable(rows), usable(anchors).dropDuplicates(["id"])
    largest, dims = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))),
                             F.max(F.size("vector"))).first()
    dims = dims or 0
    bias = int(scale * (largest or 0)) + 1
    width = max(1, (dims * (2 * bias) ** 2).bit_length())

    def whole(vectors: pa.Array) -> np.ndarray:
        floors = np.floor(widened(matrix(vectors), dims) * scale)
        return floors.astype(np.int64) if width <= DOUBLE_BITS else np.vectorize(int, otypes=[object])(floors)

    def row_block(batch: pa.RecordBatch) -> tuple:
        batch = batch.sort_by("id")
        vectors = whole(batch["vector"])
        return (batch["id"].to_numpy(zero_copy_only=False), np.array(batch["label"].to_pylist()),
                pack_fields(vectors, bias, width), vectors.sum(axis=1))

    def anchor_block(batch: pa.RecordBatch) -> tuple:
        limits = np.full((batch.num_rows, positives), NONE)
        for at, scores in enumerate(batch["limits"].to_pylist() if "limits" in batch.schema.names else []):
            limits[at, :len(scores)] = scores
        return (batch["id"].to_numpy(zero_copy_only=False), np.array(batch["label"].to_pylist()),
                whole(batch["vector"]), limits)

    def found(ids: np.ndarray, places: np.ndarray, best: Leaders) -> pa.RecordBatch:
        k = best.scores.shape[1]
        there = (best.scores != NONE).ravel()
        columns = [np.repeat(ids, k), np.repeat(places, k), best.ids.ravel(), best.scores.ravel()]
        return pa.RecordBatch.from_arrays([pa.array(c[there], pa.int64()) for c in columns],
                                          ["anchor_id", "place", "id", "score"])

    def search(pairs: Iterable[tuple[Any, Any]], of_positives: bool) -> Iterator[pa.RecordBatch]:
        leaders: dict[int, tuple] = {}
        per_anchor, k = (1, positives) if of_positives else (positives, negatives)
        for (ids, labels, packed, sums), (anchor_ids, anchor_labels, vectors, limits) in pairs:
            count = len(anchor_ids)
            best = leaders.setdefault(int(anchor_ids[0]), (anchor_ids, Leaders(count * per_anchor, k)))[1]
            scores = packed_scores(vectors, packed, sums, bias, width)
            same = anchor_labels[:, None] == labels
            if of_positives:
                best.offer(np.arange(count), scores, ids, same & (anchor_ids[:, None] != ids))
                continue
            for place in range(positives):
                limit = limits[:, place, None]
                fits = ~same & (scores <= limit) & (at_least[1] * scores >= at_least[0] * limit) & (limit != NONE)
                best.offer(np.arange(count) * positives + place, scores, ids, fits)
        for anchor_ids, best in leaders.values():
            places = np.tile(np.arange(per_anchor), len(anchor_ids))
            yield found(np.repeat(anchor_ids, per_anchor), places, best)

    def leading(finds: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
        return finds.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    schema = "anchor_id long, place long, id long, score long"
    blocks = pack_blocks(rows, row_block)
    anchors = spread(anchors, ANCHORS).checkpoint()
    first = search_blocks(blocks, pack_blocks(anchors, anchor_block, ANCHORS), schema,
                          lambda pairs: search(pairs, of_positives=True))
    chosen = leading(first, positives).select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()
    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))),
                    lambda p: p["positive_score"]).alias("limits"))
    second = search_blocks(blocks, pack_blocks(spread(anchors.join(limits, "id"), ANCHORS), anchor_block, ANCHORS),
                           schema, lambda pairs: search(pairs, of_positives=False))
    return leading(second, negatives).join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
