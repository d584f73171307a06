"""Exact de-duplication that shuffles only rows which may have a copy.

A first pass over the texts fills a counting Bloom filter: it remembers, per
cell, whether one or several text hashes fell there. A second pass tests each
row; a hash with a cell that no other hash touched is unique, and its row
passes straight through. Only the other rows are grouped by a digest of the
text. The filter decides what is shuffled, never what is a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBES = 4
CELLS_PER_ROW = 16
LARGEST_FILTER = 2**30          # cells; two bits each in a task, one in the broadcast
HASHES_PER_FILTER = 2**20       # or more, where fewer tasks than cores would fill filters


def normalized(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                            r"[\x20\x09-\x0D]+", " ")


def probe_cells(hashes: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each hash in each of the filter's ``PROBES`` equal parts."""
    part = np.uint64(cells // PROBES)
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
    return [(low + np.uint64(i) * (high | np.uint64(1))) % part + np.uint64(i) * part
            for i in range(PROBES)]


def set_bits(bits: np.ndarray, cells: np.ndarray) -> None:
    np.bitwise_or.at(bits, cells >> np.uint64(3),
                     np.left_shift(1, cells & np.uint64(7)).astype(np.uint8))


def repeated_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """Bit set of the cells that several rows of the one-column ``hashes`` hit.
    Each partition fills a filter of the full size; they are merged pairwise."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(cells // 8, np.uint8), np.zeros(cells // 8, np.uint8)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for probed in probe_cells(values, cells):
                distinct, times = np.unique(probed, return_counts=True)
                known = (once[distinct >> np.uint64(3)] >> (distinct & np.uint64(7)).astype(np.uint8)) & 1
                set_bits(again, distinct[(times > 1) | (known == 1)])
                set_bits(once, distinct)
        yield pa.RecordBatch.from_pydict({"once": [once.tobytes()], "again": [again.tobytes()]})

    def merge(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
        once_a, again_a, once_b, again_b = (np.frombuffer(x, np.uint8) for x in (*a, *b))
        return (once_a | once_b).tobytes(), (again_a | again_b | (once_a & once_b)).tobytes()

    filters = hashes.mapInArrow(count, "once binary, again binary").rdd.map(
        lambda row: (bytes(row.once), bytes(row.again)))
    partitions = filters.getNumPartitions()
    if not partitions:
        return np.zeros(cells // 8, np.uint8)
    return np.frombuffer(filters.treeReduce(merge, depth=max(2, partitions.bit_length()))[1], np.uint8)


def with_repeat_test(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``_digest`` (SHA-256 of the normalized text) and ``_may_repeat``."""
    spark = docs.sparkSession
    rows = docs.count()
    cells = min(LARGEST_FILTER, 1 << max(13, (CELLS_PER_ROW * rows).bit_length()))
    text_hash = F.xxhash64(normalized(text_col))
    # The texts are hashed where they are read; only the hashes move, so that the
    # number of filters follows the cores and not the splits of the input.
    fillers = max(spark.sparkContext.defaultParallelism, rows // HASHES_PER_FILTER)
    shared = spark.sparkContext.broadcast(repeated_cells(docs.select(text_hash).repartition(fillers), cells))

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        bits, found = shared.value, np.ones(len(hashes), bool)
        for probed in probe_cells(hashes.to_numpy().view(np.uint64), cells):
            found &= ((bits[probed >> np.uint64(3)] >> (probed & np.uint64(7)).astype(np.uint8)) & 1) == 1
        return pd.Series(found)

    return (docs.withColumn("_digest", F.sha2(normalized(text_col), 256))
            .withColumn("_may_repeat", may_repeat(text_hash)))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with ``keep_id`` (smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after each run of white space became one
    space; a null text counts as empty, and long texts are compared whole. A
    null id is never the smallest unless all are null. Rows that repeat both
    text and id are all marked kept (``drop_copies`` leaves one). Columns of
    these names in ``docs`` are replaced. An empty table stays empty.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    rows = with_repeat_test(docs, text_col)
    single = (rows.filter(~F.col("_may_repeat"))
              .withColumn("keep_id", F.col(id_col)).withColumn("group_size", F.lit(1).cast("long")))
    shared = rows.filter("_may_repeat")
    groups = shared.groupBy("_digest").agg(F.min(id_col).alias("keep_id"),
                                           F.count(F.lit(1)).alias("group_size"))
    marked = single.unionByName(shared.join(groups, "_digest"))
    return marked.select(*docs.columns, "keep_id", "group_size",
                         F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.col("_digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of each text: that with the smallest id (see
    ``mark_copies``); of rows that also repeat the id, one chosen by a hash of
    its columns. Groups of any size are reduced before the shuffle."""
    rows = with_repeat_test(docs, text_col)
    whole = F.struct(*[F.col(c) for c in docs.columns])
    first = F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(*[
        F.to_json(F.struct(c)) for c in docs.columns]))
    chosen = (rows.filter("_may_repeat").groupBy("_digest").agg(F.min_by(whole, first).alias("_row"))
              .select("_row.*"))
    return rows.filter(~F.col("_may_repeat")).select(*docs.columns).unionByName(chosen)
