"""Weighted rendezvous sharding: a record's key alone decides its shard.

Every shard draws a hashed uniform number for the key and the smallest
``-ln(u) / weight`` wins. A shard's draw does not depend on the others, so a
new shard takes over only the records it wins and nothing else moves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard (a key of ``weights``) of each ``key``; shares are in
    proportion to the positive weights. Null keys share one shard."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed, and weights must be positive")
    shards = F.array(*[F.struct(F.lit(int(shard)).alias("shard"), F.lit(float(weight)).alias("weight"))
                       for shard, weight in sorted(weights.items())])

    def bid(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / shard["weight"]).alias("bid"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, bid))["shard"]


def number_slots(rows: DataFrame, shard_col: str, key_col: str, slot_col: str = "slot",
                 rows_per_task: int = 250_000) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is numbered in buckets of about ``rows_per_task`` rows, each after
    the counted rows of the buckets before it, so no task sees a whole shard.
    """
    buckets = max(1, -(-rows.count() // rows_per_task))
    spread = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), key_col), F.lit(buckets)))
    before = Window.partitionBy(shard_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spread.groupBy(shard_col, "_bucket").count().select(
        shard_col, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(shard_col, "_bucket").orderBy(key_col)
    return (spread.withColumn("_number", F.row_number().over(within))
            .join(offsets, [shard_col, "_bucket"])
            .withColumn(slot_col, F.col("_before") + F.col("_number") - 1)
            .select(*rows.columns, slot_col))


def shard_records(docs: DataFrame, weights: Mapping[int, float], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (by the id) and ``slot`` (from 0 in each shard).

    Equal ids, null ones included, share a shard; an empty table stays empty;
    columns named ``shard`` or ``slot`` are replaced; no other column matters.
    """
    docs = docs.drop("shard", "slot")
    return number_slots(docs.withColumn("shard", rendezvous_shard(F.col(id_col), weights)), "shard", id_col)
