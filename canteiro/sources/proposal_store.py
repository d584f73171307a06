"""Incremental store of current proposal versions, merged by id.

The store is an ordinary catalog table of landed raw rows, bucketed by
``id_proposta``. Each batch appends only the versions it makes current, and
reading takes the newest landed row per id, eligible or not (an ineligible
newest version must still hide older eligible ones). So:

* a small batch writes little, whatever the size of the store;
* merging shuffles the batch, never the stored rows, which lie bucketed by id;
* a late row with an older landing time never replaces a newer one;
* applying a batch twice, or replaying it after a crash, changes nothing;
* the result does not depend on how rows were split into batches.

The processed proposal table is the eligible part of the store, typed, with
the credit indicators.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.operators import proposals as pr
from canteiro.schemas import RAW_PROPOSALS
from canteiro.session import materialize, path_exists

BUCKETS = 64


def _path(store_dir: str, part: str) -> str:
    return f"{store_dir.rstrip('/')}/{part}"


def versions_table(spark: SparkSession, store_dir: str) -> str:
    """The catalog table over the store's rows; defined if the catalog has none."""
    name = f"proposal_versions_{hashlib.sha256(store_dir.rstrip('/').encode()).hexdigest()[:16]}"
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in RAW_PROPOSALS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY (id_proposta) SORTED BY (id_proposta) INTO {BUCKETS} BUCKETS "
              f"LOCATION '{_path(store_dir, 'versions')}'")
    return name


def read_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current raw version per id; empty for a new store."""
    return pr.latest_per_key(spark.table(versions_table(spark, store_dir)), "id_proposta", "ingested_at")


def processed_view(spark: SparkSession, store_dir: str) -> DataFrame:
    """The processed proposal table over the store's current versions."""
    return _processed(read_versions(spark, store_dir))


def _processed(versions: DataFrame) -> DataFrame:
    return pr.with_credit_kpis(pr.type_proposals(pr.eligible_proposals(versions)))


@dataclass(frozen=True)
class PreparedBatch:
    """Stored versions of the batch's ids ``before`` it, those ``after`` it,
    and the ones that are new (``changed``)."""

    before: DataFrame
    after: DataFrame
    changed: DataFrame


def prepare_batch(spark: SparkSession, batch: DataFrame, store_dir: str) -> PreparedBatch | None:
    """Merge a batch with the stored versions of its ids (nothing written).
    Returns None for a batch without ids."""
    newest = materialize(spark, pr.latest_per_key(
        batch.select(*RAW_PROPOSALS.fieldNames()), "id_proposta", "ingested_at"))
    if newest.isEmpty():
        return None
    before = materialize(spark, read_versions(spark, store_dir).join(
        newest.select("id_proposta"), "id_proposta", "left_semi").select(*newest.columns))
    after = materialize(spark, pr.latest_per_key(before.unionByName(newest), "id_proposta", "ingested_at"))
    return PreparedBatch(before, after, after.exceptAll(before.select(*after.columns)))


def commit_batch(spark: SparkSession, prepared: PreparedBatch, store_dir: str,
                 on_violation: str = "record") -> dict[str, int]:
    """Gate the versions the batch changed, then append them.

    ``on_violation`` decides what the identity gate does with versions that
    break cost + margin = VGV: ``"fail"`` stops before anything is written;
    ``"record"`` lists them in ``identity_violations/`` beside the store, once
    each, and merges the batch (an incremental feed cannot stop on every bad
    record; the batch publishing job keeps its failing gate).
    """
    if on_violation not in ("fail", "record"):
        raise ValueError("on_violation must be 'fail' or 'record'")
    changed = materialize(spark, prepared.changed)
    bad = pr.identity_violation_rows(_processed(changed))
    bad = materialize(spark, bad.withColumn("row_hash", F.xxhash64(*bad.columns)))
    n_bad = bad.count()
    if n_bad and on_violation == "fail":
        raise ValueError(f"{n_bad} merged proposals break cost + margin = VGV; batch not applied")
    if n_bad:
        listed = _path(store_dir, "identity_violations")
        if path_exists(spark, listed):
            known = spark.read.parquet(listed).select("id_proposta", "row_hash")
            bad = materialize(spark, bad.join(known, ["id_proposta", "row_hash"], "left_anti"))
        bad.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(listed)
    n_changed = changed.count()
    if n_changed:
        changed.repartition(BUCKETS, "id_proposta").write.insertInto(versions_table(spark, store_dir))
    return {"versions_appended": n_changed, "violations": n_bad}


def upsert_batch(spark: SparkSession, batch: DataFrame, store_dir: str,
                 on_violation: str = "record") -> dict[str, int]:
    """Merge one batch of landed raw rows into the store (see ``commit_batch``)."""
    prepared = prepare_batch(spark, batch, store_dir)
    if prepared is None:
        return {"versions_appended": 0, "violations": 0}
    return commit_batch(spark, prepared, store_dir, on_violation)


def upsert_batches(spark: SparkSession, batches: list[DataFrame], store_dir: str,
                   on_violation: str = "record") -> DataFrame:
    """Apply batches in order and return the processed table."""
    for batch in batches:
        upsert_batch(spark, batch, store_dir, on_violation)
    return processed_view(spark, store_dir)
