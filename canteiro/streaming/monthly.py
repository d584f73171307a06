"""Monthly origination kept current from a stream of proposal landings.

Each micro-batch adds to a small log the signed monthly shares of the ids it
changes: minus the share of the version the store held, plus the share of
the version it will hold (a revision that moves a proposal's month, label or
money updates both months). The monthly table is the sum of the log, so a
batch costs work proportional to the batch, not to the store, and late rows
for old months update those months and every later cumulative total.

The delta of a batch is logged before the store is rewritten and never
recomputed once logged, so a batch replayed after a crash neither loses nor
double counts its change.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.operators import portfolio as pf
from canteiro.operators import proposals as pr
from canteiro.session import path_exists
from canteiro.sources import proposal_store as ps


def delta_log_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/monthly_deltas"


def has_log(spark: SparkSession, store_dir: str) -> bool:
    return path_exists(spark, delta_log_path(store_dir))


def has_finished_batch(spark: SparkSession, store_dir: str) -> bool:
    """Whether a batch was logged whole; one that failed may have left a folder."""
    return path_exists(spark, f"{delta_log_path(store_dir)}/stream=*/batch_id=*/_SUCCESS")


def _batch_path(store_dir: str, stream: str, batch_id: int) -> str:
    key = hashlib.sha256(stream.encode()).hexdigest()[:16]
    return f"{delta_log_path(store_dir)}/stream={key}/batch_id={batch_id}"


def _shares(raw_versions: DataFrame, sign: int) -> DataFrame:
    processed = pr.with_credit_kpis(pr.type_proposals(pr.eligible_proposals(raw_versions)))
    return pf.month_contributions(processed, F.lit(sign))


def apply_batch(spark: SparkSession, batch: DataFrame, store_dir: str, batch_id: int,
                stream: str = "") -> None:
    """Log this batch's monthly delta (once), then merge it into the store.

    A batch is known by its stream and number: ``stream`` names the stream's
    checkpoint, whose numbers start at 0. The first logged batch of a store
    that already holds proposals also logs all of those.
    """
    prepared = ps.prepare_batch(spark, batch, store_dir)
    if prepared is None:
        return
    log = _batch_path(store_dir, stream, batch_id)
    if not path_exists(spark, f"{log}/_SUCCESS"):
        parts = _shares(prepared.before, -1).unionByName(_shares(prepared.after, 1))
        if not has_finished_batch(spark, store_dir):
            parts = parts.unionByName(_shares(ps.read_versions(spark, store_dir), 1))
        pf.sum_month_parts(parts).coalesce(1).write.mode("overwrite").parquet(log)
    ps.commit_batch(spark, prepared, store_dir)


def monthly_origination(spark: SparkSession, store_dir: str) -> DataFrame:
    """The monthly origination table: the summed log, finished, with running VGV."""
    log = spark.read.parquet(delta_log_path(store_dir)).drop("stream", "batch_id")
    return pf.with_running_vgv(pf.finish_months(pf.sum_month_parts(log)))
