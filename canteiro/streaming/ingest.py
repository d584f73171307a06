"""Structured Streaming jobs that keep the stores and tables current.

Each job reads a landing path (a folder or glob of Parquet files) as a file
stream with a declared schema and applies every micro-batch through
``foreachBatch`` to an idempotent writer: the proposal upsert store or the
snapshot store. Progress is checkpointed, and because each batch write is
idempotent, a batch replayed after a crash or restart changes nothing, so no
row is lost or applied twice.

The monthly origination table is kept from a log of per-batch monthly
deltas (see ``monthly``); the macro table is recomputed after each batch
from the newest landed file of each series, so a newer snapshot replaces a
series' whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from canteiro.operators import series as sr
from canteiro.schemas import PAYLOAD_FILES, RAW_PROPOSALS
from canteiro.sources import payloads as pl
from canteiro.sources import proposal_store as ps
from canteiro.streaming import monthly


def _file_stream(spark: SparkSession, schema, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream: DataFrame, apply, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_table_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/monthly_origination"


def macro_table_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/macro_indicators"


def start_proposals_ingest(spark: SparkSession, source: str, store_dir: str, checkpoint_dir: str,
                           max_files: int | None = None, keep_monthly: bool = False,
                           available_now: bool = True) -> StreamingQuery:
    """Upsert landing proposal files into the store; optionally keep the
    monthly origination table current after every batch. A store that has
    such a table keeps it, whatever later calls ask for."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if keep_monthly or monthly.has_log(session, store_dir):
            monthly.apply_batch(session, batch, store_dir, batch_id, checkpoint_dir)
            if monthly.has_log(session, store_dir):
                (monthly.monthly_origination(session, store_dir)
                 .write.mode("overwrite").parquet(monthly_table_path(store_dir)))
        else:
            ps.upsert_batch(session, batch, store_dir)

    return _run(_file_stream(spark, RAW_PROPOSALS, source, max_files), apply, checkpoint_dir,
                available_now)


def start_payloads_ingest(spark: SparkSession, source: str, catalog: DataFrame, store_dir: str,
                          checkpoint_dir: str, max_files: int | None = None,
                          keep_macro: bool = False, available_now: bool = True) -> StreamingQuery:
    """Land new payload files in the snapshot store, quarantining bad ones;
    optionally keep the macro table current after every batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        pl.land_payload_files(session, batch, catalog, store_dir)
        if keep_macro:
            newest = pl.newest_landed_files(session, store_dir, catalog)
            processed = sr.normalize_series(sr.union_series(
                pl.snapshot_rows(pl.payload_rows(newest), catalog), catalog))
            (sr.macro_from_processed(processed)
             .write.mode("overwrite").parquet(macro_table_path(store_dir)))

    return _run(_file_stream(spark, PAYLOAD_FILES, source, max_files), apply, checkpoint_dir,
                available_now)
