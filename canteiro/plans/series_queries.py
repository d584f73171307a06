"""Rate-series queries over a folder of landed tables.

The processed series (typed rows of each configured series' latest snapshot)
feed the macro table and every quality check; each function returns a lazy
DataFrame and reads only ``series_catalogo`` with ``sgs_snapshots`` or
``sgs_payloads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteiro.operators import quality as qc
from canteiro.operators import series as sr
from canteiro.sources import payloads as pl
from canteiro.session import materialize, new_work_dir
from canteiro.sources.tables import read_table


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalogo")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sgs_snapshots")


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sgs_payloads")


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snapshot rows per configured series; fails naming a series without one."""
    return sr.latest_snapshot_rows(_snapshots(spark, data_dir), _catalog(spark, data_dir))


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw series table. A configured series without a snapshot is simply
    absent here, so the coverage check can count it rather than fail."""
    catalog = _catalog(spark, data_dir)
    return sr.union_series(
        sr.latest_snapshot_rows(_snapshots(spark, data_dir), catalog, check=False), catalog)


def normalize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.normalize_series(union_series(spark, data_dir))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.series_catalog(_catalog(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.monthly_series(normalize_series(spark, data_dir))


def compound_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.compound_monthly(normalize_series(spark, data_dir))


def compound_monthly_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.compound_monthly_all_series(normalize_series(spark, data_dir))


def rates_12_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.rates_12_months(normalize_series(spark, data_dir))


def correction_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.correction_index(normalize_series(spark, data_dir), read_table(spark, data_dir, "feriados"))


def macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.macro_from_processed(normalize_series(spark, data_dir))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.snapshot_revisions(_snapshots(spark, data_dir))


def _ps_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return normalize_series(spark, data_dir), _catalog(spark, data_dir)


def check_series_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_series_has_rows(normalize_series(spark, data_dir))


def check_series_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_series_nulls(normalize_series(spark, data_dir))


def check_series_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_series_duplicates(normalize_series(spark, data_dir))


def check_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_series_coverage(*_ps_catalog(spark, data_dir))


def check_series_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_series_date_range(*_ps_catalog(spark, data_dir))


def check_macro_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_macro_has_rows(macro_indicators(spark, data_dir))


def check_macro_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_macro_nulls(macro_indicators(spark, data_dir))


def check_macro_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.check_macro_duplicates(macro_indicators(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight checks over the processed series and the macro table.

    The processed series and the macro table are each materialised once (in
    the shared checkpoint folder), so the eight checks read them instead of
    re-deriving them from the snapshots for every check.
    """
    ps = materialize(spark, normalize_series(spark, data_dir))
    mt = materialize(spark, sr.macro_from_processed(ps))
    return qc.quality_report(ps, mt, _catalog(spark, data_dir))


def validate_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.validate_series_catalog(_catalog(spark, data_dir))


def series_quality_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.series_quality_by_series(*_ps_catalog(spark, data_dir))


def series_observation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.series_observation_coverage(*_ps_catalog(spark, data_dir))


def series_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.series_payloads(_payloads(spark, data_dir))


def rejected_payload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload files that give no rows (empty or unparsable), with the reason."""
    return pl.rejected_files(_payloads(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.latest_snapshot(_payloads(spark, data_dir), _catalog(spark, data_dir))


def land_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the payload files in a new snapshot store and return its rows."""
    store = new_work_dir(spark, "snapshot-store")
    pl.land_payload_files(spark, _payloads(spark, data_dir), _catalog(spark, data_dir), store)
    return pl.read_snapshot_store(spark, store)


def processed_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed series built from each configured series' newest good file."""
    catalog = _catalog(spark, data_dir)
    newest = pl.latest_files(_payloads(spark, data_dir), catalog)
    rows = pl.snapshot_rows(pl.payload_rows(newest), catalog)
    return sr.normalize_series(sr.union_series(rows, catalog))


def macro_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The macro table of the newest landed payload files, not published."""
    return sr.macro_from_processed(processed_from_payloads(spark, data_dir))
