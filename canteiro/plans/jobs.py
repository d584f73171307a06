"""Publishing jobs: the proposal portfolio job, the rate job, and landings.

Each job reads landed data with declared schemas, computes lazily, runs its
gates on materialised results before writing anything, and publishes whole
tables (catalog table plus Parquet copy) into a warehouse folder. Reruns on
the same input replace the tables with identical content.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.operators import portfolio as pf
from canteiro.operators import proposals as pr
from canteiro.operators import quality as qc
from canteiro.operators import series as sr
from canteiro.operators.underwriting import as_raw_landing
from canteiro.schemas import PAYLOAD_FILES, RAW_PROPOSALS, SERIES_CATALOG
from canteiro.sources import payloads as pl
from canteiro.sources.warehouse import GateFailed, publish_table, require_tables

PROCESSED_TABLE = "processed_empreendimentos"
REJECTED_TABLE = "quarantine_propostas"
PORTFOLIO_TABLES = {
    "analytics_carteira_cenario": pf.portfolio_by_scenario,
    "analytics_carteira_regiao": pf.portfolio_by_region,
    "analytics_carteira_padrao": pf.risk_matrix,
    "analytics_pipeline_mensal": pf.monthly_origination,
}
RAW_SERIES_TABLE = "raw_bacen_series"
PROCESSED_SERIES_TABLE = "processed_bacen_series"
MACRO_TABLE = "analytics_macro_indicators"
QUALITY_TABLE = "data_quality_report"

# Processed proposals that break cost + margin = VGV, replaced by every run.
VIOLATIONS_TABLE = "violacoes_identidade"

# How many offending ids a failed identity gate names; the table has them all.
_IDS_SHOWN = 5


def check_choice(value: str, choices: tuple[str, str]) -> None:
    if value not in choices:
        raise ValueError(f"expected one of {choices}, not {value!r}")


def identity_gate(spark: SparkSession, warehouse_dir: str, on_violation: str = "fail",
                  tolerance: float = pr.IDENTITY_TOLERANCE):
    """Write every processed row that breaks cost + margin = VGV beyond
    ``tolerance`` to the violations table, then fail if there is any, unless
    ``on_violation`` is ``"record"``. Their number was counted as
    ``violations`` while the rows were written."""
    check_choice(on_violation, ("fail", "record"))

    def gate(processed: DataFrame, observed: Mapping[str, int]) -> None:
        bad = publish_table(spark, pr.identity_violation_rows(processed, tolerance), VIOLATIONS_TABLE,
                            warehouse_dir, may_be_empty=True)
        if observed["violations"] and on_violation == "fail":
            ids = [r.id_proposta for r in bad.select("id_proposta").limit(_IDS_SHOWN).collect()]
            raise GateFailed(f"{observed['violations']} proposals break cost + margin = VGV by more than {tolerance}, "
                             f"among them {', '.join(map(str, ids))}; all are in {VIOLATIONS_TABLE}, "
                             "and nothing else was published")
    return gate


def land_proposals(df: DataFrame, path: str) -> None:
    """Replace the raw proposal dataset at ``path``, stored ordered by proposal date.

    A range-partitioned sort: each output file covers a contiguous span of
    dates and files follow each other in date order; null dates come last.
    Landing time and a row hash follow the date in the sort key, so the range
    partitioner can split one crowded date (or the null dates) over several
    tasks instead of handing it to one.
    """
    cols = RAW_PROPOSALS.fieldNames()
    (df.select(*cols)
     .orderBy(F.asc_nulls_last("data_proposta"), F.asc_nulls_last("ingested_at"),
              F.xxhash64(*cols))
     .write.mode("overwrite").parquet(path))


def land_underwritten_drafts(proposals: DataFrame, path: str) -> None:
    """Write underwritten drafts as a raw proposal landing (landed now)."""
    land_proposals(as_raw_landing(proposals), path)


def read_raw_proposals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_PROPOSALS).parquet(path)


def publish_processed(spark: SparkSession, raw: DataFrame, warehouse_dir: str,
                      on_violation: str = "fail") -> DataFrame:
    """Publish the processed proposals of ``raw`` behind the identity gate."""
    return publish_table(spark, pr.processed_proposals(raw), PROCESSED_TABLE, warehouse_dir,
                         gates=(identity_gate(spark, warehouse_dir, on_violation),),
                         observe={"violations": pr.violation_count()})


def publish_portfolio_tables(spark: SparkSession, processed: DataFrame, warehouse_dir: str) -> dict[str, DataFrame]:
    """Replace the four portfolio tables from processed proposals."""
    return {name: publish_table(spark, build(processed), name, warehouse_dir, audit=True)
            for name, build in PORTFOLIO_TABLES.items()}


def rebuild_portfolio_tables(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """Rebuild the four portfolio tables from the published processed table.

    The raw landing is not read. Fails naming the processed table if it was
    never published, before anything is written.
    """
    require_tables(spark, [PROCESSED_TABLE])
    return publish_portfolio_tables(spark, spark.table(PROCESSED_TABLE), warehouse_dir)


def run_portfolio_job(spark: SparkSession, raw_path: str, warehouse_dir: str,
                      on_violation: str = "fail") -> DataFrame:
    """Raw proposals to the processed table and the four portfolio tables.

    Gates (non-empty, identity) run on the written processed rows before any
    table is switched, so a failed run leaves earlier tables intact; with
    ``on_violation="record"`` rows that break the identity are only listed in
    the violations table. Raw rows that fail eligibility are written, with
    their reason, to the quarantine table. The four portfolio tables are built
    from the published processed rows. Returns the per-scenario KPI summary.
    """
    raw = read_raw_proposals(spark, raw_path)
    published = publish_processed(spark, raw, warehouse_dir, on_violation)
    publish_table(spark, pr.rejected_proposals(raw), REJECTED_TABLE, warehouse_dir, may_be_empty=True)
    publish_portfolio_tables(spark, published, warehouse_dir)
    return pf.kpi_summary(published)


def validate_published_rates(spark: SparkSession, catalog: DataFrame, warehouse_dir: str,
                             on_failed_checks: str = "fail") -> DataFrame:
    """Run all eight checks on the published rate tables and publish the report.

    Fails naming every absent table before any check. After the report is
    written, fails once naming all failed checks, unless ``on_failed_checks``
    is ``"report"``. Returns the report.
    """
    check_choice(on_failed_checks, ("fail", "report"))
    tables = [PROCESSED_SERIES_TABLE, MACRO_TABLE]
    require_tables(spark, tables)
    report = publish_table(spark, qc.quality_report(*map(spark.table, tables), catalog), QUALITY_TABLE,
                           warehouse_dir, audit=True).drop("created_at")
    failed = qc.failed_checks(report.collect())
    if failed and on_failed_checks == "fail":
        raise ValueError(f"data-quality checks failed: {', '.join(failed)}")
    return report


def run_macro_rates_job(spark: SparkSession, payloads_path: str, catalog_path: str,
                        store_dir: str, warehouse_dir: str, on_failed_checks: str = "fail") -> DataFrame:
    """Landed payload files to the series tables, the macro table and a quality report.

    1. land good files of configured series in the snapshot store and
       quarantine bad ones (idempotent);
    2. take each configured series' newest good file by modification time
       (a configured series without one fails the job);
    3. publish the raw and the processed series, then the macro table, each
       behind a non-empty gate (an unparsable value fails before publishing);
    4. check the published tables, write the report, and fail naming the
       failed checks unless ``on_failed_checks`` is ``"report"``.

    Returns the published macro table.
    """
    files = spark.read.schema(PAYLOAD_FILES).parquet(payloads_path)
    catalog = spark.read.schema(SERIES_CATALOG).parquet(catalog_path)
    pl.land_payload_files(spark, files, catalog, store_dir)

    newest = pl.latest_files(files, catalog)
    raw_series = sr.union_series(pl.snapshot_rows(pl.payload_rows(newest), catalog), catalog)
    raw_table = publish_table(spark, raw_series, RAW_SERIES_TABLE, warehouse_dir)
    ps = publish_table(spark, sr.normalize_series(raw_table), PROCESSED_SERIES_TABLE,
                       warehouse_dir, sort_by=["series_code", "reference_date"])
    mt = publish_table(spark, sr.macro_from_processed(ps), MACRO_TABLE, warehouse_dir,
                       audit=True)
    validate_published_rates(spark, catalog, warehouse_dir, on_failed_checks)
    return mt.drop("created_at")
