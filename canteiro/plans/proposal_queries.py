"""Proposal-branch queries over a folder of landed tables.

Each function takes a session and the folder holding ``propostas_raw.parquet``
and returns a lazy DataFrame. Nothing is collected: the callers decide when
to act.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteiro.operators import history
from canteiro.operators import portfolio as pf
from canteiro.operators import proposals as pr
from canteiro.operators import valuation
from canteiro.operators.conformity import conform_proposals as conform
from canteiro.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "propostas_raw")


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed proposals. The whole landed row takes part in choosing the
    current version (ties on landing time are settled by the row itself), so
    every report sees the same current row; columns are pruned after that."""
    return pr.processed_proposals(_raw(spark, data_dir))


def processed_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, eligible, typed proposals with the five indicators (26 columns)."""
    return pr.processed_proposals(_raw(spark, data_dir))


def type_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.type_proposals(_raw(spark, data_dir))


def eligible_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.eligible_proposals(_raw(spark, data_dir))


def rejected_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.rejected_proposals(_raw(spark, data_dir))


def current_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.current_proposals(_raw(spark, data_dir))


def credit_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.credit_kpis(_raw(spark, data_dir))


def identity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.identity_violations(pr.credit_kpis(_raw(spark, data_dir)))


def identity_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.identity_violation_rows(pr.credit_kpis(_raw(spark, data_dir)))


def portfolio_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.portfolio_by_scenario(
        _processed(spark, data_dir))


def portfolio_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.portfolio_by_region(_processed(spark, data_dir))


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.risk_matrix(_processed(spark, data_dir))


def monthly_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.monthly_origination(_processed(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.kpi_summary(_processed(spark, data_dir))


def dashboard_scenario_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.dashboard_scenario_split(_processed(spark, data_dir))


def dashboard_vgv_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.dashboard_vgv_by_region(_processed(spark, data_dir))


def dashboard_cumulative_vgv(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.dashboard_cumulative_vgv(_processed(spark, data_dir))


def dashboard_margin_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.dashboard_margin_by_scenario(
        _processed(spark, data_dir))


def scenario_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.scenario_profile(_raw(spark, data_dir))


def scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.scenario_counts(_raw(spark, data_dir))


def portfolio_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.portfolio_by_city(_processed(spark, data_dir))


def identity_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.identity_gap_profile(_processed(spark, data_dir))


def proposal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.proposal_history(_raw(spark, data_dir))


def portfolio_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.portfolio_position(_raw(spark, data_dir))


def conform_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(_raw(spark, data_dir), *[read_table(spark, data_dir, name) for name in ("cidades", "padroes", "cenarios")])


def valuation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valuation_outliers(processed_proposals(spark, data_dir),
                                        *[read_table(spark, data_dir, name) for name in ("cidades", "padroes")])
