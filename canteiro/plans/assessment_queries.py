"""Assessment queries: processed proposals, some with the macro table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteiro.operators import assessment
from canteiro.plans.proposal_queries import processed_proposals
from canteiro.plans.series_queries import macro_indicators


def credit_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    return assessment.credit_assessment(processed_proposals(spark, data_dir), macro_indicators(spark, data_dir))


def portfolio_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return assessment.portfolio_stress_test(processed_proposals(spark, data_dir), macro_indicators(spark, data_dir))


def unviability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return assessment.unviability_score(processed_proposals(spark, data_dir))
