"""Underwriting queries over a folder holding drafts and the registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteiro.operators import underwriting as uw
from canteiro.sources.tables import read_table

# Seed of the weighted draws unless a caller passes another.
DEFAULT_SEED = 42


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def enrich_location(spark: SparkSession, data_dir: str) -> DataFrame:
    drafts, cities = _tables(spark, data_dir, "rascunhos", "cidades")
    return uw.enrich_location(drafts, cities).select(
        "id_rascunho", "cidade_obra", "uf_obra", "regiao_incc", "cep")


def size_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    drafts, standards = _tables(spark, data_dir, "rascunhos", "padroes")
    return uw.size_projects(drafts, standards).select(
        "id_rascunho", "qtd_unidades", "total_pavimentos", "vgv")


def cost_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    drafts, standards = _tables(spark, data_dir, "rascunhos", "padroes")
    return uw.cost_waterfall(uw.size_projects(drafts, standards)).select(
        "id_rascunho", "vgv", "custo_terreno", "custo_construcao", "outras_despesas",
        "imposto_estimado", "margem_inicial", "valor_financiamento_pretendido")


def project_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    (drafts,) = _tables(spark, data_dir, "rascunhos")
    return uw.project_schedule(drafts).select("id_rascunho", "data_inicio_obra", "data_conclusao_obra")


def assign_weighted(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    drafts, cities, scenarios = _tables(spark, data_dir, "rascunhos", "cidades", "cenarios")
    return uw.assign_city_and_scenario(drafts, cities, scenarios, seed).select(
        "id_rascunho", "cidade_obra", "cenario_viabilidade")


def underwrite_drafts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    drafts, cities, scenarios, standards = _tables(
        spark, data_dir, "rascunhos", "cidades", "cenarios", "padroes")
    return uw.underwrite_drafts(drafts, cities, scenarios, standards, seed)
