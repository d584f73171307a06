"""Proposal operators: typing, eligibility, current version, credit indicators.

A proposal can land several times: exact re-landings and later revisions of
the same ``id_proposta``. The processed proposal set is, per id, the most
recently landed row, kept if it is eligible, typed, with five indicators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteiro.functions.expressions import (
    month_boundaries,
    round_half_up,
    safe_divide,
)
from canteiro.schemas import TYPED_PROPOSALS

# Cost-plus-margin must equal VGV within this many BRL.
IDENTITY_TOLERANCE = 0.10

COST_PARTS = ["custo_terreno", "custo_construcao", "outras_despesas", "imposto_estimado"]


def type_proposals(raw: DataFrame) -> DataFrame:
    """Cast raw records to the processed column order and types.

    One row per raw row; text is left as landed and timestamps become the
    calendar date. Columns not in the typed schema (``ingested_at``) drop.
    A raw frame already narrowed to some columns keeps just those.
    """
    present = set(raw.columns)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in TYPED_PROPOSALS.fields if f.name in present])


def eligibility_failure() -> Column:
    """The first reason a raw row fails eligibility, or null when it passes."""
    return (F.when(F.col("id_proposta").isNull(), F.lit("missing_id"))
            .when(~F.coalesce(F.col("vgv") > 0, F.lit(False)), F.lit("vgv_not_positive"))
            .when(~F.coalesce(F.col("custo_construcao") > 0, F.lit(False)),
                  F.lit("construction_cost_not_positive")))


def is_eligible() -> Column:
    """Non-null id, positive VGV and positive construction cost."""
    return (F.col("id_proposta").isNotNull()
            & F.coalesce(F.col("vgv") > 0, F.lit(False))
            & F.coalesce(F.col("custo_construcao") > 0, F.lit(False)))


def eligible_proposals(raw: DataFrame) -> DataFrame:
    """Rows that pass eligibility, repeats kept; others vanish silently."""
    return raw.filter(is_eligible())


def rejected_proposals(raw: DataFrame) -> DataFrame:
    """Rows that fail eligibility, with ``motivo``, the first failing test."""
    return (raw.withColumn("motivo", eligibility_failure())
            .filter(F.col("motivo").isNotNull()))


def latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Per ``key``, the row with the greatest ``order_by``.

    Written as an aggregation, not a window: each map task keeps only its
    newest row per key before the shuffle, so a key repeated millions of
    times (a hot id, mass re-landings) costs one row per task instead of a
    single skewed partition. Differing rows that tie on ``order_by`` are
    settled by comparing the rows themselves, so reruns pick the same one.
    Rows with a null key are dropped. (A row-valued maximum is aggregated
    by sorting, which spills gracefully; the later aggregates are hashed.)
    """
    cols = df.columns
    rest = [c for c in cols if c != order_by]
    packed = F.struct(F.col(order_by).alias("_order"), *[F.col(c) for c in rest])
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max(packed).alias("_latest"))
            .select(*[F.col("_latest._order" if c == order_by else f"_latest.{c}").alias(c)
                      for c in cols]))


def current_proposals(raw: DataFrame) -> DataFrame:
    """The current version of each proposal: its most recently landed row."""
    return latest_per_key(raw, "id_proposta", "ingested_at")


def with_credit_kpis(typed: DataFrame) -> DataFrame:
    """Append the five credit indicators to typed proposals.

    ``custo_total`` is the 2-place rounded cost sum; coverage divides VGV by
    the unrounded sum. Nulls propagate; zero denominators give null. An
    indicator whose inputs were pruned away upstream is omitted, so callers
    can narrow the raw scan before the deduplicating shuffle.
    """
    have = set(typed.columns)
    cost_sum = (F.col("custo_terreno") + F.col("custo_construcao")
                + F.col("outras_despesas") + F.col("imposto_estimado"))
    indicators = [
        (COST_PARTS, round_half_up(cost_sum, 2).alias("custo_total")),
        (["data_inicio_obra", "data_conclusao_obra"],
         month_boundaries("data_inicio_obra", "data_conclusao_obra").alias("prazo_obra_meses")),
        (["margem_inicial", "vgv"],
         round_half_up(safe_divide("margem_inicial", "vgv"), 4).alias("margem_pct_vgv")),
        (["vgv", *COST_PARTS],
         round_half_up(safe_divide(F.col("vgv"), cost_sum), 4).alias("indice_cobertura")),
        (["valor_financiamento_pretendido", "custo_construcao"],
         round_half_up(safe_divide("valor_financiamento_pretendido", "custo_construcao"), 4)
         .alias("ltv_sobre_custo_construcao")),
    ]
    return typed.select(*typed.columns,
                        *[expr for needs, expr in indicators if set(needs) <= have])


def credit_kpis(raw: DataFrame) -> DataFrame:
    """Eligible raw rows (no deduplication), typed, with the indicators."""
    return with_credit_kpis(type_proposals(eligible_proposals(raw)))


def processed_proposals(raw: DataFrame) -> DataFrame:
    """The processed proposal set: current version, eligible, typed, indicators."""
    return with_credit_kpis(type_proposals(eligible_proposals(current_proposals(raw))))


def identity_gap() -> Column:
    """``custo_total + margem_inicial - vgv``; null when cost or margin is null."""
    return F.col("custo_total") + F.col("margem_inicial") - F.col("vgv")


def identity_violation_rows(kpis: DataFrame,
                            tolerance: float = IDENTITY_TOLERANCE) -> DataFrame:
    """Rows whose total cost plus margin misses VGV by more than ``tolerance``."""
    return (kpis.select("id_proposta", "vgv", "custo_total", "margem_inicial",
                        identity_gap().alias("diferenca"))
            .filter(F.abs(F.col("diferenca")) > F.lit(tolerance)))


def violation_count(tolerance: float = IDENTITY_TOLERANCE) -> Column:
    """How many rows break the cost-plus-margin identity, as an aggregate."""
    return F.count_if(F.abs(identity_gap()) > F.lit(tolerance)).cast("long")


def identity_violations(kpis: DataFrame,
                        tolerance: float = IDENTITY_TOLERANCE) -> DataFrame:
    """One row: how many rows break the cost-plus-margin identity."""
    return kpis.agg(violation_count(tolerance).alias("identity_violations"))


def identity_gap_profile(kpis: DataFrame, tolerance: float = IDENTITY_TOLERANCE) -> DataFrame:
    """Where the cost-plus-margin identity breaks, per scenario and region.

    Counts rows that can be checked (cost and margin present), rows that
    break the identity, their share, the largest gap and the net gap (an
    exact decimal sum), to show which slices of the landings to inspect.
    """
    gap = identity_gap()
    checkable = gap.isNotNull()
    broken = F.coalesce(F.abs(gap) > F.lit(tolerance), F.lit(False))
    grouped = kpis.groupBy("cenario_viabilidade", "regiao_incc").agg(
        F.count(F.lit(1)).alias("qtd_propostas"),
        F.count_if(checkable).alias("qtd_verificaveis"),
        F.count_if(broken).alias("qtd_violacoes"),
        F.max(F.abs(gap)).alias("_max_gap"),
        F.sum(gap.cast("decimal(38,6)")).alias("_net_gap"),
    )
    return grouped.select(
        "cenario_viabilidade", "regiao_incc", "qtd_propostas", "qtd_verificaveis", "qtd_violacoes",
        round_half_up(F.try_divide(F.col("qtd_violacoes").cast("double") * F.lit(100.0),
                                   F.col("qtd_verificaveis").cast("double")), 2).alias("pct_violacoes"),
        round_half_up(F.col("_max_gap"), 2).alias("maior_diferenca"),
        round_half_up(F.col("_net_gap").cast("double"), 2).alias("diferenca_liquida"),
    )
