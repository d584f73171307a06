"""Portfolio aggregates over processed proposals.

Means are unweighted means of the already rounded row indicators and skip
nulls. Labels group by exact text (case, spaces, Unicode form); a null label
is its own group. Every aggregate here is a hash aggregation with map-side
partial aggregation; the two windows run over the handful of aggregated rows,
never over proposal rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canteiro.functions.expressions import first_of_month, round_half_even, round_half_up

# Viability labels counted by name (other spellings count only in totals).
VIABLE, TIGHT, UNVIABLE = "Viável", "Apertado", "Inviável"


def _label_count(label: str) -> Column:
    return F.count_if(F.col("cenario_viabilidade") == F.lit(label)).cast("long")


# Money is summed as an exact decimal, so totals do not depend on row order
# or partitioning (a double sum does) and reruns round identically.
_MONEY = "decimal(38,6)"


def _money_sum(column: str) -> Column:
    return F.sum(F.col(column).cast(_MONEY))


def _millions(total: Column) -> Column:
    return round_half_up(total.cast("double") / F.lit(1e6), 2)


def _exact_mean(column: str) -> Column:
    """Mean from an exact decimal sum: the same under any row order."""
    return F.try_divide(_money_sum(column).cast("double"), F.count(column).cast("double"))


def _money_mean_millions(column: str) -> Column:
    return round_half_up(_exact_mean(column) / F.lit(1e6), 2)


# Places of the row indicators the means average (they are stored rounded).
_KPI_PLACES = 4


def _scaled(column: str, places: int) -> Column:
    return F.round(F.col(column) * F.lit(float(10 ** places)), 0).cast("long")


def _mean_from_sums(total: Column, count: Column, places: int) -> Column:
    return F.try_divide(total.cast("double"), count.cast("double")) / F.lit(float(10 ** places))


def _mean_of_rounded(column: str, places: int = _KPI_PLACES) -> Column:
    """Mean of a column already rounded to ``places``, summed exactly.

    Summing the scaled values as longs makes the mean independent of row
    order and partitioning (a double sum is not), so a mean that lands on a
    rounding tie rounds the same way on every run. Nulls are skipped.
    """
    scaled = _scaled(column, places)
    return _mean_from_sums(F.sum(scaled), F.count(scaled), places)


def qtd_propostas() -> Column:
    return F.count(F.lit(1)).alias("qtd_propostas")


def vgv_total_mm() -> Column:
    return _millions(_money_sum("vgv")).alias("vgv_total_mm")


def vgv_medio_mm() -> Column:
    return _money_mean_millions("vgv").alias("vgv_medio_mm")


def financiamento_total_mm() -> Column:
    return _millions(_money_sum("valor_financiamento_pretendido")).alias("financiamento_total_mm")


def margem_media_pct(places: int = 2) -> Column:
    return round_half_up(_mean_of_rounded("margem_pct_vgv") * F.lit(100.0), places
                         ).alias("margem_media_pct")


def cobertura_media() -> Column:
    return round_half_up(_mean_of_rounded("indice_cobertura"), 3).alias("cobertura_media")


def ltv_medio_pct() -> Column:
    return round_half_up(_mean_of_rounded("ltv_sobre_custo_construcao") * F.lit(100.0), 1
                         ).alias("ltv_medio_pct")


def prazo_medio_meses() -> Column:
    return round_half_up(_mean_of_rounded("prazo_obra_meses", 0), 1).alias("prazo_medio_meses")


def _share_of_all_rows(count_col: str) -> Column:
    """A group's percent of all rows, over the aggregated rows only."""
    everything = Window.partitionBy()
    return round_half_up(F.col(count_col).cast("double") * F.lit(100.0)
                         / F.sum(count_col).over(everything).cast("double"), 1)


def portfolio_by_scenario(processed: DataFrame) -> DataFrame:
    """Volume, share of proposals, exposure, margin range and means per scenario."""
    grouped = processed.groupBy("cenario_viabilidade").agg(
        qtd_propostas(),
        vgv_total_mm(),
        vgv_medio_mm(),
        _millions(_money_sum("custo_construcao")).alias("custo_construcao_total_mm"),
        financiamento_total_mm(),
        margem_media_pct(),
        round_half_up(F.min("margem_pct_vgv") * F.lit(100.0), 2).alias("margem_minima_pct"),
        round_half_up(F.max("margem_pct_vgv") * F.lit(100.0), 2).alias("margem_maxima_pct"),
        cobertura_media(),
        ltv_medio_pct(),
        prazo_medio_meses(),
    )
    return (grouped.select(
        "cenario_viabilidade", "qtd_propostas",
        _share_of_all_rows("qtd_propostas").alias("pct_carteira"),
        "vgv_total_mm", "vgv_medio_mm", "custo_construcao_total_mm",
        "financiamento_total_mm", "margem_media_pct", "margem_minima_pct",
        "margem_maxima_pct", "cobertura_media", "ltv_medio_pct", "prazo_medio_meses")
        .orderBy(F.desc_nulls_last("margem_media_pct")))


def _region_city_parts(processed: DataFrame) -> DataFrame:
    """Exact additive parts per (region, state, city)."""
    return processed.groupBy("regiao_incc", "uf_obra", "cidade_obra").agg(
        F.count(F.lit(1)).alias("qtd"),
        _money_sum("vgv").alias("vgv_sum"), F.count("vgv").alias("vgv_n"),
        _money_sum("valor_financiamento_pretendido").alias("fin_sum"),
        F.count("valor_financiamento_pretendido").alias("fin_n"),
        *[agg for c, places in [("margem_pct_vgv", _KPI_PLACES), ("indice_cobertura", _KPI_PLACES),
                                ("ltv_sobre_custo_construcao", _KPI_PLACES), ("prazo_obra_meses", 0)]
          for agg in (F.sum(_scaled(c, places)).alias(f"{c}_sum"),
                      F.count(_scaled(c, places)).alias(f"{c}_n"))],
        _label_count(UNVIABLE).alias("qtd_inviaveis"),
        _label_count(TIGHT).alias("qtd_apertados"),
        _label_count(VIABLE).alias("qtd_viaveis"),
    )


def portfolio_by_region(processed: DataFrame) -> DataFrame:
    """Exposure, distinct states and cities, scenario mix per region.

    Proposals are first reduced to exact additive parts per (region, state,
    city), a plain partial aggregation; the two distinct counts then run
    over those few rows instead of replicating every proposal row once per
    distinct count.
    """
    parts = _region_city_parts(processed)
    summed = parts.groupBy("regiao_incc").agg(
        F.sum("qtd").cast("long").alias("qtd_propostas"),
        F.count_distinct("uf_obra").alias("qtd_ufs"),
        F.count_distinct("cidade_obra").alias("qtd_cidades"),
        *[F.sum(c).alias(c) for c in parts.columns
          if c not in ("regiao_incc", "uf_obra", "cidade_obra", "qtd")])

    def mean(c: str, places: int):
        return _mean_from_sums(F.col(f"{c}_sum"), F.col(f"{c}_n"), places)

    return (summed.select(
        "regiao_incc", "qtd_propostas", "qtd_ufs", "qtd_cidades",
        _millions(F.when(F.col("vgv_n") > 0, F.col("vgv_sum"))).alias("vgv_total_mm"),
        round_half_up(F.try_divide(F.col("vgv_sum").cast("double"), F.col("vgv_n").cast("double"))
                      / F.lit(1e6), 2).alias("vgv_medio_mm"),
        _millions(F.when(F.col("fin_n") > 0, F.col("fin_sum"))).alias("financiamento_total_mm"),
        round_half_up(mean("margem_pct_vgv", _KPI_PLACES) * F.lit(100.0), 2).alias("margem_media_pct"),
        round_half_up(mean("indice_cobertura", _KPI_PLACES), 3).alias("cobertura_media"),
        round_half_up(mean("ltv_sobre_custo_construcao", _KPI_PLACES) * F.lit(100.0), 1)
        .alias("ltv_medio_pct"),
        round_half_up(mean("prazo_obra_meses", 0), 1).alias("prazo_medio_meses"),
        F.col("qtd_inviaveis").cast("long").alias("qtd_inviaveis"),
        F.col("qtd_apertados").cast("long").alias("qtd_apertados"),
        F.col("qtd_viaveis").cast("long").alias("qtd_viaveis"),
        round_half_up(F.col("qtd_inviaveis").cast("double") * F.lit(100.0)
                      / F.col("qtd_propostas").cast("double"), 1).alias("pct_inviaveis"))
        .orderBy(F.desc_nulls_last("vgv_total_mm")))


def risk_matrix(processed: DataFrame) -> DataFrame:
    """Finishing standard by scenario for observed pairs, in long form."""
    per_unit = F.try_divide(F.col("vgv"), F.col("qtd_unidades").cast("double"))
    return (processed.groupBy("padrao_acabamento", "cenario_viabilidade").agg(
        qtd_propostas(),
        vgv_total_mm(),
        round_half_up(_exact_mean("area_construida_m2"), 0).alias("area_media_m2"),
        round_half_up(F.avg("qtd_unidades"), 0).alias("unidades_medias"),
        round_half_up(F.avg("total_pavimentos"), 1).alias("pavimentos_medios"),
        round_half_up(F.avg(per_unit) / F.lit(1e3), 1).alias("ticket_medio_unidade_mil"),
        margem_media_pct(),
        cobertura_media(),
        ltv_medio_pct(),
        prazo_medio_meses(),
    ).orderBy(F.asc_nulls_last("padrao_acabamento"), F.desc_nulls_last("margem_media_pct")))


MONTH_PARTS = ["qtd", "vgv_sum", "vgv_n", "fin_sum", "fin_n", "margem_sum", "margem_n",
               "cobertura_sum", "cobertura_n", "viaveis", "apertados", "inviaveis"]


def month_contributions(processed: DataFrame, sign: Column | None = None) -> DataFrame:
    """Each proposal's additive share of its month's figures, times ``sign``.

    Every part is an exact sum (counts, decimal money, longs of the scaled
    rounded indicators), so parts of different batches can be added and
    subtracted without drift: a revision is its new share minus its old one.
    """
    sign = F.lit(1) if sign is None else sign

    def present(column: str) -> Column:
        return F.col(column).isNotNull().cast("long") * sign

    def label(name: str) -> Column:
        return F.coalesce(F.col("cenario_viabilidade") == F.lit(name), F.lit(False)).cast("long") * sign

    return processed.select(
        first_of_month("data_proposta").alias("mes_proposta"),
        sign.cast("long").alias("qtd"),
        (F.col("vgv").cast(_MONEY) * sign).cast(_MONEY).alias("vgv_sum"),
        present("vgv").alias("vgv_n"),
        (F.col("valor_financiamento_pretendido").cast(_MONEY) * sign).cast(_MONEY).alias("fin_sum"),
        present("valor_financiamento_pretendido").alias("fin_n"),
        (_scaled("margem_pct_vgv", _KPI_PLACES) * sign).alias("margem_sum"),
        present("margem_pct_vgv").alias("margem_n"),
        (_scaled("indice_cobertura", _KPI_PLACES) * sign).alias("cobertura_sum"),
        present("indice_cobertura").alias("cobertura_n"),
        label(VIABLE).alias("viaveis"),
        label(TIGHT).alias("apertados"),
        label(UNVIABLE).alias("inviaveis"),
    )


def sum_month_parts(contributions: DataFrame) -> DataFrame:
    """Add contributions per month (a partial aggregation)."""
    return contributions.groupBy("mes_proposta").agg(
        *[F.sum(c).alias(c) for c in MONTH_PARTS])


def finish_months(parts: DataFrame) -> DataFrame:
    """Monthly figures from summed parts; months left with no proposal vanish."""
    return parts.filter(F.col("qtd") > 0).select(
        "mes_proposta",
        F.col("qtd").cast("long").alias("qtd_propostas"),
        _millions(F.when(F.col("vgv_n") > 0, F.col("vgv_sum"))).alias("vgv_total_mm"),
        _millions(F.when(F.col("fin_n") > 0, F.col("fin_sum"))).alias("financiamento_total_mm"),
        round_half_up(_mean_from_sums(F.col("margem_sum"), F.col("margem_n"), _KPI_PLACES)
                      * F.lit(100.0), 2).alias("margem_media_pct"),
        round_half_up(_mean_from_sums(F.col("cobertura_sum"), F.col("cobertura_n"), _KPI_PLACES), 3)
        .alias("cobertura_media"),
        F.col("viaveis").cast("long").alias("qtd_viaveis"),
        F.col("apertados").cast("long").alias("qtd_apertados"),
        F.col("inviaveis").cast("long").alias("qtd_inviaveis"),
    )


def monthly_aggregates(processed: DataFrame) -> DataFrame:
    """Per proposal month, before the running total; null dates form one month."""
    return finish_months(sum_month_parts(month_contributions(processed)))


def with_running_vgv(monthly: DataFrame) -> DataFrame:
    """Add ``vgv_acumulado_mm``: running sum of the rounded monthly VGV.

    Months are unique, so a row frame equals the default range frame; the
    null month sorts last. The window spans only aggregated months.
    """
    upto = (Window.orderBy(F.asc_nulls_last("mes_proposta"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.withColumn("vgv_acumulado_mm",
                               round_half_up(F.sum("vgv_total_mm").over(upto), 2))
            .orderBy(F.asc_nulls_last("mes_proposta")))


def monthly_origination(processed: DataFrame) -> DataFrame:
    """Origination per proposal month with scenario counts and cumulative VGV."""
    return with_running_vgv(monthly_aggregates(processed))


def portfolio_by_city(processed: DataFrame) -> DataFrame:
    """Concentration inside regions: per city, exposure, mix and share of its
    region's VGV. The region totals are a window over the city rows only."""
    cities = processed.groupBy("regiao_incc", "uf_obra", "cidade_obra").agg(
        qtd_propostas(),
        _money_sum("vgv").alias("_vgv"),
        financiamento_total_mm(),
        margem_media_pct(),
        ltv_medio_pct(),
        _label_count(UNVIABLE).alias("qtd_inviaveis"),
    )
    region = Window.partitionBy("regiao_incc")
    share = F.try_divide(F.col("_vgv").cast("double") * F.lit(100.0),
                         F.sum("_vgv").over(region).cast("double"))
    return (cities.select(
        "regiao_incc", "uf_obra", "cidade_obra", "qtd_propostas",
        _millions(F.col("_vgv")).alias("vgv_total_mm"),
        round_half_up(share, 1).alias("pct_vgv_regiao"),
        "financiamento_total_mm", "margem_media_pct", "ltv_medio_pct", "qtd_inviaveis",
        round_half_up(F.col("qtd_inviaveis").cast("double") * F.lit(100.0)
                      / F.col("qtd_propostas").cast("double"), 1).alias("pct_inviaveis"))
        .orderBy(F.asc_nulls_last("regiao_incc"), F.desc_nulls_last("vgv_total_mm")))


def kpi_summary(processed: DataFrame) -> DataFrame:
    """Count and four mean indicators per scenario (margin to one place)."""
    return (processed.groupBy("cenario_viabilidade").agg(
        F.count(F.lit(1)).alias("propostas"),
        margem_media_pct(places=1),
        cobertura_media(),
        ltv_medio_pct(),
        prazo_medio_meses(),
    ).orderBy(F.desc_nulls_last("margem_media_pct")))


def scenario_profile(raw: DataFrame) -> DataFrame:
    """Count, mean, min and max of raw VGV and margin per non-null label.

    Rounded half to even to 2 places, as a data profile of landed rows.
    """
    measures = []
    for c in ("vgv", "margem_inicial"):
        measures += [
            F.count(c).alias(f"{c}_count"),
            round_half_even(F.avg(c), 2).alias(f"{c}_mean"),
            round_half_even(F.min(c), 2).alias(f"{c}_min"),
            round_half_even(F.max(c), 2).alias(f"{c}_max"),
        ]
    return (raw.filter(F.col("cenario_viabilidade").isNotNull())
            .groupBy("cenario_viabilidade").agg(*measures))


def scenario_counts(raw: DataFrame) -> DataFrame:
    """Frequency of each non-null viability label among landed rows."""
    return (raw.filter(F.col("cenario_viabilidade").isNotNull())
            .groupBy("cenario_viabilidade")
            .agg(F.count(F.lit(1)).alias("qtd_propostas")))


# Chart datasets: narrow projections of the portfolio tables. Unused
# aggregate expressions are pruned by the optimizer, so each computes only
# what it shows.

def dashboard_scenario_split(processed: DataFrame) -> DataFrame:
    grouped = processed.groupBy("cenario_viabilidade").agg(qtd_propostas())
    return (grouped.select("cenario_viabilidade", "qtd_propostas",
                           _share_of_all_rows("qtd_propostas").alias("pct_carteira"))
            .orderBy(F.desc_nulls_last("qtd_propostas")))


def dashboard_vgv_by_region(processed: DataFrame) -> DataFrame:
    return (processed.groupBy("regiao_incc").agg(vgv_total_mm())
            .orderBy(F.desc_nulls_last("vgv_total_mm")))


def dashboard_cumulative_vgv(processed: DataFrame) -> DataFrame:
    monthly = processed.groupBy(first_of_month("data_proposta").alias("mes_proposta")).agg(
        vgv_total_mm())
    return with_running_vgv(monthly).select("mes_proposta", "vgv_acumulado_mm")


def dashboard_margin_by_scenario(processed: DataFrame) -> DataFrame:
    return (processed.groupBy("cenario_viabilidade").agg(margem_media_pct())
            .orderBy(F.desc_nulls_last("margem_media_pct")))
