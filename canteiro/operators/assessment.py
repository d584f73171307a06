"""Credit assessment of processed proposals: limits, interest, unviability."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canteiro.functions.expressions import month_number
from canteiro.operators.underwriting import broadcast_checked
from canteiro.session import materialize

# Most of the construction cost that a loan should cover.
FINANCING_LIMIT = 0.8

RATES = {"juros_obra": "selic_monthly_accumulated_percent", "juros_reais_obra": "real_interest_proxy_percent"}

# Shocks of the stress test: percent, percent, and basis points a month.
SALES_FALLS, COST_RISES, RATE_RISES = (0, 5, 10), (0, 5, 10), (0, 25)
# A margin this little below zero, in BRL, is no loss.
NEGLIGIBLE_LOSS = 0.0005

UNVIABLE, OTHER_SCENARIOS = "Inviável", ("Viável", "Apertado")
INDICATORS = ["margem_pct_vgv", "indice_cobertura", "ltv_sobre_custo_construcao", "prazo_obra_meses"]
FOLDS = 3
SEED = 42


def cumulative_growth(macro: DataFrame, rates: list[str]) -> DataFrame:
    """Per month number, from the first month of ``macro`` to the one after its
    last: the month's rates and the growth up to its beginning, as logarithms.

    A month with several values of a rate has their mean; one without any has
    the rate of the nearest earlier month that has one, else of the nearest
    later. One row per calendar month, whatever the number of series or loans.
    """
    months = macro.filter(F.col("reference_month").isNotNull()).groupBy("reference_month").agg(
        *[F.avg(rate).alias(rate) for rate in rates])
    bounds = months.agg(F.min("reference_month").alias("first"), F.max("reference_month").alias("last"))
    every = bounds.filter(F.col("first").isNotNull()).select(F.explode(F.sequence(
        "first", F.add_months("last", 1), F.expr("interval 1 month"))).alias("reference_month"))
    by_month = Window.orderBy("reference_month")
    earlier, later = by_month.rowsBetween(Window.unboundedPreceding, 0), by_month.rowsBetween(0, Window.unboundedFollowing)

    def log_rate(rate: str) -> Column:
        known = F.coalesce(F.last(rate, ignorenulls=True).over(earlier), F.first(rate, ignorenulls=True).over(later))
        return F.when(known <= -100, F.raise_error(F.lit(f"{rate} at or below -100%"))).otherwise(F.log1p(known / 100))

    logs = every.join(months, "reference_month", "left").select(
        month_number("reference_month").alias("month"), "reference_month", *[log_rate(r).alias(r) for r in rates])
    return logs.select("month", *rates, *[(F.sum(r).over(earlier) - F.col(r)).alias(f"{r}_before") for r in rates])


def with_interest(processed: DataFrame, macro: DataFrame, rates: dict[str, str]) -> DataFrame:
    """Proposals with the interest on their financing over the works, one column
    for each of ``rates``: its name and the monthly percent rate in ``macro``.

    Interest compounds over the months from the start of the works up to, not
    including, that of their completion; without such months it is zero. The
    growth over any range of months is the difference of two cumulative
    logarithms, so each proposal looks up two months instead of joining a
    range. Before the first and after the last known month, the nearest rate
    goes on. Null inputs give nulls in the columns that need them.
    """
    growth = materialize(macro.sparkSession, cumulative_growth(macro, list(rates.values())))
    first, last = growth.agg(F.min("month"), F.max("month")).first()
    loans = processed.withColumns({"start": month_number("data_inicio_obra"), "end": month_number("data_conclusao_obra")})
    for side in ("start", "end"):
        at = growth.select(F.col("month").alias(f"{side}_known"), *[
            F.col(c).alias(f"{side}_{c}") for c in growth.columns if c != "month"])
        nearest = F.least(F.greatest(F.col(side), F.lit(first)), F.lit(last)) if first is not None else F.lit(None)
        loans = loans.withColumn("nearest", F.when(F.col(side).isNotNull(), nearest)).join(
            broadcast_checked(at), F.col("nearest") == F.col(f"{side}_known"), "left").drop("nearest")

    def until(side: str, rate: str) -> Column:
        beyond = F.col(side) - F.col(f"{side}_known")
        return F.col(f"{side}_{rate}_before") + beyond * F.col(f"{side}_{rate}")

    def interest(rate: str) -> Column:
        factor = F.when(F.col("end") <= F.col("start"), 0.0).otherwise(F.expm1(until("end", rate) - until("start", rate)))
        return F.col("valor_financiamento_pretendido") * factor

    return loans.select(*processed.columns, *[interest(rate).alias(name) for name, rate in rates.items()])


def credit_assessment(processed: DataFrame, macro: DataFrame) -> DataFrame:
    """Whether each proposal keeps to the limits, and its margin after interest
    (see ``with_interest``)."""
    loans = with_interest(processed.select(
        "id_proposta", "indice_cobertura", "ltv_sobre_custo_construcao", "margem_inicial",
        "valor_financiamento_pretendido", "data_inicio_obra", "data_conclusao_obra"), macro, RATES)
    return loans.select(
        "id_proposta", (F.col("indice_cobertura") > 1).alias("custos_cobertos"),
        (F.col("ltv_sobre_custo_construcao") <= FINANCING_LIMIT).alias("ltv_no_limite"), *RATES,
        (F.col("margem_inicial") - F.col("juros_obra")).alias("margem_apos_juros"))


def portfolio_stress_test(processed: DataFrame, macro: DataFrame) -> DataFrame:
    """How much of each region's portfolio loses money under each combination of shocks.

    Sales fall and construction costs rise by a percentage, and interest by
    basis points a month; financing stays as requested. Proposals whose
    stressed margin is unknown are not assessed. Every combination of a
    proposal is added up where the proposal is read: only sums move.
    """
    rates = {f"juros_{points}": f"rate_{points}" for points in RATE_RISES}
    raised = macro.select("reference_month", *[
        (F.col(RATES["juros_obra"]) + points / 100).alias(f"rate_{points}") for points in RATE_RISES])
    costs = ["vgv", "custo_terreno", "custo_construcao", "outras_despesas", "imposto_estimado"]
    loans = with_interest(processed.select("regiao_incc", *costs, "valor_financiamento_pretendido",
                                           "data_inicio_obra", "data_conclusao_obra"), raised, rates)
    shocks = F.array(*[F.struct(F.lit(fall).alias("queda_vgv_pct"), F.lit(rise).alias("alta_custo_pct"),
                                F.lit(points).alias("alta_juros_pb"), F.col(f"juros_{points}").alias("interest"))
                       for fall in SALES_FALLS for rise in COST_RISES for points in RATE_RISES])
    margin = (F.col("vgv") * (1 - F.col("queda_vgv_pct") / 100) - F.col("custo_terreno")
              - F.col("custo_construcao") * (1 + F.col("alta_custo_pct") / 100)
              - F.col("outras_despesas") - F.col("imposto_estimado") - F.col("interest"))
    loses = F.col("margin") < -NEGLIGIBLE_LOSS
    return (loans.select("regiao_incc", *costs, "valor_financiamento_pretendido", F.inline(shocks))
            .withColumn("margin", margin)
            .groupBy("regiao_incc", "queda_vgv_pct", "alta_custo_pct", "alta_juros_pb")
            .agg(F.count("margin").alias("qtd_avaliadas"), F.count_if(loses).alias("qtd_negativas"),
                 (F.coalesce(F.sum(F.when(loses, F.col("valor_financiamento_pretendido"))), F.lit(0.0)) / 1e6)
                 .alias("financiamento_exposto_mm"),
                 (F.sum("margin") / 1e6).alias("margem_total_mm")))


def unviability_score(processed: DataFrame, folds: int = FOLDS) -> DataFrame:
    """How likely each proposal is to be unviable, learned from the indicators.

    A random forest learns from proposals labelled exactly with one of the
    three scenarios; missing indicators are a value of their own. Proposals are
    dealt into ``folds`` by a hash of their id, and each fold is scored by the
    forest of the others, so no proposal is scored by a model that it taught.
    Where the others have no labelled proposal, the score is one half.
    """
    label = F.when(F.col("cenario_viabilidade") == UNVIABLE, 1.0).when(
        F.col("cenario_viabilidade").isin(*OTHER_SCENARIOS), 0.0)
    missing = -1e6
    rows = materialize(processed.sparkSession, processed.select(
        "id_proposta", label.alias("label"), F.pmod(F.xxhash64("id_proposta"), F.lit(folds)).alias("fold"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(missing)).alias(c) for c in INDICATORS]))
    rows = VectorAssembler(inputCols=INDICATORS, outputCol="features").transform(rows)
    forest = RandomForestRegressor(labelCol="label", numTrees=20, maxDepth=5, featureSubsetStrategy="sqrt", seed=SEED)

    def scored(fold: int) -> DataFrame:
        taught, held_out = rows.filter((F.col("fold") != fold) & F.col("label").isNotNull()), rows.filter(F.col("fold") == fold)
        if taught.isEmpty():
            return held_out.withColumn("prediction", F.lit(0.5))
        return forest.fit(taught).transform(held_out)

    return reduce(DataFrame.unionByName, [scored(fold) for fold in range(folds)]).select(
        "id_proposta", F.col("prediction").alias("prob_inviavel"))
