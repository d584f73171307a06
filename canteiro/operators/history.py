"""Proposals over time: every version landed, and the portfolio as once known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteiro.functions.expressions import first_of_utc_month
from canteiro.operators.proposals import is_eligible
from canteiro.schemas import RAW_PROPOSALS

KEY, LANDED = "id_proposta", "ingested_at"
# Columns whose changes the history names.
COMPARED = sorted(set(RAW_PROPOSALS.fieldNames()) - {KEY, LANDED})

# Measures of the position: column of a proposal, then of the report.
AMOUNTS = {"vgv": "vgv_total_mm", "custo_construcao": "custo_construcao_total_mm",
           "valor_financiamento_pretendido": "financiamento_total_mm"}


def proposal_history(raw: DataFrame) -> DataFrame:
    """Every version of each proposal, when it was valid and what it changed.

    Rows of an id that landed at the same time are one version; if they differ,
    the greatest row counts, as it does for the current version. Rows without
    an id are left out. The table is shuffled once, by id: versions are told
    apart, numbered and compared within the same sorted partitions.
    """
    versions = (raw.filter(F.col(KEY).isNotNull()).repartition(KEY).groupBy(KEY, LANDED)
                .agg(F.max(F.struct(*[c for c in raw.columns if c not in (KEY, LANDED)])).alias("row")))
    by_time = Window.partitionBy(KEY).orderBy(LANDED)
    number, before = F.row_number().over(by_time), F.lag("row").over(by_time)
    changed = F.array_compact(F.array(*[
        F.when(~F.col("row")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in COMPARED]))
    return (versions.select(KEY, LANDED, "row", number.alias("versao"), before.alias("before"),
                            F.lead(LANDED).over(by_time).alias("valido_ate"))
            .select(KEY, "versao", F.col(LANDED).alias("valido_de"), "valido_ate", "row.cenario_viabilidade", "row.vgv",
                    "row.valor_financiamento_pretendido", "row.margem_inicial",
                    F.when(F.col("versao") > 1, changed).otherwise(F.array().cast("array<string>"))
                    .alias("colunas_alteradas")))


def portfolio_position(raw: DataFrame) -> DataFrame:
    """The portfolio per scenario as it was known at the end of each month (UTC).

    Each proposal counts with the version that was its newest at the month's
    end, if that one is eligible. A version is added in its month and taken
    away in the month of the next one, so a proposal gives two rows per
    version, not one per month; running sums over the months do the rest.
    Sums are exact decimals, so what is taken away leaves no remainder.
    """
    row = [LANDED, *[c for c in raw.columns if c not in (KEY, LANDED)]]
    newest = (raw.filter(F.col(KEY).isNotNull())
              .groupBy(KEY, first_of_utc_month(LANDED).alias("mes")).agg(F.max(F.struct(*row)).alias("row"))
              .withColumn("until", F.lead("mes").over(Window.partitionBy(KEY).orderBy("mes")))
              .select(KEY, "mes", "until", "row.cenario_viabilidade",
                      *[F.col("row")[c].alias(c) for c in AMOUNTS]))
    moves = (newest.withColumn("sign", F.when(is_eligible(), 1).otherwise(0))
             .withColumn("move", F.explode(F.array(F.struct(F.col("mes"), F.col("sign")),
                                                   F.struct(F.col("until").alias("mes"), (-F.col("sign")).alias("sign")))))
             .filter(F.col("move.mes").isNotNull()))
    sign = F.col("move.sign")
    totals = {"n": F.sum(sign).cast("long")}
    for c in AMOUNTS:
        totals[f"{c}_n"] = F.sum(F.when(F.col(c).isNotNull(), sign).otherwise(0)).cast("long")
        totals[c] = F.coalesce(F.sum(F.col(c).cast("decimal(28,6)") * sign), F.lit(0)).cast("decimal(38,6)")
    monthly = moves.groupBy(F.col("move.mes").alias("mes"), "cenario_viabilidade").agg(
        *[total.alias(name) for name, total in totals.items()])

    # from here on there is a row per month and scenario
    last = F.max("mes").over(Window.partitionBy())
    following = F.lead("mes").over(Window.partitionBy("cenario_viabilidade").orderBy("mes"))
    so_far = Window.partitionBy("cenario_viabilidade").orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    known = (monthly.withColumn("until", F.coalesce(F.add_months(following, -1), last))
             .select("cenario_viabilidade", "mes", "until", *[F.sum(c).over(so_far).alias(c) for c in totals])
             .withColumn("mes_posicao", F.explode(F.sequence("mes", "until", F.expr("interval 1 month")))))
    return known.filter(F.col("n") > 0).select(
        "mes_posicao", "cenario_viabilidade", F.col("n").alias("qtd_propostas"),
        *[F.when(F.col(f"{c}_n") > 0, F.col(c).cast("double") / 1e6).alias(name) for c, name in AMOUNTS.items()])
