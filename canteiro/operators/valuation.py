"""How far each project's prices lie from those of comparable projects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canteiro.operators.conformity import spellings
from canteiro.operators.underwriting import broadcast_checked
from canteiro.session import materialize

MEASURES = ["preco_m2", "custo_m2"]

# Shares between which a median surely lies, ten times as far apart as the estimate of a share can be off.
AROUND_MEDIAN, ESTIMATE_ACCURACY = [0.499, 0.501], 10_000


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` for each combination of ``keys`` (never null), with the ``count`` behind it.

    Nulls take no part; of an even number the middle two are averaged. An
    estimate first narrows the median down to a five-hundredth of each group.
    Rows outside are only counted, so that no task has to sort a whole group.
    """
    known = rows.filter(F.col(value).isNotNull())
    around = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.percentile_approx(value, AROUND_MEDIAN, ESTIMATE_ACCURACY).alias("around"))
    low, high = F.col("around")[0], F.col("around")[1]
    values = (known.join(broadcast_checked(around), keys).filter(F.col(value) <= high)
              .groupBy(*keys, "count", F.when(F.col(value) >= low, F.col(value)).alias("value"))
              .agg(F.count(F.lit(1)).alias("equal")))
    up_to = F.sum("equal").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("value")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("up_to") >= rank) & (F.col("up_to") - F.col("equal") < rank), F.col("value")))

    first, second = F.floor((F.col("count") + 1) / 2), F.floor(F.col("count") / 2) + 1
    return (values.withColumn("up_to", up_to).groupBy(*keys, "count")
            .agg(((at(first) + at(second)) / 2).alias("median")))


def valuation_outliers(processed: DataFrame, cities: DataFrame, standards: DataFrame) -> DataFrame:
    """Sales value and construction cost per square metre of each proposal, and
    how many median distances they lie from the median of its peers.

    Peers share region and finishing standard in the registries' spelling; a
    missing one is a group of its own. Without a positive area there is no
    price, and without any spread among the peers no deviation.
    """
    rows = processed
    for registry, name, also in ((cities, "cidade_obra", ("regiao_incc",)), (standards, "padrao_acabamento", ())):
        rows = rows.join(broadcast_checked(spellings(processed, registry, name, also)), name, "left").withColumns({
            c: F.when(F.col("entry").isNotNull(), F.col("entry")[c]).otherwise(F.col(c)) for c in (name, *also)}).drop("entry")
    area = F.when(F.col("area_construida_m2") > 0, F.col("area_construida_m2"))
    priced = materialize(processed.sparkSession, rows.select(
        "id_proposta", F.struct("regiao_incc", "padrao_acabamento").alias("peers"),
        (F.col("vgv") / area).alias("preco_m2"), (F.col("custo_construcao") / area).alias("custo_m2")))

    keys = ["peers", "measure"]
    measured = priced.select("peers", F.posexplode(F.array(*MEASURES)).alias("measure", "value"))
    medians = materialize(processed.sparkSession, exact_medians(measured, keys, "value"))
    distances = measured.join(broadcast_checked(medians), keys).withColumn("distance", F.abs(F.col("value") - F.col("median")))
    spreads = exact_medians(distances.select(*keys, "distance"), keys, "distance").select(*keys, F.col("median").alias("spread"))

    def of(measure: int, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    peers = materialize(processed.sparkSession, medians.join(spreads, keys).groupBy("peers").agg(
        of(0, "count").alias("qtd_pares"), *[of(i, c).alias(f"{m}_{c}") for i, m in enumerate(MEASURES) for c in ("median", "spread")]))
    deviation = {m: F.try_divide(F.col(m) - F.col(f"{m}_median"), F.col(f"{m}_spread")) for m in MEASURES}
    return priced.join(broadcast_checked(peers), "peers", "left").select(
        "id_proposta", *MEASURES, F.coalesce("qtd_pares", F.lit(0).cast("long")).alias("qtd_pares"),
        deviation["preco_m2"].alias("desvio_preco"), deviation["custo_m2"].alias("desvio_custo"))
