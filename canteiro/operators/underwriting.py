"""Underwriting operators: turn drafts into complete raw-form proposals.

A draft carries the inputs an analyst chose (area, unit size, price, cost
ratios, financing ratio, schedule); these operators apply the sizing,
costing and scheduling rules, fill a missing city or scenario by weight, and
locate the project from the city registry. The dimension tables (cities,
standards, scenarios) are small registries; each is broadcast only after its
row count is checked against a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteiro.functions.expressions import postal_code, round_half_even, round_half_up, unit_uniform

# Largest dimension table that is shipped whole to every task.
MAX_BROADCAST_ROWS = 100_000

# Minimum units and floors of a sized project.
MIN_UNITS = 4
MIN_FLOORS = 2

# Calendar days counted per planned month of works.
DAYS_PER_PLANNED_MONTH = 30


def broadcast_checked(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``dim`` for broadcast after proving it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted and the optimizer plans
    an ordinary shuffled join (or adaptive execution broadcasts it if it
    turns out small at run time).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def enrich_location(drafts: DataFrame, cities: DataFrame, key: str = "id_rascunho") -> DataFrame:
    """Add state, region and postal code from the city registry.

    The city matches by exact text; a null or unknown city gives nulls and
    the draft is kept. The postal code is the city's lowest prefix and the
    key modulo 1000, ``NNNNN-NNN``.
    """
    registry = broadcast_checked(
        cities.select("cidade_obra", "uf_obra", "regiao_incc", "cep_prefixo_min"))
    joined = drafts.join(registry, "cidade_obra", "left")
    cep = F.when(F.col("cep_prefixo_min").isNotNull(), postal_code("cep_prefixo_min", key))
    return joined.select(*drafts.columns, "uf_obra", "regiao_incc", cep.alias("cep"))


def size_projects(drafts: DataFrame, standards: DataFrame) -> DataFrame:
    """Units, floors (capped by the standard) and VGV of each draft.

    Half-to-even rounding. Drafts with a null area or a standard not found
    exactly in the registry give no row.
    """
    caps = broadcast_checked(standards.select("padrao_acabamento", "teto_pavimentos"))
    units = F.greatest(F.lit(float(MIN_UNITS)),
                       round_half_even(F.col("area_construida_m2") / F.col("area_unidade_m2"), 0)
                       ).cast("long")
    floors = F.least(F.col("teto_pavimentos").cast("double"),
                     F.greatest(F.lit(float(MIN_FLOORS)),
                                round_half_even(F.col("qtd_unidades") / F.col("unidades_por_andar"), 0))
                     ).cast("long")
    sized = (drafts.filter(F.col("area_construida_m2").isNotNull())
             .join(caps, "padrao_acabamento")
             .withColumn("qtd_unidades", units))
    return (sized.withColumn("total_pavimentos", floors)
            .withColumn("vgv", F.col("qtd_unidades") * F.col("area_unidade_m2") * F.col("preco_m2"))
            .drop("teto_pavimentos"))


def cost_waterfall(sized: DataFrame) -> DataFrame:
    """Four cost lines, residual margin and requested financing, 2 places.

    The margin is VGV less the four rounded costs, so every row passes the
    cost-plus-margin identity by construction.
    """
    def share(ratio: str):
        return round_half_up(F.col("vgv") * F.col(ratio), 2)

    costed = sized.select(
        *sized.columns,
        share("pct_terreno").alias("custo_terreno"),
        share("pct_construcao").alias("custo_construcao"),
        share("pct_outras").alias("outras_despesas"),
        share("pct_imposto").alias("imposto_estimado"),
    )
    margin = F.col("vgv") - (F.col("custo_terreno") + F.col("custo_construcao")
                             + F.col("outras_despesas") + F.col("imposto_estimado"))
    return costed.select(
        *costed.columns,
        round_half_up(margin, 2).alias("margem_inicial"),
        round_half_up(F.col("custo_construcao") * F.col("ltv"), 2).alias("valor_financiamento_pretendido"),
    )


def project_schedule(drafts: DataFrame) -> DataFrame:
    """Works start (proposal + lead days) and completion (start + 30 days per month)."""
    start = F.date_add(F.col("data_proposta"), F.col("dias_ate_inicio"))
    return (drafts.withColumn("data_inicio_obra", start)
            .withColumn("data_conclusao_obra",
                        F.date_add(F.col("data_inicio_obra"),
                                   F.col("meses_planejados") * F.lit(DAYS_PER_PLANNED_MONTH))))


def weight_bounds(categories: DataFrame, label: str, weight: str) -> DataFrame:
    """Each category's share of the total weight as a half-open interval of [0, 1).

    Categories are ordered by label so the intervals do not depend on the
    table's row order; the last interval is open to the top so rounding in
    the cumulative sum can never leave a gap.
    """
    positive = categories.filter(F.col(weight) > 0).select(
        F.col(label).alias("_label"), F.col(weight).cast("double").alias("_w"))
    ordered = Window.orderBy("_label")
    everything = Window.partitionBy()
    cum = F.sum("_w").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_w").over(everything)
    upper = positive.withColumn("_hi", cum / total).withColumn("_next", F.lead("_label").over(ordered))
    # a lower bound is the previous upper bound itself, so intervals neither gap nor overlap
    return upper.select(
        "_label",
        F.coalesce(F.lag("_hi").over(ordered), F.lit(0.0)).alias("_lo"),
        F.when(F.col("_next").isNull(), F.lit(float("inf"))).otherwise(F.col("_hi")).alias("_hi"),
    )


def _slots(categories: int) -> int:
    """Slots of [0, 1) for locating a draw: a few per category, at least 1024."""
    return max(1024, 4 * categories)


def assign_weighted(drafts: DataFrame, column: str, categories: DataFrame, label: str,
                    weight: str, seed: int, key: str = "id_rascunho") -> DataFrame:
    """Fill nulls of ``column`` with a category drawn in proportion to its weight.

    The draw for a row is a uniform number hashed from seed, key and column
    name; it depends only on those. The draw is located among the
    categories' cumulative weight intervals with an equi-join on a slot of
    [0, 1): each category is listed once per slot its interval touches, and
    the interval test on the joined rows picks the one category containing
    the draw, so there is no range join and no pairing of rows. The slot
    table (about ``slots + categories`` rows) is broadcast when its size is
    within the bound, else joined by an ordinary shuffle. Present values are
    kept unchanged, and the drafts are read once. Without any positive weight
    missing values stay null.
    """
    bounds = weight_bounds(categories, label, weight)
    n_slots = _slots(bounds.count())
    top = F.lit(n_slots - 1)
    by_slot = bounds.select(
        "_label", "_lo", "_hi",
        F.explode(F.sequence(F.floor(F.col("_lo") * n_slots),
                             F.least(F.floor(F.least(F.col("_hi"), F.lit(1.0)) * n_slots), top)))
        .alias("_slot"))
    by_slot = broadcast_checked(by_slot)
    drawn = (drafts.withColumn("_u", F.when(F.col(column).isNull(), unit_uniform(seed, key, column)))
             .withColumn("_at", F.least(F.floor(F.col("_u") * n_slots), top)))
    found = ((F.col("_at") == F.col("_slot")) & (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    return drawn.join(by_slot, found, "left").select(
        *[F.coalesce(c, "_label").alias(c) if c == column else F.col(c) for c in drafts.columns])


def assign_city_and_scenario(drafts: DataFrame, cities: DataFrame, scenarios: DataFrame,
                             seed: int) -> DataFrame:
    """Fill a missing city from the registry weights and a missing scenario
    from the scenario weights, independently."""
    with_city = assign_weighted(drafts, "cidade_obra", cities, "cidade_obra", "peso", seed)
    return assign_weighted(with_city, "cenario_viabilidade", scenarios, "cenario_viabilidade",
                           "peso", seed)


RAW_FORM_COLUMNS = [
    "id_proposta", "data_proposta", "cep", "cidade_obra", "uf_obra", "regiao_incc",
    "padrao_acabamento", "cenario_viabilidade", "area_construida_m2", "qtd_unidades",
    "total_pavimentos", "num_subsolos", "data_inicio_obra", "data_conclusao_obra", "vgv",
    "custo_terreno", "custo_construcao", "outras_despesas", "imposto_estimado",
    "valor_financiamento_pretendido", "margem_inicial",
]


def underwrite_drafts(drafts: DataFrame, cities: DataFrame, scenarios: DataFrame,
                      standards: DataFrame, seed: int) -> DataFrame:
    """Assign, locate, size, cost and schedule drafts into raw-form proposals.

    One row per draft that sizing keeps; every row passes the identity check.
    """
    assigned = assign_city_and_scenario(drafts, cities, scenarios, seed)
    located = enrich_location(assigned, cities)
    built = project_schedule(cost_waterfall(size_projects(located, standards)))
    return built.select(
        F.col("id_rascunho").cast("string").alias("id_proposta"),
        *[F.lit(None).cast("long").alias(c) if c == "num_subsolos" else F.col(c)
          for c in RAW_FORM_COLUMNS[1:]])


def as_raw_landing(proposals: DataFrame) -> DataFrame:
    """Raw-form proposals in the landed schema: timestamps and a landing time."""
    out = []
    for c in RAW_FORM_COLUMNS:
        if c in ("data_proposta", "data_inicio_obra", "data_conclusao_obra"):
            out.append(F.col(c).cast("timestamp_ntz").alias(c))
        else:
            out.append(F.col(c))
    return proposals.select(*out, F.current_timestamp().alias("ingested_at"))
