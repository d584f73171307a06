"""Rate-series operators: catalog, latest snapshot, typing, compounding, macro.

Series are kept in long format keyed by ``series_code``, so thousands of
series cost one scan and one shuffle, never a loop over series. A snapshot is
the whole series as of one extraction: the latest snapshot replaces older ones
entirely (a date dropped by it is gone), so snapshots are chosen first and
their rows read second, never "latest row per date".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canteiro.functions.expressions import (
    decimal_text,
    first_of_month,
    month_number,
    parse_day_first,
    round_half_up,
    try_parse_day_first_strict,
)
from canteiro.operators.underwriting import broadcast_checked
from canteiro.session import materialize

# Series codes the macro table is built from.
POLICY_RATE_CODE = 11
CONSUMER_INFLATION_CODE = 433
CONSTRUCTION_INFLATION_CODE = 192

SOURCE_LABEL = "BACEN_SGS"


def series_catalog(catalog_raw: DataFrame) -> DataFrame:
    """The configured series as a relation with a parsed inclusive date range.

    Range text that is not strict ``dd/MM/yyyy`` gives a null bound; the row
    is kept.
    """
    return catalog_raw.select(
        F.col("code").alias("series_code"),
        F.col("name").alias("series_name"),
        "frequency",
        try_parse_day_first_strict("start_date").alias("start_date"),
        try_parse_day_first_strict("end_date").alias("end_date"),
    )


def require_configured(catalog: DataFrame, present: DataFrame, what: str) -> None:
    """Fail naming every configured series absent from ``present``.

    ``present`` holds a ``series_code`` column. Only the missing series reach
    the driver, never more than the catalog configures.
    """
    missing = (catalog.select(F.col("code").alias("series_code"), F.col("name"))
               .join(present.select("series_code").distinct(), "series_code", "left_anti")
               .orderBy("series_code").collect())
    if missing:
        names = ", ".join(f"{r.series_code} ({r.name})" for r in missing)
        raise ValueError(f"configured series without {what}: {names}")


def latest_snapshot_rows(snapshots: DataFrame, catalog_raw: DataFrame,
                         check: bool = True) -> DataFrame:
    """Rows of each configured series' newest snapshot (greatest stamp text).

    The newest stamp per series is a partial aggregation over two narrow
    columns. With ``check`` that small per-series table is materialised once
    (shared checkpoint folder), so the check for configured series without a
    snapshot and the row selection both read it, and the semi join on
    ``(series_code, extraction_timestamp)`` sees its exact size (a
    broadcast when small). Repeated rows stay.
    """
    configured = catalog_raw.select(F.col("code").alias("series_code"))
    newest = (snapshots.groupBy("series_code")
              .agg(F.max("extraction_timestamp").alias("extraction_timestamp"))
              .join(configured, "series_code", "left_semi"))
    if check:
        newest = materialize(snapshots.sparkSession, newest)
        require_configured(catalog_raw, newest, "a snapshot")
    return (snapshots.join(newest, ["series_code", "extraction_timestamp"], "left_semi")
            .select(*snapshots.columns))


def union_series(latest_rows: DataFrame, catalog_raw: DataFrame) -> DataFrame:
    """The raw series table: latest-snapshot rows with the catalog frequency."""
    freq = catalog_raw.select(F.col("code").alias("series_code"), "frequency")
    return (latest_rows.join(freq, "series_code")
            .select("data", "valor", "series_code", "series_name", "source", "frequency"))


def normalize_series(raw_series: DataFrame) -> DataFrame:
    """Typed long-format series: day-first dates, decimal-comma values.

    No filter and no deduplication. One unparsable date or value fails the
    query, naming the text and the series, so a bad landing never publishes
    half-typed data.
    """
    where = F.concat(F.lit("series "), F.col("series_code").cast("string"))
    return raw_series.select(
        parse_day_first("data", where).alias("reference_date"),
        "series_code",
        "series_name",
        decimal_text("valor", where).alias("value"),
        "source",
        "frequency",
    )


def monthly_series(processed: DataFrame, code: int = CONSUMER_INFLATION_CODE) -> DataFrame:
    """One series labelled by month, one row per observation, not aggregated."""
    return (processed.filter(F.col("series_code") == F.lit(code))
            .select(first_of_month("reference_date").alias("reference_month"),
                    F.col("value").alias("ipca_monthly_percent")))


def _log_growth(value: Column, code: Column) -> Column:
    """``ln(1 + v/100)``; a rate at or below -100% fails the query."""
    return F.when(value <= F.lit(-100.0), F.raise_error(F.concat(
        F.lit("rate at or below -100% in series "), code.cast("string"),
        F.lit(": "), value.cast("string")))).otherwise(F.log1p(value / F.lit(100.0)))


def _compounded(log_sum: Column) -> Column:
    return F.expm1(log_sum) * F.lit(100.0)


def compound_monthly(processed: DataFrame, code: int = POLICY_RATE_CODE) -> DataFrame:
    """Compound a daily percent rate within each calendar month.

    ``(prod(1 + v/100) - 1) * 100`` as a sum of logarithms, so it is an
    ordinary partial aggregation. Null values are skipped; an all-null month
    gives null; partial months are kept; a repeated date compounds twice.
    """
    return (processed.filter(F.col("series_code") == F.lit(code))
            .groupBy(first_of_month("reference_date").alias("reference_month"))
            .agg(_compounded(F.sum(_log_growth(F.col("value"), F.col("series_code"))))
                 .alias("selic_monthly_accumulated_percent")))


def compound_monthly_all_series(processed: DataFrame, frequency: str = "daily") -> DataFrame:
    """Compound every series of the given catalog frequency, in one pass."""
    return (processed.filter(F.col("frequency") == F.lit(frequency))
            .groupBy("series_code", first_of_month("reference_date").alias("reference_month"))
            .agg(F.count("value").alias("observations"),
                 _compounded(F.sum(_log_growth(F.col("value"), F.col("series_code"))))
                 .alias("accumulated_percent")))


def rates_12_months(processed: DataFrame) -> DataFrame:
    """Change of every series within each month and over the 12 months ending there.

    Rows equal in series, date and value count once; null dates and values are
    ignored. Months are aggregated first, and a window over calendar months
    adds up their logarithms. ``accumulated_12m_percent`` is null unless all 12
    months have a value: a gap is never bridged by an older month.
    """
    observed = (processed.select("series_code", "reference_date", "value").dropDuplicates()
                .filter(F.col("reference_date").isNotNull() & F.col("value").isNotNull()))
    months = observed.groupBy("series_code", first_of_month("reference_date").alias("reference_month")).agg(
        F.sum(_log_growth(F.col("value"), F.col("series_code"))).alias("log_growth"))
    year = Window.partitionBy("series_code").orderBy(month_number("reference_month")).rangeBetween(-11, 0)
    whole_year = F.count(F.lit(1)).over(year) == 12
    return months.select("series_code", "reference_month", _compounded(F.col("log_growth")).alias("monthly_percent"),
                         F.when(whole_year, _compounded(F.sum("log_growth").over(year))).alias("accumulated_12m_percent"))


def correction_index(processed: DataFrame, holidays: DataFrame) -> DataFrame:
    """An index of every daily series over business days, 100 before its first.

    An amount moves from the end of one day to that of another by the ratio of
    their ``indice``. Several distinct values of a day count by their mean.
    Business days without a value repeat the rate before them (``preenchida``);
    values on weekends and ``holidays`` are left out. Each rate is stretched up
    to the next one's day, so no calendar is joined and rows move once, by series.
    """
    closed = broadcast_checked(holidays.select(F.col("data_feriado").alias("data_referencia")))

    def business_days(rows: DataFrame) -> DataFrame:
        return rows.filter(F.weekday("data_referencia") < 5).join(closed, "data_referencia", "left_anti")

    observed = business_days(processed.filter((F.col("frequency") == "daily") & F.col("value").isNotNull()).select(
        "series_code", F.col("reference_date").alias("data_referencia"), "value")).dropDuplicates()
    by_day = Window.partitionBy("series_code").orderBy("data_referencia")
    rates = observed.groupBy("series_code", "data_referencia").agg(F.avg("value").alias("taxa"))
    until = F.coalesce(F.date_sub(F.lead("data_referencia").over(by_day), 1), F.col("data_referencia"))
    stretched = (rates.withColumn("until", until)
                 .select("series_code", "taxa", F.posexplode(F.sequence("data_referencia", "until"))
                         .alias("days_since", "data_referencia")))
    growth = F.sum(_log_growth(F.col("taxa"), F.col("series_code"))).over(by_day)
    return business_days(stretched).select("series_code", "data_referencia", "taxa",
                                           (F.col("days_since") > 0).alias("preenchida"),
                                           (F.exp(growth) * 100).alias("indice"))


def macro_indicators(compounded: DataFrame, inflation: DataFrame) -> DataFrame:
    """Monthly compounded rate, inflation and the Fisher real-rate proxy.

    Inner join on month: a month missing on either side is dropped; two
    inflation rows in one month give two rows. The real rate uses the
    unrounded inputs and is null when inflation is exactly -100%.
    """
    c = F.col("selic_monthly_accumulated_percent")
    i = F.col("ipca_monthly_percent")
    real = (F.try_divide(F.lit(1.0) + c / F.lit(100.0), F.lit(1.0) + i / F.lit(100.0))
            - F.lit(1.0)) * F.lit(100.0)
    return (compounded.join(inflation, "reference_month")
            .select("reference_month",
                    round_half_up(c, 6).alias("selic_monthly_accumulated_percent"),
                    round_half_up(i, 6).alias("ipca_monthly_percent"),
                    round_half_up(real, 6).alias("real_interest_proxy_percent"))
            .orderBy(F.asc_nulls_last("reference_month")))


def macro_from_processed(processed: DataFrame) -> DataFrame:
    """The macro table straight from processed series rows."""
    return macro_indicators(compound_monthly(processed), monthly_series(processed))


def snapshot_revisions(snapshots: DataFrame) -> DataFrame:
    """Dates added, removed or revised between each series' two newest snapshots.

    Exact repeated rows count once. Values compare as sets per date, a null
    value being a value of its own. Two grouped passes, no pairing of rows.
    """
    stamps = snapshots.select("series_code", "extraction_timestamp").distinct()
    newest_first = Window.partitionBy("series_code").orderBy(F.desc("extraction_timestamp"))
    pairs = (stamps.withColumn("_rank", F.row_number().over(newest_first))
             .filter(F.col("_rank") <= 2)
             .groupBy("series_code")
             .agg(F.max(F.when(F.col("_rank") == 1, F.col("extraction_timestamp")))
                  .alias("latest_extraction"),
                  F.max(F.when(F.col("_rank") == 2, F.col("extraction_timestamp")))
                  .alias("previous_extraction"))
             .filter(F.col("previous_extraction").isNotNull()))
    # one row per snapshot compared, so the join on series and stamp prunes older ones
    compared = pairs.withColumn("extraction_timestamp",
                                F.explode(F.array("latest_extraction", "previous_extraction")))
    tagged = (snapshots.join(compared, ["series_code", "extraction_timestamp"])
              .select("series_code",
                      parse_day_first("data").alias("reference_date"),
                      decimal_text("valor").alias("value"),
                      (F.col("extraction_timestamp") == F.col("latest_extraction")).alias("_new"),
                      "previous_extraction", "latest_extraction"))
    per_value = (tagged.groupBy("series_code", "reference_date", "value")
                 .agg(F.max("_new").alias("in_new"), F.max(~F.col("_new")).alias("in_old"),
                      F.max("previous_extraction").alias("previous_extraction"),
                      F.max("latest_extraction").alias("latest_extraction")))
    per_date = (per_value.groupBy("series_code", "reference_date")
                .agg(F.max("in_new").alias("has_new"), F.max("in_old").alias("has_old"),
                     F.count_if(F.col("in_new") != F.col("in_old")).alias("unmatched"),
                     F.max(F.when(F.col("in_old"), F.col("value"))).alias("old_value"),
                     F.max(F.when(F.col("in_new"), F.col("value"))).alias("new_value"),
                     F.max("previous_extraction").alias("previous_extraction"),
                     F.max("latest_extraction").alias("latest_extraction")))
    change = (F.when(F.col("has_new") & ~F.col("has_old"), F.lit("added"))
              .when(F.col("has_old") & ~F.col("has_new"), F.lit("removed"))
              .when(F.col("unmatched") > 0, F.lit("revised")))
    return (per_date.withColumn("change", change)
            .filter(F.col("change").isNotNull())
            .select("series_code", "reference_date", "change", "old_value", "new_value",
                    "previous_extraction", "latest_extraction"))
