"""Rate-series operators and quality checks on a hand-computed fixture."""

from __future__ import annotations

import datetime as dt

import pytest
from canteiro.operators import series as sr
from fixtures import CATALOG, SERIES, catalog_df, snapshot_rows, snapshots_df


def _processed(spark, snaps=None, catalog=None):
    catalog = catalog if catalog is not None else catalog_df(spark)
    snaps = snaps if snaps is not None else snapshots_df(spark)
    return sr.normalize_series(sr.union_series(sr.latest_snapshot_rows(snaps, catalog), catalog))


def test_macro_by_hand(spark):
    got = [tuple(r) for r in sr.macro_from_processed(_processed(spark)).collect()]
    assert got == [(dt.date(2023, 1, 1), 0.150075, 0.5, -0.348184),
                   (dt.date(2023, 2, 1), 0.04, -0.1, 0.14014)]


@pytest.mark.parametrize("bad", [("01/03/2023", "1.234,56"), ("31/02/2023", "0.1")])
def test_unparsable_text_fails(spark, bad):
    series = {**SERIES, 433: SERIES[433] + [bad]}
    with pytest.raises(Exception, match="series 433"):
        _processed(spark, snapshots_df(spark, snapshot_rows(series))).collect()


def test_newer_snapshot_replaces_whole_series(spark):
    older = snapshot_rows(stamp="20250101_000000")
    newer = snapshot_rows({11: [p for p in SERIES[11] if p[0] != "03/01/2023"],
                           433: SERIES[433], 192: SERIES[192]}, stamp="20250201_000000")
    ps = _processed(spark, snapshots_df(spark, older + newer))
    dates = {r.reference_date for r in ps.filter("series_code = 11").collect()}
    assert dt.date(2023, 1, 3) not in dates and len(dates) == 4


def test_configured_series_without_snapshot_fails(spark):
    catalog = catalog_df(spark, CATALOG + [(999, "serie_inexistente", "x", "01/01/2023",
                                            "31/12/2024", "daily")])
    with pytest.raises(ValueError, match="999"):
        sr.latest_snapshot_rows(snapshots_df(spark), catalog)


def test_missing_series_is_counted_by_the_queries(spark, scratch):
    from canteiro.plans import series_queries as sq
    catalog_df(spark, CATALOG + [(999, "serie_inexistente", "x", "01/01/2023", "31/12/2024", "daily")]
               ).write.parquet(f"{scratch}/series_catalogo.parquet")
    snapshots_df(spark).write.parquet(f"{scratch}/sgs_snapshots.parquet")
    assert sq.check_series_coverage(spark, scratch).first().violation_count == 1
    report = {r.name: r.violation_count for r in sq.quality_report(spark, scratch).collect()}
    assert report["processed_bacen_series_has_all_configured_series"] == 1
    with pytest.raises(ValueError, match="999"):
        sq.latest_snapshot_rows(spark, scratch)


def test_rate_at_or_below_minus_100_fails(spark):
    series = {**SERIES, 11: SERIES[11] + [("05/01/2023", "-100")]}
    with pytest.raises(Exception, match="-100"):
        sr.compound_monthly(_processed(spark, snapshots_df(spark, snapshot_rows(series)))).collect()


def test_all_series_compounding_agrees_with_single(spark):
    ps = _processed(spark)
    one = {r.reference_month: r.selic_monthly_accumulated_percent
           for r in sr.compound_monthly(ps).collect()}
    allm = {r.reference_month: r.accumulated_percent
            for r in sr.compound_monthly_all_series(ps).filter("series_code = 11").collect()}
    assert one.keys() == allm.keys()
    assert all(abs(one[k] - allm[k]) < 1e-12 for k in one)


def test_revisions(spark):
    older = snapshot_rows({11: [("02/01/2023", "0.05"), ("03/01/2023", "0.05"), ("04/01/2023", "0.05")]},
                          stamp="20250101_000000")
    newer = snapshot_rows({11: [("02/01/2023", "0.05"), ("04/01/2023", "0,06"), ("05/01/2023", None)]},
                          stamp="20250201_000000")
    got = sorted((r.reference_date.day, r.change, r.old_value, r.new_value)
                 for r in sr.snapshot_revisions(snapshots_df(spark, older + newer)).collect())
    assert got == [(3, "removed", 0.05, None), (4, "revised", 0.05, 0.06), (5, "added", None, None)]


def test_correction_index_by_hand(spark):
    day = lambda d: dt.date(2023, 9, d)
    # the 7th is a holiday, the 9th a Saturday; the 5th has two distinct values, the 6th and 8th none
    values = [(4, 1.0), (5, 1.0), (5, 3.0), (5, 3.0), (6, None), (7, 50.0), (9, 50.0), (11, 10.0)]
    rows = [(day(d), 11, v, "daily") for d, v in values] + [(None, 11, 9.0, "daily"), (day(4), 433, 1.0, "monthly")]
    schema = "reference_date date, series_code long, value double, frequency string"
    holidays = spark.createDataFrame([(day(7), "Independence")], "data_feriado date, nome string")
    got = sorted(sr.correction_index(spark.createDataFrame(rows, schema), holidays).collect(), key=lambda r: r.data_referencia)
    assert [(r.data_referencia.day, r.taxa, r.preenchida) for r in got] == [
        (4, 1.0, False), (5, 2.0, False), (6, 2.0, True), (8, 2.0, True), (11, 10.0, False)]
    assert [round(r.indice, 9) for r in got] == [round(100 * g, 9) for g in (
        1.01, 1.01 * 1.02, 1.01 * 1.02**2, 1.01 * 1.02**3, 1.01 * 1.02**3 * 1.1)]
    with pytest.raises(Exception, match="-100%"):
        sr.correction_index(spark.createDataFrame([(day(4), 11, -100.0, "daily")], schema), holidays).collect()
    assert sr.correction_index(spark.createDataFrame([], schema), holidays).count() == 0
