"""The series catalog: the configured series, their rules and their relation."""

from __future__ import annotations

import datetime as dt
from canteiro.operators import series as sr
from fixtures import catalog_df


def test_macro_series_codes():
    assert (sr.POLICY_RATE_CODE, sr.CONSUMER_INFLATION_CODE, sr.CONSTRUCTION_INFLATION_CODE) == (11, 433, 192)


def test_catalog_relation(spark):
    rows = {r.series_code: r for r in sr.series_catalog(catalog_df(spark)).collect()}
    assert {11, 433, 192} <= set(rows)
    assert rows[11].start_date == dt.date(2023, 1, 1) and rows[11].end_date == dt.date(2024, 12, 31)
    assert rows[433].frequency == "monthly" and rows[11].frequency == "daily"
