"""Monthly origination kept from a log of per-batch deltas: replays and crashes."""

from __future__ import annotations

import datetime as dt

import pytest

from canteiro.operators import portfolio as pf
from canteiro.operators import proposals as pr
from canteiro.sources import proposal_store as ps
from canteiro.streaming import monthly
from fixtures import PROPOSALS, proposal_row, proposals_df

LATER = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _table(spark, store):
    return sorted(map(tuple, monthly.monthly_origination(spark, store).collect()), key=str)


def _expected(spark, rows):
    return sorted(map(tuple, pf.monthly_origination(pr.processed_proposals(proposals_df(spark, rows)))
                      .collect()), key=str)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    rows = [proposal_row(p) for p in PROPOSALS]
    monthly.apply_batch(spark, proposals_df(spark, rows), scratch, batch_id=0)
    monthly.apply_batch(spark, proposals_df(spark, rows), scratch, batch_id=0)
    assert _table(spark, scratch) == _expected(spark, rows)


def test_crash_between_log_and_store_commit(spark, scratch, monkeypatch):
    first = [proposal_row(p) for p in PROPOSALS]
    monthly.apply_batch(spark, proposals_df(spark, first), scratch, batch_id=0)
    # a revision moves p1 from January to March and relabels it
    revision = [proposal_row(PROPOSALS[0], ingested_at=LATER, data_proposta=dt.datetime(2024, 3, 2),
                             cenario_viabilidade="Apertado")]
    real_commit = ps.commit_batch

    def crash(*args, **kwargs):
        raise RuntimeError("executor lost")  # made up for the test: a failure after logging
    monkeypatch.setattr(ps, "commit_batch", crash)
    with pytest.raises(RuntimeError):
        monthly.apply_batch(spark, proposals_df(spark, revision), scratch, batch_id=1)
    monkeypatch.setattr(ps, "commit_batch", real_commit)
    monthly.apply_batch(spark, proposals_df(spark, revision), scratch, batch_id=1)
    assert _table(spark, scratch) == _expected(spark, first + revision)
    march = [r for r in _table(spark, scratch) if r[0] == dt.date(2024, 3, 1)][0]
    assert march[1] == 3 and march[7] == 1  # three proposals, one of them tight


def test_revision_to_ineligible_leaves_month(spark, scratch):
    first = [proposal_row(p) for p in PROPOSALS]
    monthly.apply_batch(spark, proposals_df(spark, first), scratch, batch_id=0)
    gone = [proposal_row(PROPOSALS[0], ingested_at=LATER, vgv=0.0),
            proposal_row(PROPOSALS[1], ingested_at=LATER, vgv=0.0)]
    monthly.apply_batch(spark, proposals_df(spark, gone), scratch, batch_id=1)
    assert [r[0] for r in _table(spark, scratch)] == [dt.date(2024, 3, 1)]
    assert _table(spark, scratch) == _expected(spark, first + gone)


def test_new_stream_over_a_store_that_already_holds_proposals(spark, scratch):
    first, second = [proposal_row(p) for p in PROPOSALS[:2]], [proposal_row(p) for p in PROPOSALS[2:]]
    ps.upsert_batch(spark, proposals_df(spark, first), scratch)
    monthly.apply_batch(spark, proposals_df(spark, second[:1]), scratch, batch_id=0, stream="a")
    monthly.apply_batch(spark, proposals_df(spark, second), scratch, batch_id=0, stream="b")
    assert _table(spark, scratch) == _expected(spark, first + second)


def test_first_logged_batch_that_failed_while_writing(spark, scratch):
    first, second = [proposal_row(p) for p in PROPOSALS[:2]], [proposal_row(p) for p in PROPOSALS[2:]]
    ps.upsert_batch(spark, proposals_df(spark, first), scratch)
    # what a write leaves behind that fails: a folder without a mark of success
    spark.range(0).write.parquet(f"{monthly.delta_log_path(scratch)}/unfinished")
    monthly.apply_batch(spark, proposals_df(spark, second), scratch, batch_id=0)
    assert monthly.has_finished_batch(spark, scratch)
    kept = spark.read.parquet(f"{monthly.delta_log_path(scratch)}/stream=*/batch_id=*")
    assert kept.select("mes_proposta").distinct().count() == 2
