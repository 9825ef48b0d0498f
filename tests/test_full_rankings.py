"""Tests that full rankings are computed without materializing their input."""

import pytest

from reelkin.jobs import JOBS
from reelkin.sources import scratch
from tests.support import assert_tables_equal, query, statement


@pytest.mark.parametrize(("name", "ranked_by"), [("rank_all_items", "score")])
def test_ranking_input_is_not_materialized(
    spark, monkeypatch, odd_dir, name, ranked_by
):
    original_spill = scratch.spill
    spilled_columns = set()

    def spill_spy(df):
        spilled_columns.update(df.columns)
        return original_spill(df)

    monkeypatch.setattr(scratch, "spill", spill_spy)
    assert_tables_equal(JOBS[name](spark, odd_dir), query(odd_dir, statement(name)))
    assert ranked_by not in spilled_columns
