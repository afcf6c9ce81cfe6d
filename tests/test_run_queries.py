"""Runs, sinks and watcher-driven runs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from orderwash import jobs
from orderwash.plans import runs_sql
from tests.compare import assert_same, duck

CASES = {
    "clean_orders": runs_sql.CLEAN_ORDERS_SQL,
    "stamp_processing_time": runs_sql.STAMP_PROCESSING_TIME_SQL,
    "run_outputs_sink": runs_sql.RUN_OUTPUTS_SINK_SQL,
    "csv_sink": runs_sql.CSV_SINK_SQL,
    "duplicates_by_source_sink": runs_sql.DUPLICATES_BY_SOURCE_SINK_SQL,
    "select_inputs": runs_sql.SELECT_INPUTS_SQL,
    "daily_full_clean": runs_sql.DAILY_FULL_CLEAN_SQL,
    "clean_orders_incremental": runs_sql.CLEAN_ORDERS_INCREMENTAL_SQL,
    "current_clean_orders": runs_sql.CURRENT_CLEAN_ORDERS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), CASES[name])
