"""Row-level jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from orderwash import jobs
from orderwash.operators import typed_sql
from tests.compare import assert_same, duck

CASES = {
    "typed_orders": typed_sql.TYPED_ORDERS_SQL,
    "valid_rows": typed_sql.VALID_ROWS_SQL,
    "invalid_rows": typed_sql.INVALID_ROWS_SQL,
    "dedup_by_key": typed_sql.DEDUP_BY_KEY_SQL,
    "duplicate_rows": typed_sql.DUPLICATE_ROWS_SQL,
    "duplicate_keys": typed_sql.DUPLICATE_KEYS_SQL,
    "distinct_sources": typed_sql.DISTINCT_SOURCES_SQL,
    "duplicates_for_source": typed_sql.DUPLICATES_FOR_SOURCE_SQL,
    "invalid_reasons": typed_sql.INVALID_REASONS_SQL,
    "rule_failure_counts": typed_sql.RULE_FAILURE_COUNTS_SQL,
    "conflicting_duplicates": typed_sql.CONFLICTING_DUPLICATES_SQL,
    "cross_file_repeats": typed_sql.CROSS_FILE_REPEATS_SQL,
    "key_case_collisions": typed_sql.KEY_CASE_COLLISIONS_SQL,
    "top_duplicate_groups": typed_sql.TOP_DUPLICATE_GROUPS_SQL,
    "counts_by_source": typed_sql.COUNTS_BY_SOURCE_SQL,
    "quality_by_arrival_day": typed_sql.QUALITY_BY_ARRIVAL_DAY_SQL,
    "null_profile": typed_sql.NULL_PROFILE_SQL,
    "header_layouts": typed_sql.HEADER_LAYOUTS_SQL,
    "adapt_simple_layout": typed_sql.ADAPT_SIMPLE_LAYOUT_SQL,
    "conform_schema": typed_sql.CONFORM_SCHEMA_SQL,
    "trim_columns": typed_sql.TRIM_COLUMNS_SQL,
    "parse_dates": typed_sql.PARSE_DATES_SQL,
    "parse_money": typed_sql.PARSE_MONEY_SQL,
    "cast_numerics": typed_sql.CAST_NUMERICS_SQL,
    "parse_raw_lines": typed_sql.PARSE_RAW_LINES_SQL,
    "union_by_name": typed_sql.UNION_BY_NAME_SQL,
    "invalid_rules_by_arrival_day": typed_sql.INVALID_RULES_BY_ARRIVAL_DAY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), CASES[name])
