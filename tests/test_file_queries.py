"""File-level and watcher jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from orderwash import jobs
from orderwash.operators import files_sql
from orderwash.plans import watcher_sql
from tests.compare import assert_same, duck

CASES = {
    "source_slug": files_sql.SOURCE_SLUG_SQL,
    "file_slug_collisions": files_sql.FILE_SLUG_COLLISIONS_SQL,
    "basename_collisions": files_sql.BASENAME_COLLISIONS_SQL,
    "late_arriving_files": files_sql.LATE_ARRIVING_FILES_SQL,
    "source_file_names": files_sql.SOURCE_FILE_NAMES_SQL,
    "file_copies": files_sql.FILE_COPIES_SQL,
    "rewrite_changes": files_sql.REWRITE_CHANGES_SQL,
    "path_version_history": files_sql.PATH_VERSION_HISTORY_SQL,
    "changed_files": watcher_sql.CHANGED_FILES_SQL,
    "removed_files": watcher_sql.REMOVED_FILES_SQL,
    "incremental_plan": watcher_sql.INCREMENTAL_PLAN_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), CASES[name])
