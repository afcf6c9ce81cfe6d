"""Which rows the clean table holds after runs that clean, miss and see paths again."""

from __future__ import annotations

from orderwash import jobs
from orderwash.plans import runs
from orderwash.plans.incremental import current_versions


def test_current_versions_equal_runs_applied_in_order(spark):
    # a goes missing in run 4 and is back, not cleaned, in run 6; run 7 finds an empty folder.
    listed = {1: "ab", 3: "ac", 4: "bc", 6: "abc", 7: "", 9: "ad"}
    cleaned = {1: "ab", 3: "c", 4: "b", 6: "c", 7: "", 9: "d"}
    flat = lambda runs: [(run, path) for run, paths in runs.items() for path in paths]
    seen = spark.createDataFrame(flat(listed), "poll_id long, path string")
    done = spark.createDataFrame([(run, path, 10 * run) for run, path in flat(cleaned)], "poll_id long, path string, file_id long")
    table: dict[str, int] = {}
    for last in listed:
        table = {path: run for path, run in table.items() if path in listed[last]} | dict.fromkeys(cleaned[last], last)
        runs = spark.createDataFrame([(run,) for run in listed if run <= last], "poll_id long")
        found = current_versions(runs, seen, done).collect()
        assert sorted(map(tuple, found)) == sorted((path, run, 10 * run) for path, run in table.items())


def test_rows_of_all_runs_stay_where_they_are(spark, sf0001, monkeypatch):
    gathered, write = {}, runs.write_dataset

    def noted(df, path, *args, **options):
        gathered[path.rsplit("/", 1)[-1]] = options.get("gather", True)
        write(df, path, *args, **options)

    monkeypatch.setattr(runs, "write_dataset", noted)
    current = jobs.current_clean_orders(spark, sf0001)
    assert gathered["clean_data"] is False
    # The versions go to every task, however many there are.
    assert "rightHint=(strategy=broadcast)" in current._jdf.queryExecution().optimizedPlan().toString()
