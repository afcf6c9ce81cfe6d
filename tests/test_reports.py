"""Run reports written to disk, against hand-worked values."""

from __future__ import annotations

import datetime as dt

from orderwash.operators import reports
from orderwash.plans.runs import COUNTS_SCHEMA, RunOutputs, write_reports


def test_reports_of_two_files(spark, tmp_path):
    # Per file: raw = valid + invalid; clean = valid less duplicate rows plus one row for each repeated key.
    counts = spark.createDataFrame([(1, "a.csv", 10, 8, 2, 5, 5), (2, "b.csv", 3, 0, 3, 0, 0)], COUNTS_SCHEMA)
    root, made = str(tmp_path), dt.datetime(2026, 4, 1)
    out = RunOutputs(root, "r1", "parquet")
    write_reports(counts, out, made)
    written = out.read_per_input_reports(spark).orderBy("file_id").collect()
    assert [tuple(row)[:9] for row in written] == [
        ("r1", 1, "a.csv", 10, 8, 5, 2, 5, "SUCCESS"),
        ("r1", 2, "b.csv", 3, 0, 0, 3, 0, "SUCCESS"),
    ]
    summary = reports.duplication_summary(reports.run_summary(counts, "r1", root, made), root).first()
    assert tuple(summary)[:5] == ("r1", 13, 5, 5, "SUCCESS")
    saved = spark.read.json(f"{root}/reports/duplication_summary.json").first()
    assert (saved["rows_in_dataset"], saved["duplicate_rows_detected"], saved["final_rows_after_cleaning"]) == (13, 5, 5)
