"""Order lines across files against their reference SQL, and runs over actual CSV files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderwash import jobs
from orderwash.operators import order_lines_sql as sql
from orderwash.operators.stages import STAGES
from orderwash.plans.runs import EmptyInputError, RunOutputs, clean_csv_files, write_flat_reports
from tests.compare import assert_same, duck

CASES = {
    "published_order_lines": sql.PUBLISHED_ORDER_LINES_SQL,
    "monthly_sales_report": sql.MONTHLY_SALES_REPORT_SQL,
    "open_quarantine": sql.OPEN_QUARANTINE_SQL,
    "order_line_history": sql.ORDER_LINE_HISTORY_SQL,
    "order_star_schema": sql.ORDER_STAR_SCHEMA_SQL,
    "products_bought_together": sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "repair_quarantine": sql.REPAIR_QUARANTINE_SQL,
    "sales_restatements": sql.SALES_RESTATEMENTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), CASES[name])


def test_csv_files_of_mixed_layouts(spark, tmp_path):
    # Made-up orders: a blank line before an upper-case header, a repeated line, a negative amount.
    header = "SALES,Order_ID,order_date,ship_date,customer_id,product_id,quantity,discount"
    good, bad = '"$1,000.5",o1,2026-01-02,2026-01-03,c1,p1,2,0', "-5,o2,2026-01-02,2026-01-03,c1,p1,2,0"
    files = {"orders.csv": f"\n{header}\n{good}\r\n\n{good}\n{bad}\n", "short +1.CSV": "id,name,amount\n7,Pen,3\n", "none.csv": ""}
    for name, text in files.items():
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    run = (str(tmp_path / "out"), "r1", dt.datetime(2026, 4, 1))
    out = clean_csv_files(spark, f"{tmp_path}/in/*.[cC][sS][vV]", *run)
    clean = out.read_clean(spark).select("source_file", "line_no", "order_id", "sales").collect()
    assert sorted(map(tuple, clean)) == [("orders.csv", 3, "o1", 1000.5), ("short +1.CSV", 2, "7", 3.0)]
    counts = out.read_datasets(spark).groupBy("dataset").count().collect()
    assert dict(map(tuple, counts)) == {"processed": 2, "clean": 2, "duplicates": 2, "invalid": 1}
    with pytest.raises(EmptyInputError):
        clean_csv_files(spark, f"{tmp_path}/in/*.tsv", *run)


def test_flat_reports_replace_a_runs_folder(spark, sf0001, tmp_path):
    for _ in range(2):
        flat = jobs.flat_file_reports(spark, sf0001, output_root=str(tmp_path))
    names = {r["report_file"] for r in flat.collect()}
    folder = tmp_path / "reports" / "duplication_summary" / jobs.DEFAULT_RUN_ID
    assert names and {p.name for p in folder.glob("*.json")} == names


def test_single_reports_are_written_by_many_tasks(spark, tmp_path):
    # Made-up counts of 100 files.
    counts = spark.range(100).selectExpr("id AS file_id", "concat('f', id, '.csv') AS source_file", *[f"id AS {s}" for s in STAGES])
    spark.sparkContext.setJobGroup("single reports", "")
    try:
        flat = write_flat_reports(counts, RunOutputs(str(tmp_path), "r1", "parquet"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("single reports") for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) >= 50
    assert flat.count() == 100
