"""Reading part of the landing tables."""

from __future__ import annotations

from orderwash.operators.layouts import with_source_file
from orderwash.sources.tables import SCHEMAS, LandingTables


def test_new_files_are_read_without_the_history(spark, tmp_path):
    folder = str(tmp_path / "raw_lines.parquet")
    for file_id in range(1, 6):
        lines = [(file_id, line_no, f"{file_id},{line_no}") for line_no in range(100)]
        spark.createDataFrame(lines, SCHEMAS["raw_lines"]).coalesce(1).write.mode("append").parquet(folder)
    others = {n: spark.createDataFrame([], s) for n, s in SCHEMAS.items() if n != "raw_lines"}
    tables = LandingTables(spark, str(tmp_path), **others)

    new = tables.restrict_id_range(spark.createDataFrame([(4,), (5,)], "file_id bigint")).raw_lines
    assert {r["file_id"] for r in new.collect()} == {4, 5}
    scan = new._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 200

    none = tables.restrict_id_range(spark.createDataFrame([], "file_id bigint"))
    assert none.raw_lines.count() == 0


def test_lines_do_not_move_to_get_their_files_name(spark):
    lines = spark.range(100).selectExpr("id AS file_id", "int(id) AS line_no")
    files = spark.range(1, 10**9).selectExpr("id AS file_id", "concat(id, '.csv') AS name")
    assert "rightHint=(strategy=broadcast)" in with_source_file(lines, files)._jdf.queryExecution().optimizedPlan().toString()
    named = with_source_file(lines, files.where("file_id < 5")).collect()
    assert sorted(r["source_file"] for r in named) == ["1.csv", "2.csv", "3.csv", "4.csv", *["unknown.csv"] * 96]
