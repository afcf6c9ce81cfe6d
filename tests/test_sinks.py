"""Dataset sinks: replacing a folder, the part count, empty inputs and exact round trips."""

from __future__ import annotations

import datetime as dt
import os
from threading import Barrier

import pytest

from orderwash.plans.runs import EmptyInputError, run_batch
from orderwash.session import run_together
from orderwash.sinks.datasets import read_dataset, write_dataset
from orderwash.sources.tables import SCHEMAS, LandingTables

SCHEMA = "id bigint, name string, amount double"


def _csv_parts(folder: str) -> list[str]:
    return sorted(f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".csv"))


def test_replaces_contents_and_honours_parts(spark, tmp_path):
    folder = str(tmp_path / "out")
    rows = [(i, f"n{i}", i * 1.5) for i in range(40)]
    write_dataset(spark.createDataFrame(rows, SCHEMA), folder, "csv", parts=3)
    assert len(_csv_parts(folder)) == 3
    write_dataset(spark.createDataFrame(rows[:10], SCHEMA), folder, "csv", parts=2)
    assert len(_csv_parts(folder)) == 2
    back = read_dataset(spark, folder, spark.createDataFrame([], SCHEMA).schema, "csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows[:10])
    for name in _csv_parts(folder):
        with open(os.path.join(folder, name)) as f:
            assert f.readline().strip() == "id,name,amount"


def test_empty_input_leaves_header_only_file(spark, tmp_path):
    folder = str(tmp_path / "empty")
    write_dataset(spark.createDataFrame([], SCHEMA), folder, "csv")
    parts = _csv_parts(folder)
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as f:
        assert f.read().strip() == "id,name,amount"


def test_values_round_trip(spark, tmp_path):
    # Made-up values with white space, quotes, commas and non-ASCII letters.
    rows = [(1, '\tpadded ', 1.0), (2, 'say "hi", twice', -2.5), (3, "Ñoño", float("inf")), (4, None, None)]
    folder = str(tmp_path / "rt")
    write_dataset(spark.createDataFrame(rows, SCHEMA), folder, "csv")
    back = read_dataset(spark, folder, spark.createDataFrame([], SCHEMA).schema, "csv")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_exact_parts_and_line_breaks(spark, tmp_path):
    folder = str(tmp_path / "parts")
    # Made-up values with line breaks inside.
    rows = [(1, "two\nlines", 1.0), (2, "and\r\nthree\n", 2.0)]
    write_dataset(spark.createDataFrame(rows, SCHEMA), folder, "csv", parts=5)
    assert len(_csv_parts(folder)) == 5
    back = read_dataset(spark, folder, spark.createDataFrame([], SCHEMA).schema, "csv")
    assert sorted(map(tuple, back.collect())) == rows


def test_run_without_input_fails(spark, tmp_path):
    tables = LandingTables(spark, **{n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()})
    with pytest.raises(EmptyInputError):
        run_batch(spark, tables, str(tmp_path / "run"), "r1", dt.datetime(2026, 4, 1))
    summary = spark.read.json(str(tmp_path / "run/reports/summary.json")).first()
    assert (summary["run_id"], summary["status"], summary["raw_rows"]) == ("r1", "failed", 0)


def test_independent_writes_run_at_the_same_time(spark, tmp_path):
    met = Barrier(2, timeout=60)

    def write(name: str) -> None:
        met.wait()
        spark.range(3).write.parquet(f"{tmp_path}/{name}")

    run_together(spark, lambda: write("a"), lambda: write("b"))
    assert spark.read.parquet(f"{tmp_path}/a", f"{tmp_path}/b").count() == 6
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: 1 / 0, lambda: None)
