"""The live watcher: a run that fails before commit is retried by the next poll, once."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from orderwash import jobs
from orderwash.plans.runs import replay_watcher
from orderwash.plans.watch import Watcher
from orderwash.sources.tables import SCHEMAS, LandingTables
from orderwash.streaming.plan_stream import PlanStreamOutputs, plan_batch


def test_retry_job_returns_each_file_once(spark, sf0001):
    runs = jobs.incremental_retry_after_failure(spark, sf0001)
    assert runs.count() > 0
    assert runs.groupBy("file_id").agg(F.countDistinct("run_id").alias("n")).where("n > 1").isEmpty()
    assert runs.groupBy("file_id", "line_no").count().where("count > 1").isEmpty()


def _poll(spark, poll_id, names):
    day = dt.datetime(2026, 1, poll_id)
    rows = [(poll_id, day, f"/in/{n}", day, None, 1) for n in names]
    return spark.createDataFrame(rows, SCHEMAS["file_snapshots"])


def test_emptied_folder_leaves_an_empty_manifest(spark, tmp_path):
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in SCHEMAS}
    w = Watcher(spark, LandingTables(spark, **empty), str(tmp_path / "watch"))
    assert w.tick(_poll(spark, 1, ["a.csv"])) == "baseline"
    assert w.tick(_poll(spark, 2, []), poll_id=2, polled_at=dt.datetime(2026, 1, 2)) == "process_all"
    assert w.tick(_poll(spark, 3, ["a.csv"])) == "baseline"

    out = PlanStreamOutputs(str(tmp_path / "stream"))
    plan_batch(spark, out, _poll(spark, 1, ["a.csv"]), 0)
    plan_batch(spark, out, _poll(spark, 2, ["notes.txt"]), 1)
    plan_batch(spark, out, _poll(spark, 3, ["a.csv"]), 2)
    decisions = {r["poll_id"]: r["decision"] for r in out.decisions(spark).collect()}
    assert decisions == {1: "baseline", 2: "process_all", 3: "baseline"}


def test_replay_goes_on_from_the_saved_manifest(spark, sf0001, tmp_path):
    t = LandingTables.load(spark, sf0001)
    first = LandingTables(spark, sf0001, file_snapshots=t.file_snapshots.where("poll_id <= 40"))
    replay_watcher(spark, first, str(tmp_path / "two"))
    two = replay_watcher(spark, t, str(tmp_path / "two"))
    one = replay_watcher(spark, t, str(tmp_path / "one"))
    for read in ("read_plan", "read_runs_clean", "read_manifests", "read_run_files"):
        a, b = getattr(one, read)(spark), getattr(two, read)(spark)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), read
    reports = one.read_reports(spark)
    assert reports.count() > 0
    assert reports.groupBy("run_id", "file_id").count().where("count > 1").isEmpty()


def test_manual_glob_leaves_manifest(spark, sf0001):
    tables = LandingTables.load(spark, sf0001)
    w = Watcher(spark, tables, tempfile.mkdtemp(prefix="orderwash-watch-"))
    w.run_glob("/landing/orders/web/*.csv", 1, dt.datetime(2026, 4, 1))
    assert w.saved_manifest() is None
    assert w.committed_runs().count() > 0
