"""Watcher-driven runs: which file versions each poll's run cleans, and their results.

The whole history of runs is computed as one set of Spark jobs: the plan names files per poll,
an as-of join resolves each path to the version the poll saw, and every file version is cleaned
once and joined to the runs that chose it - a file chosen by several runs is not re-parsed.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwash.plans import watcher

if TYPE_CHECKING:
    from orderwash.plans.runs import ReplayOutputs

RUN_DECISIONS = ("process", "process_all")


def run_polls(snapshots: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Polls whose decision starts a run, with their time: (poll_id, polled_at, decision)."""
    plan = plan if plan is not None else watcher.plan_decisions(snapshots)
    times = watcher.poll_sequence(snapshots).select("poll_id", "polled_at")
    return plan.where(F.col("decision").isin(*RUN_DECISIONS)).join(times, "poll_id").select(
        "poll_id", "polled_at", "decision", "files"
    )


def run_files(snapshots: DataFrame, landing_files: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Every (poll_id, polled_at, path, file_id) a run cleans."""
    chosen = run_polls(snapshots, plan).select(
        "poll_id", "polled_at", F.explode("files").alias("path")
    )
    return watcher.versions_at(chosen, landing_files)


def latest_poll_files(snapshots: DataFrame, landing_files: DataFrame) -> DataFrame:
    """The file versions listed by the poll with the greatest poll_id, each path once."""
    last = watcher.latest_listing(snapshots).select("poll_id", "path")
    times = watcher.poll_sequence(snapshots).select("poll_id", "polled_at")
    return watcher.versions_at(last.join(times, "poll_id"), landing_files)


def current_versions(runs: DataFrame, listed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Which run and file version each path's current rows come from: (path, poll_id, file_id).

    ``runs`` has every run's poll_id, ``listed`` the paths (poll_id, path) that each run saw, and ``cleaned``
    those it cleaned, with their file_id. A path's rows are those of the last run that cleaned it, if all
    later runs have seen the path. There is one row a run to number.
    """
    since = runs.select("poll_id", F.row_number().over(Window.orderBy(F.col("poll_id").desc())).alias("runs"))
    last = cleaned.join(since, "poll_id").groupBy("path").agg(F.max(F.struct("poll_id", "file_id", "runs")).alias("last"))
    seen = listed.join(since, "poll_id").select("path", "poll_id").join(last, "path").where("poll_id >= last.poll_id")
    kept = seen.groupBy("path").agg(F.count_distinct("poll_id").alias("seen"), F.first("last").alias("last"))
    return kept.where("seen = last.runs").select("path", "last.poll_id", "last.file_id")


def current_rows(runs: ReplayOutputs, spark: SparkSession) -> DataFrame:
    """The clean table as it stands after all runs: each run's rows replace those of the paths it cleaned,
    and paths that a run no longer saw lose theirs.

    The runs' own partitions are the table. A run counts once its plan is recorded, which happens last,
    so it takes effect as a whole, and handling a poll again changes nothing. Each task gets the current
    version of every path, so the runs' rows, most of them replaced, don't move.
    """
    done = runs.read_plan(spark).where(F.col("decision").isin(*RUN_DECISIONS)).select("poll_id")
    versions = current_versions(done, runs.read_manifests(spark).select("poll_id", "path"), runs.read_run_files(spark))
    return runs.read_runs_clean(spark).join(F.broadcast(versions), ["poll_id", "file_id"])
