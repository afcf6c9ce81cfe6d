"""The live watcher: one poll at a time, with a saved manifest and committed runs.

``Watcher`` takes listings and lines from the landing tables, ``FolderWatcher`` from a folder of actual CSV
files. ``Watcher.tick`` compares a poll's listing with the saved manifest and runs the files the plan
names. A run writes everything, the new manifest included, under ``runs/_pending/<run_id>`` and is
committed by renaming that folder to ``runs/<run_id>``. So a run that fails midway leaves neither
outputs nor a manifest, and the next poll picks the same files up again: every file shows up once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderwash.plans import watcher
from orderwash.plans.runs import STAMPED_SCHEMA, RunOutputs, clean_csv_files, clean_files
from orderwash.session import _hadoop_path, path_exists, written_numbers
from orderwash.sinks.datasets import read_dataset
from orderwash.sources.csv_files import file_manifest, path_below
from orderwash.sources.inputs import select_inputs
from orderwash.sources.tables import LandingTables

MANIFEST_SCHEMA = (
    "poll_id bigint, path string, modified_at timestamp_ntz, created_at timestamp_ntz, size_bytes bigint"
)


class RunFailed(RuntimeError):
    """Raised by a run that was made to fail, to rehearse recovery."""


class Watcher:
    def __init__(self, spark: SparkSession, tables: LandingTables | None, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables = tables
        self.root = root.rstrip("/")
        self.fmt = fmt

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    def saved_manifest(self) -> DataFrame | None:
        """The manifest saved last, by a baseline poll or with a run, or None before the first."""
        folders = {n: f"{self.root}/manifest/{n}" for n in written_numbers(self.spark, f"{self.root}/manifest")}
        with_runs = written_numbers(self.spark, self.runs, marker="manifest/_SUCCESS")
        folders |= {n: f"{self.runs}/{n}/manifest" for n in with_runs}
        if not folders:
            return None
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(folders[max(folders)])

    def committed_runs(self) -> DataFrame:
        """Clean rows of every committed run, with its run id."""
        fs, p = _hadoop_path(self.spark, RunOutputs(f"{self.runs}/[0-9]*", "*", self.fmt).locations["clean"])
        if not fs.globStatus(p):
            schema = StructType(STAMPED_SCHEMA.fields + [StructField("run_id", LongType())])
            return self.spark.createDataFrame([], schema)
        run_id = F.regexp_extract(F.input_file_name(), r"/runs/([0-9]+)/[^/]+/[0-9]+/[^/]+$", 1)
        rows = read_dataset(self.spark, p.toString(), STAMPED_SCHEMA, self.fmt)
        return rows.withColumn("run_id", run_id.cast("bigint"))

    def _choose(self, paths: DataFrame, polled_at: dt.datetime) -> DataFrame:
        """The files that a poll saw under ``paths``."""
        chosen = paths.withColumn("polled_at", F.lit(polled_at).cast("timestamp_ntz"))
        return watcher.versions_at(chosen, self.tables.landing_files)

    def _clean(self, files: DataFrame, pending: str, run_id: int, run_ts: dt.datetime, target: str) -> None:
        clean_files(self.spark, self.tables, files, pending, str(run_id), run_ts, self.fmt, published_root=target)

    def _run(
        self, run_id: int, files: DataFrame, run_ts: dt.datetime, listing: DataFrame | None = None, fail: bool = False
    ) -> None:
        """Clean ``files`` as one run and commit it; a run committed before is left as it is."""
        target = f"{self.runs}/{run_id}"
        if path_exists(self.spark, target):
            return
        pending = f"{self.runs}/_pending/{run_id}"
        self._clean(files, pending, run_id, run_ts, target)
        if fail:
            raise RunFailed(f"run {run_id} stopped before commit")
        if listing is not None:
            listing.write.mode("overwrite").parquet(f"{pending}/manifest")
        fs, source = _hadoop_path(self.spark, pending)
        if not fs.rename(source, _hadoop_path(self.spark, target)[1]):
            raise OSError(f"could not commit {target}")

    def tick(
        self,
        poll: DataFrame,
        fail_run: bool = False,
        poll_id: int | None = None,
        polled_at: dt.datetime | None = None,
    ) -> str:
        """Handle one poll (its file_snapshots rows) and return the decision.

        A poll of an empty folder has no row to tell its id and time, so the caller gives them.
        """
        if poll_id is None:
            poll_id, polled_at = poll.select(F.max("poll_id"), F.max("polled_at")).first()
        if poll_id is None:
            raise ValueError("a poll without rows needs its poll_id and polled_at")
        polls = self.spark.createDataFrame([(int(poll_id),)], "poll_id bigint")
        plan = watcher.plan_decisions(poll, self.saved_manifest(), polls)
        decision = plan.select("decision").first()["decision"]
        listing = watcher.listings(poll)
        if decision in ("process", "process_all"):
            files = self._choose(plan.select(F.explode("files").alias("path")), polled_at)
            self._run(poll_id, files, polled_at, listing, fail_run)
        elif decision == "baseline":
            listing.write.mode("overwrite").parquet(f"{self.root}/manifest/{poll_id}")
        return decision

    def run_glob(self, glob: str, run_id: int, run_ts: dt.datetime) -> None:
        """A manual run over a glob: processed as such, the manifest left untouched."""
        selection = select_inputs(self.spark, self.tables.landing_files, None, glob)
        files = self.tables.landing_files.join(selection.select("path"), "path", "left_semi")
        self._run(run_id, files, run_ts)


class FolderWatcher(Watcher):
    """Watches a folder of actual CSV files, at any depth, whose names end in '.csv' exactly.

    A file's signature is its modification time and size. Nothing but the folder and what earlier polls
    saved is read, so the watcher can be restarted between any two polls.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str, fmt: str = "parquet"):
        super().__init__(spark, None, root, fmt)
        self.folder = folder.rstrip("/")

    def poll(self, poll_id: int, polled_at: dt.datetime) -> str:
        """List the folder, clean what is new or changed, and return the decision."""
        listing = file_manifest(self.spark, self.folder).select(
            F.lit(poll_id).cast("bigint").alias("poll_id"),
            F.lit(polled_at).cast("timestamp_ntz").alias("polled_at"),
            F.concat(F.lit("/"), "path").alias("path"),
            "modified_at",
            F.lit(None).cast("timestamp_ntz").alias("created_at"),
            "size_bytes",
        )
        saved = self.saved_manifest()
        if saved is not None and _digest(saved) == _digest(listing) != (0, None):
            return "skip"  # as the plan would find, with less work
        return self.tick(listing, poll_id=poll_id, polled_at=polled_at)

    def run_pattern(self, pattern: str, run_id: int, run_ts: dt.datetime) -> None:
        """A manual run over the files that a pattern matches; the manifest stays as it is."""
        self._run(run_id, pattern, run_ts)

    def clean_rows(self) -> DataFrame:
        """Clean rows of all runs, with their run_id and the file's path below the folder."""
        files, paths = f"{self.runs}/[0-9]*/files", "path string, file_id bigint"
        fs, found = _hadoop_path(self.spark, files)
        named = self.spark.read.schema(paths).parquet(files) if fs.globStatus(found) else self.spark.createDataFrame([], paths)
        return self.committed_runs().join(named.distinct(), "file_id")

    def _choose(self, paths: DataFrame, polled_at: dt.datetime) -> list[str]:
        return [self.folder + row["path"] for row in paths.collect()]  # one poll's changes

    def _clean(self, files: list[str] | str, pending: str, run_id: int, run_ts: dt.datetime, target: str) -> None:
        """A run over no file, after the last one was removed, leaves its manifest only."""
        if files:
            file_id = F.xxhash64(path_below(self.folder))
            clean_csv_files(self.spark, files, pending, str(run_id), run_ts, file_id, self.fmt, published_root=target)
            named = file_manifest(self.spark, self.folder, suffix="").select(F.concat(F.lit("/"), "path").alias("path"))
            named.withColumn("file_id", F.xxhash64("path")).write.mode("overwrite").parquet(f"{pending}/files")


def _digest(listing: DataFrame) -> tuple:
    return tuple(listing.agg(F.count("*"), F.sum(F.xxhash64("path", "modified_at", "size_bytes").cast("decimal(38,0)"))).first())
