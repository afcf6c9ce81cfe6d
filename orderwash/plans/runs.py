"""Runs: cleaning a set of file versions with all outputs and reports.

A run issues a fixed number of Spark jobs whatever the number of files: typed rows and key
groups are each computed once and written to the run's staging folder (which also cuts the
lineage, so a lost executor recomputes from the staged table, not from the raw inputs), and
every dataset and report is derived from those two tables. The staging folder is removed when
the run has written everything.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderwash.contract import KEY_COLUMNS, TYPED_SCHEMA
from orderwash.functions.names import slug
from orderwash.operators import reports
from orderwash.operators.candidates import split_by_keys
from orderwash.operators.dedup import duplicate_keys, duplicate_rows, key_groups, unique_rows
from orderwash.operators.layouts import csv_text, with_file_values
from orderwash.operators.normalize import typed_orders, typed_rows
from orderwash.operators.stages import CleaningStages
from orderwash.operators.validate import annotate_validity
from orderwash.plans import incremental, watcher
from orderwash.session import _hadoop_path, remove_own_folder, run_together, written_numbers
from orderwash.sinks.datasets import CSV_OPTIONS, read_dataset, write_dataset
from orderwash.sources.csv_files import csv_lines
from orderwash.sources.tables import LandingTables

ROW_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("source_file", StringType()),
        *TYPED_SCHEMA.fields,
    ]
)
STAMPED_SCHEMA = StructType(ROW_SCHEMA.fields + [StructField("processing_timestamp", TimestampNTZType())])
COUNTS_SCHEMA = (
    "file_id bigint, source_file string, raw bigint, valid bigint, invalid bigint, "
    "duplicate bigint, clean bigint"
)
# Tasks that write the files' single reports.
REPORT_TASKS = 200


class EmptyInputError(ValueError):
    """A run was asked to process a selection that holds no file."""


@dataclass(frozen=True)
class RunOutputs:
    """Where one run put its datasets and reports, and how to read them back."""

    root: str
    run_id: str
    fmt: str
    # Where readers will find the outputs, if the run's folder moves once it is complete.
    published_root: str | None = None

    @property
    def locations(self) -> dict[str, str]:
        return reports.output_locations(self.root, self.run_id)

    @property
    def duplicates_by_source(self) -> str:
        return f"{self.root}/reports/duplicate_rows_by_input/{self.run_id}"

    @property
    def per_input_reports(self) -> str:
        return f"{self.root}/reports/{reports.PER_INPUT_FOLDER}/{self.run_id}"

    @property
    def flat_reports(self) -> str:
        return f"{self.root}/reports/{reports.PER_INPUT_FLAT_FOLDER}/{self.run_id}"

    @property
    def summary(self) -> str:
        return f"{self.root}/reports/summary.json"

    @property
    def duplication_summary(self) -> str:
        return f"{self.root}/reports/duplication_summary.json"

    @property
    def staging(self) -> str:
        return f"{self.root}/_staging/{self.run_id}"

    def read_clean(self, spark: SparkSession) -> DataFrame:
        return read_dataset(spark, self.locations["clean"], STAMPED_SCHEMA, self.fmt)

    def read_datasets(self, spark: SparkSession) -> DataFrame:
        """All four datasets, one row per stored row, tagged with the dataset's name."""
        frames = []
        for which in ("processed", "clean", "duplicates", "invalid"):
            if which in ("processed", "clean"):
                df = read_dataset(spark, self.locations[which], STAMPED_SCHEMA, self.fmt)
            else:
                df = read_dataset(spark, self.locations[which], ROW_SCHEMA, self.fmt).withColumn(
                    "processing_timestamp", F.lit(None).cast("timestamp_ntz")
                )
            frames.append(df.select(F.lit(which).alias("dataset"), *STAMPED_SCHEMA.fieldNames()))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read_duplicates_by_source(self, spark: SparkSession) -> DataFrame:
        """Per-slug duplicate folders read back; the slug comes from the folder name."""
        schema = StructType(ROW_SCHEMA.fields + [StructField("source_slug", StringType())])
        reader = spark.read.schema(schema).option("basePath", self.duplicates_by_source)
        if self.fmt == "parquet":
            df = reader.parquet(self.duplicates_by_source)
        else:
            df = reader.options(**CSV_OPTIONS).csv(self.duplicates_by_source)
        return df.select("source_slug", *ROW_SCHEMA.fieldNames())

    def read_per_input_reports(self, spark: SparkSession) -> DataFrame:
        empty = spark.createDataFrame([], COUNTS_SCHEMA)
        schema = reports.source_quality_report(empty, self.run_id).schema
        return spark.read.schema(schema).json(self.per_input_reports)


def stamp_processing_time(clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add the run's processing timestamp, taken once per run, to its clean rows."""
    return clean.withColumn("processing_timestamp", reports.timestamp_literal(run_ts))


def stage_typed(spark: SparkSession, typed: DataFrame, folder: str) -> CleaningStages:
    """Typed rows with their validity, repeated keys and duplicate rows, each computed once and written.

    Sources are scanned and parsed for the first table only; the others, and all that follows, read it.
    Only rows that may have a repeated key are joined with these keys, so most rows are never moved.
    """

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    annotated = written(annotate_validity(typed), "annotated")
    valid = annotated.where("is_valid").drop("is_valid")
    groups = written(duplicate_keys(key_groups(valid)), "groups")
    shared, alone = split_by_keys(valid, groups, ["file_id", *KEY_COLUMNS])
    duplicates = written(duplicate_rows(shared, groups), "duplicates")
    return CleaningStages(annotated, groups, duplicates, alone.unionByName(unique_rows(shared, groups)))


def write_duplicates_by_source(duplicates: DataFrame, out: RunOutputs) -> None:
    """Each file's duplicate rows in a folder of its own, named by the file's slug; files whose
    names share a slug share the folder and stay apart by source_file and file_id."""
    write_dataset(
        duplicates.withColumn("source_slug", slug(F.col("source_file"))),
        out.duplicates_by_source,
        out.fmt,
        partition_by=["source_slug"],
    )


def write_reports(
    file_counts: DataFrame, out: RunOutputs, generated_at: dt.datetime | None = None
) -> None:
    """Per-file reports as JSON Lines under the run id; the latest summaries replaced.

    The per-file report is one dataset with a row per file, so files that share a name or a
    slug never overwrite each other. The summaries are computed from the written report.
    """
    generated_at = generated_at or reports.utc_now()
    spark = file_counts.sparkSession
    per_file = reports.source_quality_report(file_counts, out.run_id, generated_at)
    per_file.write.mode("overwrite").json(out.per_input_reports)
    written = out.read_per_input_reports(spark)
    counts = written.select(
        "file_id",
        F.col("input_file").alias("source_file"),
        F.col("rows_in_dataset").alias("raw"),
        F.col("valid_rows_before_dedup").alias("valid"),
        F.col("invalid_rows_detected").alias("invalid"),
        F.col("duplicate_rows_detected").alias("duplicate"),
        F.col("final_rows_after_cleaning").alias("clean"),
    )
    root = out.published_root or out.root
    summary = reports.run_summary(counts, out.run_id, root, generated_at)
    summary.coalesce(1).write.mode("overwrite").json(out.summary)
    reports.duplication_summary(summary, root).coalesce(1).write.mode("overwrite").json(
        out.duplication_summary
    )


def write_run_outputs(
    stages: CleaningStages,
    out: RunOutputs,
    run_ts: dt.datetime,
    generated_at: dt.datetime | None = None,
) -> None:
    """Write the four datasets, the per-file duplicate folders and the JSON reports of a run."""
    loc = out.locations
    spark = stages.annotated.sparkSession

    def write_clean() -> None:
        clean = stamp_processing_time(stages.clean, run_ts)
        write_dataset(clean, loc["processed"], out.fmt)
        # Parquet gives the same rows back, which saves choosing the survivors again.
        again = read_dataset(spark, loc["processed"], clean.schema, out.fmt) if out.fmt == "parquet" else clean
        write_dataset(again, loc["clean"], out.fmt)

    run_together(
        spark,
        write_clean,
        lambda: write_duplicates_by_source(stages.duplicates, out),
        lambda: write_dataset(stages.invalid, loc["invalid"], out.fmt),
        lambda: write_dataset(stages.duplicates, loc["duplicates"], out.fmt),
        lambda: write_reports(stages.file_counts(), out, generated_at),
    )


def clean_files(
    spark: SparkSession,
    tables: LandingTables,
    files: DataFrame | None,
    root: str,
    run_id: str,
    run_ts: dt.datetime,
    fmt: str = "csv",
    generated_at: dt.datetime | None = None,
    published_root: str | None = None,
) -> RunOutputs:
    """Clean the file versions in ``files`` (rows with a file_id) as one run under ``root``;
    with ``files`` None, every landed file version."""
    out = RunOutputs(root.rstrip("/"), str(run_id), fmt, published_root)
    chosen = tables if files is None else tables.restrict_files(files)
    return clean_typed(spark, typed_orders(chosen), out, run_ts, generated_at)


def clean_typed(
    spark: SparkSession,
    typed: DataFrame,
    out: RunOutputs,
    run_ts: dt.datetime,
    generated_at: dt.datetime | None = None,
) -> RunOutputs:
    """Clean typed rows as one run and write all its outputs."""
    write_run_outputs(stage_typed(spark, typed, out.staging), out, run_ts, generated_at)
    remove_own_folder(spark, out.staging)
    return out


def write_failed_summary(
    spark: SparkSession,
    selection: DataFrame,
    root: str,
    run_id: str,
    generated_at: dt.datetime | None = None,
) -> None:
    """With an empty selection: write the failed summary as the latest run summary and raise."""
    failed = reports.empty_input_report(selection, run_id, generated_at)
    failed.coalesce(1).write.mode("overwrite").json(f"{root.rstrip('/')}/reports/summary.json")
    raise EmptyInputError(reports.EMPTY_INPUT_REASON)


def run_batch(
    spark: SparkSession,
    tables: LandingTables,
    root: str,
    run_id: str,
    run_ts: dt.datetime,
    selection: DataFrame | None = None,
    fmt: str = "csv",
    generated_at: dt.datetime | None = None,
) -> RunOutputs:
    """One batch run. ``selection`` holds the chosen paths (see select_inputs); without it,
    every landed file version is processed. Without any file to process, the run writes the failed
    summary and raises :class:`EmptyInputError`; zero-byte or header-only files count as files."""
    found = tables.landing_files.select("path") if selection is None else selection
    if found.isEmpty():
        write_failed_summary(spark, found, root, run_id, generated_at)
    files = None
    if selection is not None:
        files = tables.landing_files.join(selection.select("path").distinct(), "path", "left_semi")
    return clean_files(spark, tables, files, root, run_id, run_ts, fmt, generated_at)


def clean_csv_files(
    spark: SparkSession,
    paths: str | list[str],
    root: str,
    run_id: str,
    run_ts: dt.datetime,
    file_id: Column | None = None,
    fmt: str = "csv",
    generated_at: dt.datetime | None = None,
    published_root: str | None = None,
) -> RunOutputs:
    """One batch run over CSV files, each under its own header: those whose paths match a pattern, or a list
    of plain paths.

    ``file_id`` is an expression over file_path that tells files apart, by default a hash of it.
    When no file matches, the failed summary is written and :class:`EmptyInputError` raised; files
    without data lines give no rows.
    """
    out = RunOutputs(root.rstrip("/"), str(run_id), fmt, published_root)
    fs, glob = _hadoop_path(spark, paths if isinstance(paths, str) else root)
    if not (fs.globStatus(glob) if isinstance(paths, str) else paths):
        write_failed_summary(spark, spark.createDataFrame([], "path string"), root, run_id, generated_at)
    lines = csv_lines(spark, paths, f"{out.staging}/lines").withColumn(
        "file_id", F.xxhash64("file_path") if file_id is None else file_id
    )
    return clean_typed(spark, typed_lines(lines), out, run_ts, generated_at)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines of CSV files (file_id, source_file, line_no, text) as typed rows."""
    names = lines.select("file_id", "source_file").distinct()
    typed = with_file_values(typed_rows(csv_text(lines.select("file_id", "line_no", "text"))), names)
    return typed.select(*ROW_SCHEMA.fieldNames())


def write_flat_reports(
    file_counts: DataFrame, out: RunOutputs, generated_at: dt.datetime | None = None
) -> DataFrame:
    """Each input file's quality report as a JSON file of its own, named by the file's slug.

    Files whose slugs are equal share one, a line each. Spark writes a folder per slug; its single
    part then gets its final name, one rename an input file. Returns the reports read back.

    Reports are small but their folders slow to create, so they are dealt to a fixed number of tasks.
    Spark would otherwise join small partitions and leave all folders to one task.
    """
    spark = file_counts.sparkSession
    per_file = reports.source_quality_report(file_counts, out.run_id, generated_at)
    name = F.concat(F.lit("duplication_summary_"), slug("input_file"), F.lit(".json"))
    named = per_file.withColumn("report_file", name).repartition(REPORT_TASKS, "report_file")
    named.write.mode("overwrite").partitionBy("report_file").json(out.flat_reports)
    fs, parts = _hadoop_path(spark, f"{out.flat_reports}/report_file=*/part-*")

    def place(status: JavaObject) -> None:
        part = status.getPath()
        folder = part.getParent()
        target = f"{out.flat_reports}/{folder.getName().removeprefix('report_file=')}"
        if not fs.rename(part, _hadoop_path(spark, target)[1]):
            raise OSError(f"could not write {target}")
        fs.delete(folder, True)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(place, fs.globStatus(parts)))
    written = spark.read.schema(per_file.schema).json(out.flat_reports)
    return written.select(F.col("_metadata.file_name").alias("report_file"), *per_file.columns)


@dataclass(frozen=True)
class ReplayOutputs:
    """Outputs of a replay of the watcher: one partition per run id (the poll id)."""

    root: str
    fmt: str

    def dataset(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read_runs_clean(self, spark: SparkSession) -> DataFrame:
        schema = StructType(STAMPED_SCHEMA.fields + [StructField("run_id", LongType())])
        reader = spark.read.schema(schema).option("basePath", self.dataset("clean_data"))
        path = self.dataset("clean_data")
        df = reader.parquet(path) if self.fmt == "parquet" else reader.options(**CSV_OPTIONS).csv(path)
        return df.select(F.col("run_id").alias("poll_id"), *STAMPED_SCHEMA.fieldNames())

    def read_run_files(self, spark: SparkSession) -> DataFrame:
        """The file version each run cleaned under each path."""
        schema = "path string, file_id bigint, polled_at timestamp_ntz, poll_id bigint"
        return spark.read.schema(schema).parquet(self.dataset("run_files"))

    def read_manifests(self, spark: SparkSession) -> DataFrame:
        """The listing saved at every poll but those that were skipped."""
        schema = "path string, modified_at timestamp_ntz, created_at timestamp_ntz, size_bytes bigint, poll_id bigint"
        return spark.read.schema(schema).parquet(self.dataset("manifest"))

    def read_plan(self, spark: SparkSession) -> DataFrame:
        schema = "poll_id bigint, decision string, files array<string>, removed array<string>, through bigint"
        return spark.read.schema(schema).parquet(self.dataset("plan")).drop("through")

    def read_reports(self, spark: SparkSession) -> DataFrame:
        """The quality report of every file in every run."""
        schema = reports.source_quality_report(spark.createDataFrame([], COUNTS_SCHEMA), "").schema
        return spark.read.schema(schema).json(self.dataset("reports/per_input"))

    def run_ids(self, spark: SparkSession) -> list[int]:
        runs = self.read_plan(spark).where(F.col("decision").isin(*incremental.RUN_DECISIONS))
        return [row["poll_id"] for row in runs.select("poll_id").orderBy("poll_id").collect()]


def replay_watcher(
    spark: SparkSession,
    tables: LandingTables,
    root: str,
    fmt: str = "parquet",
    generated_at: dt.datetime | None = None,
    manifest: DataFrame | None = None,
) -> ReplayOutputs:
    """Run the watcher over the polls it has not handled yet, in one pass.

    Every poll whose plan says 'process' or 'process_all' is a run with run_id = poll_id and
    run_ts = polled_at. Each dataset is partitioned by run_id, so the number of Spark jobs does
    not grow with the number of runs or files. The manifest each poll saves is kept as
    ``manifest/poll_id=<id>``; a later replay under the same ``root`` starts from the last one, or
    from ``manifest`` if another watcher has handled polls since. The plan is recorded last, so a
    replay that fails is done again and replaces what it wrote.
    """
    out = ReplayOutputs(root.rstrip("/"), fmt)
    snapshots = tables.file_snapshots
    if written_numbers(spark, out.dataset("plan"), "through="):
        saved = F.when(F.col("decision") != "skip", F.col("poll_id"))
        last, version = out.read_plan(spark).agg(F.max("poll_id"), F.max(saved)).first()
        snapshots = snapshots.where(F.col("poll_id") > last)
        if manifest is None:
            manifest = out.read_manifests(spark).where(F.col("poll_id") == version)
    through = snapshots.agg(F.max("poll_id")).first()[0]
    if through is None:
        return out
    staging = out.dataset("_staging")
    watcher.plan_decisions(snapshots, manifest).write.mode("overwrite").parquet(f"{staging}/plan")
    plan = spark.read.parquet(f"{staging}/plan")
    kept = watcher.listings(snapshots).join(
        plan.where(F.col("decision") != "skip").select("poll_id"), "poll_id", "left_semi"
    )
    write_dataset(kept, out.dataset("manifest"), "parquet", partition_by=["poll_id"], replace_all=False)
    incremental.run_files(snapshots, tables.landing_files, plan).write.mode("overwrite").parquet(f"{staging}/files")
    files = spark.read.parquet(f"{staging}/files")
    write_dataset(
        files.select("path", "file_id", "polled_at", "poll_id"),
        out.dataset("run_files"), "parquet", partition_by=["poll_id"], replace_all=False,
    )

    stages = stage_typed(spark, typed_orders(tables.restrict_files(files)), staging)
    runs = files.select(F.col("poll_id").alias("run_id"), "file_id", "polled_at")
    clean = with_file_values(stages.clean, runs).select(
        *ROW_SCHEMA.fieldNames(), F.col("polled_at").alias("processing_timestamp"), "run_id"
    )
    # Several runs clean a file again, so these rows are many times the input. They are written where they are.
    write_dataset(clean, out.dataset("clean_data"), fmt, partition_by=["run_id"], replace_all=False, gather=False)
    for name, rows in (("duplicate_rows", stages.duplicates), ("invalid_rows", stages.invalid)):
        tagged = with_file_values(rows, runs.select("run_id", "file_id"))
        write_dataset(tagged, out.dataset(name), fmt, partition_by=["run_id"], replace_all=False)
    counts = runs.join(stages.file_counts(), "file_id")
    per_file = reports.source_quality_report(counts, F.col("run_id"), generated_at)
    write_dataset(per_file, out.dataset("reports/per_input"), "json", partition_by=["run_id"], replace_all=False)
    plan.write.mode("overwrite").parquet(out.dataset(f"plan/through={through}"))
    remove_own_folder(spark, staging)
    return out
