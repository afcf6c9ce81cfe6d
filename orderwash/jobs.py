"""Ready-to-run jobs: each takes a session and the folder holding the landing tables.

Every job reads the landing-zone tables lazily from ``root`` and returns a DataFrame; the
caller decides when to act on it. Jobs that write outputs (runs, sinks) place them under a new
folder inside the shared checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from orderwash.contract import CANONICAL_COLUMNS, DATE_COLUMNS, KEY_COLUMNS, MONEY_COLUMNS
from orderwash.functions import parsing
from orderwash.operators import dedup, files, layouts, order_lines, published, repairs, reports, sketches, validate
from orderwash.operators import normalize
from orderwash.operators.stages import CleaningStages
from orderwash.plans import watcher
from orderwash.sources.tables import LandingTables

# Defaults for parameters of report and run jobs. A replay of the landed history runs once
# the last poll window has closed, so its timestamp is the end of that window.
DEFAULT_RUN_ID = "20260401_000000"
DEFAULT_RUN_TS = dt.datetime(2026, 4, 1, 0, 0, 0)
DEFAULT_LATE_LAG_SECONDS = 86400


def _tables(spark: SparkSession, root: str) -> LandingTables:
    return LandingTables.load(spark, root)


def _stages(spark: SparkSession, root: str) -> CleaningStages:
    return CleaningStages.build(normalize.typed_orders(_tables(spark, root)))


def _written(spark: SparkSession, tables: LandingTables) -> CleaningStages:
    """The stages over typed rows that are written first, for jobs that need duplicate or clean rows."""
    from orderwash.plans.runs import stage_typed

    return stage_typed(spark, normalize.typed_orders(tables), _run_root(spark, "stages"))


# Layouts and typing -------------------------------------------------------------------------


def typed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every landed file as 20 typed canonical columns."""
    return normalize.typed_orders(_tables(spark, root))


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's header classified, with missing and extra columns."""
    return layouts.header_layouts(_tables(spark, root).landing_files)


def adapt_simple_layout(spark: SparkSession, root: str) -> DataFrame:
    """Lines of id,name,amount files mapped to the canonical text columns."""
    t = _tables(spark, root)
    simple = layouts.header_layouts(t.landing_files).where(F.col("layout") == "simple")
    rows = layouts.adapt_simple_layout(t.short_rows.join(simple.select("file_id"), "file_id", "left_semi"))
    return layouts.with_source_file(rows, t.landing_files).select(
        "file_id", "line_no", "source_file", *CANONICAL_COLUMNS
    )


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Rows of any header as exactly the 20 canonical text columns plus source_file."""
    t = _tables(spark, root)
    return layouts.conform_schema(t.order_rows, t.loose_rows, t.landing_files)


def trim_columns(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with all 20 text columns stripped of surrounding spaces."""
    t = _tables(spark, root)
    rows = layouts.with_source_file(normalize.trim_columns(layouts.order_text(t.order_rows)), t.landing_files)
    return rows.select("file_id", "line_no", "source_file", *CANONICAL_COLUMNS)


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Order and ship dates of order lines, parsed strictly as yyyy-MM-dd."""
    rows = normalize.trim_columns(layouts.order_text(_tables(spark, root).order_rows))
    return rows.select("file_id", "line_no", *[parsing.parse_date(c).alias(c) for c in DATE_COLUMNS])


def parse_money(spark: SparkSession, root: str) -> DataFrame:
    """Sales and profit of order lines as doubles, currency signs and commas removed."""
    rows = layouts.order_text(_tables(spark, root).order_rows)
    return rows.select("file_id", "line_no", *[parsing.parse_money(c).alias(c) for c in MONEY_COLUMNS])


def cast_numerics(spark: SparkSession, root: str) -> DataFrame:
    """Quantity as a truncated integer and discount as a double, without symbol stripping."""
    rows = normalize.trim_columns(layouts.order_text(_tables(spark, root).order_rows))
    return rows.select(
        "file_id",
        "line_no",
        parsing.parse_quantity("quantity").alias("quantity"),
        parsing.parse_double("discount").alias("discount"),
    )


def parse_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Plain CSV lines split into canonical text columns under each file's own header."""
    return layouts.parse_raw_lines(_tables(spark, root).raw_lines)


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """order_rows, short_rows and loose_rows stacked by column name."""
    from orderwash.operators.sets import union_by_name as union

    t = _tables(spark, root)
    return union([t.order_rows, t.short_rows, t.loose_rows])


# Validation -----------------------------------------------------------------------------------


def valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows that keep every rule of the order contract."""
    return _stages(spark, root).valid


def invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows that break at least one rule, with their typed values."""
    return _stages(spark, root).invalid


def invalid_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Each invalid row with the list of rules it breaks."""
    return validate.invalid_reasons(typed_orders(spark, root))


def rule_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per file and rule, the number of rows breaking it."""
    return validate.rule_failure_counts(typed_orders(spark, root))


# Deduplication --------------------------------------------------------------------------------


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per file, business keys held by more than one valid row."""
    return _stages(spark, root).duplicate_keys


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every valid row whose file and key is shared by another valid row."""
    return _written(spark, _tables(spark, root)).duplicates


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One valid row per file and business key."""
    return _written(spark, _tables(spark, root)).clean


DEFAULT_SOURCE_NAME = "orders_20260103_0000000.csv"


def duplicates_for_source(spark: SparkSession, root: str, name: str = DEFAULT_SOURCE_NAME) -> DataFrame:
    """Duplicate rows of the files called ``name`` (all folders and versions).

    The named files are chosen first, so only their lines are parsed and grouped.
    """
    t = _tables(spark, root)
    named = t.restrict_files(t.landing_files.where(F.col("name") == F.lit(name)))
    return _written(spark, named).duplicates


def distinct_sources(spark: SparkSession, root: str) -> DataFrame:
    """Files that contributed at least one data line."""
    return typed_orders(spark, root).select("file_id", "source_file").distinct()


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate groups whose rows disagree outside the business key."""
    return dedup.conflicting_duplicates(_written(spark, _tables(spark, root)).duplicates)


def cross_file_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Business keys that survive cleaning in more than one file."""
    return dedup.cross_file_repeats(_written(spark, _tables(spark, root)).clean).select(
        "order_id", "product_id", "order_date", "customer_id", "file_count", "file_ids"
    )


def key_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys within a file that differ only in case or surrounding white space."""
    return dedup.key_case_collisions(_stages(spark, root).valid)


def top_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest duplicate groups."""
    return dedup.top_duplicate_groups(_stages(spark, root).groups, 20)


# Reports --------------------------------------------------------------------------------------


def counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stage and file."""
    return reports.counts_by_source(_stages(spark, root).file_counts())


def source_quality_report(
    spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, generated_at: dt.datetime | None = None
) -> DataFrame:
    """One quality record per input file."""
    return reports.source_quality_report(_stages(spark, root).file_counts(), run_id, generated_at)


def run_summary(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    output_root: str = "data",
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """The run's totals with status and output locations."""
    return reports.run_summary(_stages(spark, root).file_counts(), run_id, output_root, generated_at)


def duplication_summary(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    output_root: str = "data",
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """The run's raw, duplicate and clean totals under the legacy field names."""
    summary = run_summary(spark, root, run_id, output_root, generated_at)
    return reports.duplication_summary(summary, output_root)


def quality_by_arrival_day(spark: SparkSession, root: str) -> DataFrame:
    """Quality totals by the UTC date files arrived."""
    t = _tables(spark, root)
    stages = CleaningStages.build(normalize.typed_orders(t))
    return reports.quality_by_arrival_day(stages.file_counts(), t.landing_files)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file and canonical column: NULL and blank values among the untrimmed lines."""
    t = _tables(spark, root)
    text = layouts.canonical_text(t.order_rows, t.short_rows, t.loose_rows, t.raw_lines)
    return reports.null_profile(layouts.with_source_file(text, t.landing_files))


# Files ----------------------------------------------------------------------------------------


def source_slug(spark: SparkSession, root: str) -> DataFrame:
    """Each file name with its folder-safe slug."""
    return files.source_slug(_tables(spark, root).landing_files)


def source_file_names(spark: SparkSession, root: str) -> DataFrame:
    """A report label per file that keeps colliding basenames apart."""
    return files.source_file_names(_tables(spark, root).landing_files)


def file_slug_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Slugs shared by distinct file names."""
    return files.file_slug_collisions(_tables(spark, root).landing_files)


def basename_collisions(spark: SparkSession, root: str) -> DataFrame:
    """File names used in more than one folder."""
    return files.basename_collisions(_tables(spark, root).landing_files)


def late_arriving_files(spark: SparkSession, root: str, lag_seconds: float = DEFAULT_LATE_LAG_SECONDS) -> DataFrame:
    """Files that became visible long after their modification time."""
    return files.late_arriving_files(_tables(spark, root).landing_files, lag_seconds)


def file_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of files whose data lines are identical."""
    return files.file_copies(_tables(spark, root).order_rows)


def rewrite_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per rewritten path, how each version's clean keys differ from the version before.

    Only versions of rewritten paths are parsed: the other files cannot take part.
    """
    t = _tables(spark, root)
    pairs = files.version_pairs(t.landing_files)
    versions = pairs.select(F.col("old_file_id").alias("file_id")).union(
        pairs.select(F.col("new_file_id").alias("file_id"))
    )
    rewritten = t.restrict_files(versions)
    return files.rewrite_changes(t.landing_files, _written(spark, rewritten).clean)


# Watcher --------------------------------------------------------------------------------------


def changed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, paths new or changed since the previous poll."""
    return watcher.changed_files(_tables(spark, root).file_snapshots)


def removed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, paths that disappeared since the previous poll."""
    return watcher.removed_files(_tables(spark, root).file_snapshots)


def incremental_plan(spark: SparkSession, root: str) -> DataFrame:
    """The watcher's decision for every poll."""
    return watcher.plan_decisions(_tables(spark, root).file_snapshots)


# Estimates ------------------------------------------------------------------------------------


def approx_distinct_keys_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct business keys per file among valid rows."""
    return sketches.approx_distinct_keys_by_file(_stages(spark, root).valid)


def approx_sales_quantiles_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of sales per file over clean rows."""
    return sketches.approx_sales_quantiles_by_file(_written(spark, _tables(spark, root)).clean)


def approx_distinct_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per order date over clean rows."""
    return sketches.approx_distinct_customers_by_day(_written(spark, _tables(spark, root)).clean)


# Runs and sinks -------------------------------------------------------------------------------


def _run_root(spark: SparkSession, purpose: str) -> str:
    from orderwash.session import scratch_folder

    return scratch_folder(spark, purpose)


def clean_orders(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    fmt: str = "parquet",
    output_root: str | None = None,
    input_files: str | None = None,
    input_glob: str | None = None,
) -> DataFrame:
    """Batch run over every landed file version, or over those that ``input_files`` or
    ``input_glob`` choose (see select_inputs): writes the run's datasets and reports under
    ``output_root`` (a new shared scratch folder by default) and returns its clean rows."""
    from orderwash.plans.runs import run_batch
    from orderwash.sources.inputs import select_inputs as select

    t = _tables(spark, root)
    chosen = select(spark, t.landing_files, input_files, input_glob) if input_files or input_glob else None
    out_root = output_root or _run_root(spark, "clean_orders")
    out = run_batch(spark, t, out_root, run_id, run_ts, selection=chosen, fmt=fmt)
    return out.read_clean(spark)


def stamp_processing_time(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean rows with the run's processing timestamp."""
    from orderwash.plans.runs import stamp_processing_time as stamp

    return stamp(_written(spark, _tables(spark, root)).clean, run_ts)


def run_outputs_sink(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    fmt: str = "parquet",
    output_root: str | None = None,
) -> DataFrame:
    """The four datasets of a run, written and read back, tagged with their dataset name."""
    from orderwash.plans.runs import run_batch

    out = run_batch(spark, _tables(spark, root), output_root or _run_root(spark, "run_outputs"), run_id, run_ts, fmt=fmt)
    return out.read_datasets(spark)


def csv_sink(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    parts: int | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Clean rows written as headered CSV into ``folder`` and read back under their types."""
    from orderwash.plans.runs import stamp_processing_time as stamp
    from orderwash.sinks.datasets import read_dataset, write_csv_dataset

    folder = folder or _run_root(spark, "csv_sink")
    write_csv_dataset(stamp(_written(spark, _tables(spark, root)).clean, run_ts), folder, parts)
    from orderwash.plans.runs import STAMPED_SCHEMA

    return read_dataset(spark, folder, STAMPED_SCHEMA, "csv")


def duplicates_by_source_sink(
    spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID, output_root: str | None = None
) -> DataFrame:
    """Duplicate rows written to one folder per source slug, read back with their slug."""
    from orderwash.plans.runs import RunOutputs, write_duplicates_by_source

    out = RunOutputs((output_root or _run_root(spark, "duplicates_by_source")).rstrip("/"), run_id, "parquet")
    write_duplicates_by_source(_written(spark, _tables(spark, root)).duplicates, out)
    return out.read_duplicates_by_source(spark)


def json_report_sink(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    output_root: str | None = None,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """Per-file reports written as JSON Lines under the run id (summaries replaced), read back."""
    from orderwash.plans.runs import RunOutputs, write_reports

    out = RunOutputs((output_root or _run_root(spark, "json_reports")).rstrip("/"), run_id, "parquet")
    write_reports(_stages(spark, root).file_counts(), out, generated_at)
    return out.read_per_input_reports(spark)


def select_inputs(spark: SparkSession, root: str, files: str | None = None, glob: str | None = None) -> DataFrame:
    """Input paths of a run: a colon-separated list, else a glob, else the default folder."""
    from orderwash.sources.inputs import select_inputs as select

    return select(spark, _tables(spark, root).landing_files, files, glob)


EMPTY_GLOB = "/landing/none/*.csv"


def empty_input_report(
    spark: SparkSession,
    root: str,
    glob: str = EMPTY_GLOB,
    run_id: str = DEFAULT_RUN_ID,
    output_root: str | None = None,
) -> DataFrame:
    """A run over a selection with no file: the failed summary it writes before it stops.

    The run raises :class:`EmptyInputError`; this job catches it and returns the summary read
    back from where the run wrote it. A selection with files gives no row.
    """
    from orderwash.plans.runs import EmptyInputError, run_batch
    from orderwash.sources.inputs import select_inputs as select

    t = _tables(spark, root)
    out_root = output_root or _run_root(spark, "empty_input")
    selection = select(spark, t.landing_files, None, glob)
    try:
        run_batch(spark, t, out_root, run_id, DEFAULT_RUN_TS, selection=selection)
    except EmptyInputError:
        from orderwash.operators.reports import empty_input_report as failed

        schema = failed(selection.limit(0), run_id).schema
        return spark.read.schema(schema).json(f"{out_root}/reports/summary.json")
    return spark.createDataFrame([], failed_schema())


def failed_schema():
    return StructType(
        [StructField("run_id", StringType()), StructField("status", StringType()), StructField("reason", StringType())]
        + [StructField(c, LongType()) for c in ("raw_rows", "clean_rows", "invalid_rows", "duplicate_rows")]
        + [StructField("generated_at_utc", TimestampNTZType())]
    )


def daily_full_clean(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    fmt: str = "parquet",
    output_root: str | None = None,
) -> DataFrame:
    """Full rerun over every file present at the latest poll, as a new run."""
    from orderwash.plans.incremental import latest_poll_files
    from orderwash.plans.runs import clean_files

    t = _tables(spark, root)
    chosen = latest_poll_files(t.file_snapshots, t.landing_files)
    out = clean_files(spark, t, chosen, output_root or _run_root(spark, "daily_full_clean"), run_id, run_ts, fmt)
    return out.read_clean(spark)


def clean_orders_incremental(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Every watcher-driven run over the poll history; returns the clean rows of all runs."""
    from orderwash.plans.runs import replay_watcher

    out = replay_watcher(spark, _tables(spark, root), output_root or _run_root(spark, "incremental"))
    return out.read_runs_clean(spark)


def current_clean_orders(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """The clean table after merging every watcher-driven run in poll order.

    Called again with the same ``output_root``, it handles only new polls.
    """
    from orderwash.plans.incremental import current_rows
    from orderwash.plans.runs import STAMPED_SCHEMA, replay_watcher

    out = replay_watcher(spark, _tables(spark, root), (output_root or _run_root(spark, "current_clean_orders")).rstrip("/"))
    return current_rows(out, spark).select("path", "poll_id", *STAMPED_SCHEMA.fieldNames())


def incremental_retry_after_failure(
    spark: SparkSession, root: str, failed_poll: int | None = None, output_root: str | None = None
) -> DataFrame:
    """Rehearse recovery: a watcher-driven run fails before its commit and the next poll retries.

    All polls are handled. At ``failed_poll`` (by default the first poll that finds changed files) the
    run fails when its outputs are written but not committed, and the next poll picks its files up
    again. The polls after it go on from the manifest saved then. Returns the clean rows of the committed
    runs, tagged with run_id; a file version that several runs cleaned is returned from the first.
    """
    from orderwash.plans.runs import replay_watcher
    from orderwash.plans.watch import RunFailed, Watcher

    t = _tables(spark, root)
    base = (output_root or _run_root(spark, "retry")).rstrip("/")
    live = Watcher(spark, t, base)
    if t.file_snapshots.isEmpty():
        return live.committed_runs()

    def replay(polls: Column, manifest: DataFrame | None = None):
        part = LandingTables(spark, root, file_snapshots=t.file_snapshots.where(polls))
        return replay_watcher(spark, part, f"{base}/replay", manifest=manifest)

    def listing(poll_id: int) -> DataFrame:
        return t.file_snapshots.where(F.col("poll_id") == poll_id)

    if failed_poll is None:
        plan = watcher.plan_decisions(t.file_snapshots)
        failed_poll = plan.where(F.col("decision") == "process").agg(F.min("poll_id")).first()[0]
    before, after = watcher.poll_sequence(t.file_snapshots).agg(
        F.max(F.when(F.col("poll_id") < F.lit(failed_poll), F.col("poll_id"))),
        F.min(F.when(F.col("poll_id") > F.lit(failed_poll), F.col("poll_id"))),
    ).first()
    if before is None:  # no run that could fail
        done = replay(F.lit(True))
    else:
        replay(F.col("poll_id") < failed_poll)
        live.tick(listing(before))
        handled = failed_poll
        try:
            live.tick(listing(failed_poll), fail_run=True)
        except RunFailed:
            handled = failed_poll if after is None else after
            live.tick(listing(handled))
        done = replay(F.col("poll_id") > handled, live.saved_manifest())
    runs = live.committed_runs().unionByName(done.read_runs_clean(spark).withColumnRenamed("poll_id", "run_id"))
    first = runs.groupBy("file_id").agg(F.min("run_id").alias("run_id"))
    return runs.join(first, ["file_id", "run_id"], "left_semi")


def flat_file_reports(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    output_root: str | None = None,
) -> DataFrame:
    """Each input file's quality report as a JSON file of its own in one folder per run."""
    from orderwash.plans.runs import RunOutputs, write_flat_reports

    out = RunOutputs((output_root or _run_root(spark, "flat_reports")).rstrip("/"), run_id, "parquet")
    return write_flat_reports(_stages(spark, root).file_counts(), out, run_ts)


# Order lines across files ---------------------------------------------------------------------


def published_order_lines(
    spark: SparkSession,
    root: str,
    run_id: str = DEFAULT_RUN_ID,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    output_root: str | None = None,
) -> DataFrame:
    """The daily full run's order lines, each once, as a table partitioned by order month."""
    from orderwash.sinks.datasets import write_dataset

    base = (output_root or _run_root(spark, "published")).rstrip("/")
    clean = daily_full_clean(spark, root, run_id, run_ts, output_root=f"{base}/run")
    write_dataset(order_lines.repeated_lines(clean), f"{base}/repeated", "parquet")
    repeated = spark.read.schema(clean.select(*KEY_COLUMNS).schema).parquet(f"{base}/repeated")
    lines = order_lines.latest_order_lines(clean, _tables(spark, root).landing_files, repeated)
    write_dataset(lines, f"{base}/order_lines", "parquet", partition_by=["order_month"], gather=False)
    return spark.read.schema(lines.schema).parquet(f"{base}/order_lines").select(*lines.columns)


def monthly_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, units, sales and profit by region and category of the published lines."""
    return order_lines.monthly_sales_report(published_order_lines(spark, root))


def open_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid rows of the current files that no valid delivery of the order line has replaced."""
    from orderwash.plans.incremental import latest_poll_files

    t = _tables(spark, root)
    current = t.restrict_files(latest_poll_files(t.file_snapshots, t.landing_files))
    # Both sides of the comparison read the typed rows, so they are written once.
    folder = _run_root(spark, "open_quarantine")
    validate.annotate_validity(normalize.typed_orders(current)).write.parquet(folder)
    rows = spark.read.parquet(folder)
    return order_lines.open_quarantine(rows.where("not is_valid"), rows.where("is_valid"), t.landing_files)


def order_star_schema(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Customers, products and order lines as three tables; returns the lines with what they refer to.

    A rerun under the same ``output_root`` replaces all three.
    """
    from orderwash.sinks.datasets import write_dataset

    base = (output_root or _run_root(spark, "star_schema")).rstrip("/")
    lines = published_order_lines(spark, root, output_root=f"{base}/published")
    tables = published.star_schema(lines, _tables(spark, root).landing_files)
    for name, rows in tables.items():
        write_dataset(rows, f"{base}/{name}", "parquet")
    customers, products, facts = (
        spark.read.schema(tables[name].schema).parquet(f"{base}/{name}") for name in ("customers", "products", "order_lines")
    )
    return facts.join(customers, "customer_id").join(products, "product_id").select(*CANONICAL_COLUMNS)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which products share orders, how often, and how much more often than by chance."""
    return published.products_bought_together(published_order_lines(spark, root))


def repair_quarantine(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Quarantined rows that become valid once common misspellings of dates and numbers are read.

    Writes those not published yet to ``repaired_rows`` and the rest, still invalid, to ``quarantine``.
    """
    from orderwash.plans.incremental import latest_poll_files
    from orderwash.sinks.datasets import write_dataset

    base = (output_root or _run_root(spark, "repair_quarantine")).rstrip("/")
    t = _tables(spark, root)
    current = t.restrict_files(latest_poll_files(t.file_snapshots, t.landing_files))
    typed = validate.annotate_validity(normalize.typed_orders(current, written=list(repairs.REPAIRS)))
    write_dataset(typed, f"{base}/typed", "parquet")
    rows = spark.read.schema(typed.schema).parquet(f"{base}/typed")
    still_open = order_lines.open_quarantine(rows.where("not is_valid"), rows.where("is_valid"), t.landing_files, "written")
    tried = validate.annotate_validity(repairs.with_repairs(still_open.drop("arrived_at", "reasons")))
    write_dataset(tried, f"{base}/tried", "parquet")
    tried = spark.read.schema(tried.schema).parquet(f"{base}/tried")
    write_dataset(tried.where("not is_valid").drop("is_valid", "repaired"), f"{base}/quarantine", "parquet")

    keys = published_order_lines(spark, root, output_root=f"{base}/published").select(*KEY_COLUMNS, F.lit(True).alias("_published"))
    known = F.coalesce("_published", F.lit(False)).alias("already_published")
    found = tried.where("is_valid").join(keys, KEY_COLUMNS, "left").select(
        "file_id", "line_no", "source_file", "repaired", known, *CANONICAL_COLUMNS
    )
    write_dataset(found.where("not already_published"), f"{base}/repaired_rows", "parquet")
    return found


def sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Why reported sales moved: per poll and order month, the lines added, removed and changed."""
    t = _tables(spark, root)
    base = _run_root(spark, "restatements")
    spans, polls = published.listed_spans(t.file_snapshots, t.landing_files)
    spans.write.parquet(f"{base}/spans")
    spans = spark.read.parquet(f"{base}/spans")
    clean = _written(spark, t.restrict_files(spans)).clean
    published.listed_lines(clean, spans, t.landing_files).write.parquet(f"{base}/held")
    held = spark.read.parquet(f"{base}/held")
    order_lines.repeated_lines(held).write.parquet(f"{base}/repeated")
    versions = published.published_versions(held, spark.read.parquet(f"{base}/repeated"), polls.count())
    versions.write.parquet(f"{base}/versions")
    return published.sales_restatements(spark.read.parquet(f"{base}/versions"), polls)


def order_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Which values every order line had from when to when, over all files that arrived."""
    t = _tables(spark, root)
    clean = _written(spark, t).clean
    folder = _run_root(spark, "repeated_lines")
    order_lines.repeated_lines(clean).write.parquet(folder)
    repeated = spark.read.schema(clean.select(*KEY_COLUMNS).schema).parquet(folder)
    return order_lines.order_line_history(clean, t.landing_files, repeated)


def invalid_rules_by_arrival_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily rule breaks by the UTC date files arrived: files and rows per rule."""
    t = _tables(spark, root)
    counts = validate.rule_failure_counts(normalize.typed_orders(t))
    return reports.invalid_rules_by_arrival_day(counts, t.landing_files)


def path_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per rewritten path: how many versions landed, when, and how much each rewrite changed."""
    t = _tables(spark, root)
    return files.path_version_history(t.landing_files, rewrite_changes(spark, root))
