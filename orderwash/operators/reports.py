"""Quality reports: stage counts per file, per run and per arrival day, and value profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwash.contract import CANONICAL_COLUMNS
from orderwash.functions.parsing import trim_spaces
from orderwash.operators.stages import STAGES

REPORTS_FOLDER = "reports"
PER_INPUT_FOLDER = "duplication_summary_by_input"
PER_INPUT_FLAT_FOLDER = "duplication_summary"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: dt.datetime) -> Column:
    """A UTC wall-clock timestamp without time zone, like the landing tables' timestamps.

    Built from text so that neither the Python process's nor the session's time zone
    shifts it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _ts(value: dt.datetime | None) -> Column:
    """A report time taken once on the driver, so every row of a report carries it."""
    return timestamp_literal(value or utc_now())


def counts_by_source(file_counts: DataFrame) -> DataFrame:
    """Long form of the per-file counts: one row per stage and file with at least one row."""
    stacked = file_counts.select(
        "file_id",
        "source_file",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in STAGES])
        ).alias("s"),
    )
    return stacked.select("s.stage", "file_id", "source_file", "s.rows").where(F.col("rows") > 0)


def source_quality_report(
    file_counts: DataFrame, run_id: str | Column, generated_at: dt.datetime | None = None
) -> DataFrame:
    """One quality record per input file with its five stage counts; ``run_id`` is a value or a
    column of ``file_counts``."""
    return file_counts.select(
        (run_id if isinstance(run_id, Column) else F.lit(run_id)).alias("run_id"),
        "file_id",
        F.col("source_file").alias("input_file"),
        F.col("raw").alias("rows_in_dataset"),
        F.col("valid").alias("valid_rows_before_dedup"),
        F.col("duplicate").alias("duplicate_rows_detected"),
        F.col("invalid").alias("invalid_rows_detected"),
        F.col("clean").alias("final_rows_after_cleaning"),
        F.lit("SUCCESS").alias("status"),
        _ts(generated_at).alias("generated_at_utc"),
    )


def output_locations(root: str, run_id: str) -> dict[str, str]:
    """Where a run's four datasets live."""
    root = root.rstrip("/")
    return {
        "processed": f"{root}/processed_csv/{run_id}",
        "clean": f"{root}/clean_data_csv/{run_id}",
        "duplicates": f"{root}/{REPORTS_FOLDER}/duplicate_rows_detected/{run_id}",
        "invalid": f"{root}/{REPORTS_FOLDER}/invalid_rows_detected/{run_id}",
    }


def run_summary(
    file_counts: DataFrame, run_id: str, root: str, generated_at: dt.datetime | None = None
) -> DataFrame:
    """The run's totals with status and output locations: one row, zeros when empty."""
    loc = output_locations(root, run_id)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return file_counts.agg(
        total("raw").alias("raw_rows"),
        total("valid").alias("valid_rows_before_dedup"),
        total("clean").alias("clean_rows"),
        total("invalid").alias("invalid_rows"),
        total("duplicate").alias("duplicate_rows"),
    ).select(
        F.lit(run_id).alias("run_id"),
        F.lit("success").alias("status"),
        "raw_rows",
        "valid_rows_before_dedup",
        "clean_rows",
        "invalid_rows",
        "duplicate_rows",
        F.lit(loc["processed"]).alias("output_processed_csv"),
        F.lit(loc["clean"]).alias("output_clean_csv"),
        F.lit(loc["duplicates"]).alias("report_duplicates_csv"),
        F.lit(loc["invalid"]).alias("report_invalid_rows_csv"),
        _ts(generated_at).alias("generated_at_utc"),
    )


def duplication_summary(summary: DataFrame, root: str) -> DataFrame:
    """The run's totals under the legacy report field names."""
    root = root.rstrip("/")
    return summary.select(
        "run_id",
        F.col("raw_rows").alias("rows_in_dataset"),
        F.col("duplicate_rows").alias("duplicate_rows_detected"),
        F.col("clean_rows").alias("final_rows_after_cleaning"),
        F.lit("SUCCESS").alias("status"),
        "generated_at_utc",
        F.lit(f"{root}/{REPORTS_FOLDER}/{PER_INPUT_FOLDER}").alias("per_input_summary_folder"),
        F.lit(f"{root}/{REPORTS_FOLDER}/{PER_INPUT_FLAT_FOLDER}").alias("per_input_summary_flat_folder"),
    )


EMPTY_INPUT_REASON = "No input rows found in data/input/*.csv"


def empty_input_report(
    selection: DataFrame, run_id: str, generated_at: dt.datetime | None = None
) -> DataFrame:
    """A failed summary of zeros when the input selection holds no file; no row otherwise."""
    zero = F.lit(0).cast("bigint")
    return (
        selection.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 0)
        .select(
            F.lit(run_id).alias("run_id"),
            F.lit("failed").alias("status"),
            F.lit(EMPTY_INPUT_REASON).alias("reason"),
            zero.alias("raw_rows"),
            zero.alias("clean_rows"),
            zero.alias("invalid_rows"),
            zero.alias("duplicate_rows"),
            _ts(generated_at).alias("generated_at_utc"),
        )
    )


def quality_by_arrival_day(file_counts: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Quality totals by the UTC date on which files with data lines arrived."""
    arrivals = landing_files.select("file_id", F.to_date("arrived_at").alias("arrival_date"))
    return (
        file_counts.join(arrivals, "file_id")
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("raw").alias("raw_rows"),
            F.sum("valid").alias("valid_rows"),
            F.sum("invalid").alias("invalid_rows"),
            F.sum("duplicate").alias("duplicate_rows"),
            F.sum("clean").alias("clean_rows"),
        )
    )


def null_profile(text_rows: DataFrame) -> DataFrame:
    """Per file and canonical column: line count, NULL values and blank values.

    A single aggregation computes all 40 conditional counts per file; the result is then
    unpivoted to 20 rows per file.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in CANONICAL_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
        aggs.append(F.count_if(trim_spaces(F.col(c)) == "").alias(f"_b_{c}"))
    per_file = text_rows.groupBy("file_id", "source_file").agg(*aggs)
    stacked = per_file.select(
        "file_id",
        "source_file",
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_n_{c}").alias("null_values"),
                        F.col(f"_b_{c}").alias("blank_values"),
                    )
                    for c in CANONICAL_COLUMNS
                ]
            )
        ).alias("p"),
    )
    return stacked.select(
        "file_id", "source_file", "p.column_name", "rows", "p.null_values", "p.blank_values"
    )


def invalid_rules_by_arrival_day(rule_counts: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per UTC arrival date and rule: files with at least one row breaking it, and those rows.

    A feed that starts breaking one rule shows up as a jump in that rule's daily rows.
    """
    arrivals = landing_files.select("file_id", F.to_date("arrived_at").alias("arrival_date"))
    return (
        rule_counts.join(arrivals, "file_id")
        .groupBy("arrival_date", "rule")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"))
    )
