"""Clean order files as they arrive, with Structured Streaming.

There are two streams. One reads the landing folder itself: Spark's file source keeps the list of files
it has read in its checkpoint, so each path is taken once. The other reads a feed of arrivals
(landing_files rows), in which a path can return: a keyed state in Spark's state store remembers each path
and lets only its first version through. Either way the cost of a micro-batch doesn't grow with the
history, apart from listing the folder.

A micro-batch's files are cleaned exactly as a batch run does. Deduplication is per file, so nothing else
spans micro-batches.

Exactly once: Structured Streaming replays a failed batch with the same id, input and state; every output
of a batch is written to a folder named by that id with overwrite. So a replay rewrites the same results,
and a restart from the checkpoint neither repeats nor skips a file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

from orderwash.functions.names import slug
from orderwash.operators import reports
from orderwash.operators.layouts import with_file_values
from orderwash.operators.normalize import typed_orders
from orderwash.plans.runs import ROW_SCHEMA, STAMPED_SCHEMA, stage_typed, stamp_processing_time, typed_lines
from orderwash.session import path_exists, remove_own_folder
from orderwash.sinks.datasets import write_dataset
from orderwash.sources.csv_files import lines_in_place, numbered_lines, path_below
from orderwash.sources.tables import SCHEMAS, LandingTables

QUALITY_SCHEMA = (
    "file_id bigint, source_file string, rows_in_dataset bigint, valid_rows_before_dedup bigint, "
    "duplicate_rows_detected bigint, invalid_rows_detected bigint, final_rows_after_cleaning bigint"
)


def arrivals_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """landing_files rows dropped into ``folder`` as Parquet, read as a stream in file order."""
    return (
        spark.readStream.schema(SCHEMAS["landing_files"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@dataclass(frozen=True)
class IngestOutputs:
    """Folders of a streaming ingest; each dataset is partitioned by batch_id."""

    root: str

    def dataset(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.dataset("_checkpoint")

    def _read(self, spark: SparkSession, name: str, schema: StructType | str) -> DataFrame:
        if not path_exists(spark, self.dataset(name)):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(schema).parquet(self.dataset(name))
        names = schema.fieldNames() if isinstance(schema, StructType) else spark.createDataFrame([], schema).columns
        return df.select(*names)

    def clean(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "clean", STAMPED_SCHEMA)

    def clean_by_path(self, spark: SparkSession) -> DataFrame:
        """Clean rows of a folder's files, with each file's path below the folder."""
        return self._read(spark, "clean", StructType([StructField("path", StringType()), *STAMPED_SCHEMA.fields]))

    def invalid(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "invalid", ROW_SCHEMA)

    def duplicates(self, spark: SparkSession) -> DataFrame:
        schema = StructType(ROW_SCHEMA.fields + [StructField("source_slug", StringType())])
        df = self._read(spark, "duplicates", schema)
        return df.select(*ROW_SCHEMA.fieldNames())

    def quality(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "quality", QUALITY_SCHEMA)

    def totals(self, spark: SparkSession) -> DataFrame:
        """Running totals over everything streamed so far: one row."""
        q = self.quality(spark)

        def total(c: str):
            return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

        return q.agg(
            F.count(F.lit(1)).alias("files"),
            total("rows_in_dataset").alias("raw_rows"),
            total("valid_rows_before_dedup").alias("valid_rows"),
            total("invalid_rows_detected").alias("invalid_rows"),
            total("duplicate_rows_detected").alias("duplicate_rows"),
            total("final_rows_after_cleaning").alias("clean_rows"),
        )


def first_versions(arrivals: DataFrame) -> DataFrame:
    """The first version (path, file_id) of each path in a stream of arrivals.

    Within a micro-batch that is the earliest arrival, ties by file_id. The state store holds one small
    entry a path, spread over the shuffle partitions.
    """

    def first(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not state.exists:
            earliest = pd.concat(rows).sort_values(["arrived_at", "file_id"]).iloc[:1]
            state.update((int(earliest["file_id"].iloc[0]),))
            yield earliest[["path", "file_id"]]

    named = arrivals.select("path", "file_id", "arrived_at").groupBy("path")
    return named.applyInPandasWithState(first, "path string, file_id long", "file_id long", "append", GroupStateTimeout.NoTimeout)


def write_batch(
    spark: SparkSession,
    typed: DataFrame,
    out: IngestOutputs,
    batch_id: int,
    batch_ts: dt.datetime,
    tag: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Clean the typed rows of one micro-batch and write its outputs under ``batch_id``.

    ``tag`` adds columns to the rows of the three datasets."""
    part = f"batch_id={batch_id}"
    stages = stage_typed(spark, typed, out.dataset(f"_staging/{part}"))
    tag(stamp_processing_time(stages.clean, batch_ts)).write.mode("overwrite").parquet(out.dataset(f"clean/{part}"))
    tag(stages.invalid).write.mode("overwrite").parquet(out.dataset(f"invalid/{part}"))
    slugged = tag(stages.duplicates).withColumn("source_slug", slug(F.col("source_file")))
    write_dataset(slugged, out.dataset(f"duplicates/{part}"), "parquet", partition_by=["source_slug"])
    counts = stages.file_counts().select(
        "file_id",
        "source_file",
        F.col("raw").alias("rows_in_dataset"),
        F.col("valid").alias("valid_rows_before_dedup"),
        F.col("duplicate").alias("duplicate_rows_detected"),
        F.col("invalid").alias("invalid_rows_detected"),
        F.col("clean").alias("final_rows_after_cleaning"),
    )
    counts.write.mode("overwrite").parquet(out.dataset(f"quality/{part}"))


def process_arrivals(
    spark: SparkSession,
    tables: LandingTables,
    out: IngestOutputs,
    batch: DataFrame,
    batch_id: int,
    batch_ts: dt.datetime | None = None,
) -> None:
    """Clean the files of one micro-batch of :func:`first_versions`."""
    staging = out.dataset(f"_staging/batch_id={batch_id}")
    # Written first, as each further use would ask the state store again.
    batch.select("path", "file_id").write.mode("overwrite").parquet(f"{staging}/files")
    files = spark.read.schema("path string, file_id long").parquet(f"{staging}/files")
    arrived = tables.restrict_id_range(files).restrict_files(files)
    write_batch(spark, typed_orders(arrived), out, batch_id, batch_ts or reports.utc_now())
    remove_own_folder(spark, staging)


def process_lines(
    spark: SparkSession, folder: str, out: IngestOutputs, batch: DataFrame, batch_id: int, batch_ts: dt.datetime | None = None
) -> None:
    """Clean one micro-batch of new files below ``folder``, given as their lines."""
    staging = out.dataset(f"_staging/batch_id={batch_id}")
    lines = numbered_lines(batch, f"{staging}/lines").withColumn("file_id", F.xxhash64("file_path"))
    paths = lines.select("file_id", path_below(folder).alias("path")).distinct()
    write_batch(spark, typed_lines(lines), out, batch_id, batch_ts or reports.utc_now(), lambda rows: with_file_values(rows, paths))
    remove_own_folder(spark, staging)


def start_folder_ingest(
    spark: SparkSession, folder: str, out: IngestOutputs, files_per_batch: int = 1000, processing_time: str | None = None
) -> StreamingQuery:
    """Clean each CSV file that is dropped below ``folder``, once.

    Files at any depth count if their names end in '.csv' exactly, however old they are. A file that is
    written again under its path isn't new. Without ``processing_time``, the stream cleans what has landed
    and stops.
    """
    lines = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .text(folder)
    )
    return _start(lines_in_place(lines), lambda batch, batch_id: process_lines(spark, folder, out, batch, batch_id), out, processing_time)


def start_ingest(
    spark: SparkSession, arrivals: DataFrame, tables: LandingTables, out: IngestOutputs, processing_time: str | None = None
) -> StreamingQuery:
    """Clean the first version of each path in a stream of arrivals.

    Without ``processing_time``, the stream cleans what has landed and stops.
    """
    return _start(first_versions(arrivals), lambda batch, batch_id: process_arrivals(spark, tables, out, batch, batch_id), out, processing_time)


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], out: IngestOutputs, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", out.checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
