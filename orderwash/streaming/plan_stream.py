"""The watcher's plan as a stream: poll listings in, one decision per poll out.

Each micro-batch holds whole polls. The manifest saved after the batch's last poll is written
as a table keyed by batch id and read back by the next batch, so it survives restarts; a
replayed batch reads the manifest of the batch before it and rewrites its own decisions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwash.plans import watcher
from orderwash.session import path_exists, remove_own_folder, written_numbers
from orderwash.sources.tables import SCHEMAS

MANIFEST_SCHEMA = "poll_id bigint, path string, modified_at timestamp_ntz, created_at timestamp_ntz, size_bytes bigint"
PLAN_SCHEMA = "poll_id bigint, decision string, files array<string>, removed array<string>"


def listings_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """file_snapshots rows dropped into ``folder`` as Parquet (whole polls per file), as a stream."""
    return (
        spark.readStream.schema(SCHEMAS["file_snapshots"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@dataclass(frozen=True)
class PlanStreamOutputs:
    root: str

    def dataset(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.dataset("_checkpoint")

    def decisions(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.dataset("decisions")):
            return spark.createDataFrame([], PLAN_SCHEMA)
        return spark.read.schema(PLAN_SCHEMA + ", batch_id bigint").parquet(self.dataset("decisions")).drop("batch_id")


def plan_batch(spark: SparkSession, out: PlanStreamOutputs, batch: DataFrame, batch_id: int) -> None:
    """Decide every poll of one micro-batch against the manifest saved before it."""
    manifest_path = out.dataset("manifest")
    # The newest manifest saved before this batch; one without rows is the manifest of an empty folder.
    saved = [n for n in written_numbers(spark, manifest_path, "batch_id=") if n < batch_id]
    prior = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{manifest_path}/batch_id={saved[-1]}") if saved else None
    batch.write.mode("overwrite").parquet(out.dataset(f"_staging/batch_id={batch_id}"))
    polls = spark.read.parquet(out.dataset(f"_staging/batch_id={batch_id}"))
    decisions = watcher.plan_decisions(polls, prior)
    decisions.write.mode("overwrite").parquet(out.dataset(f"decisions/batch_id={batch_id}"))
    last_poll = polls.select(F.max("poll_id")).scalar()  # scalar subquery
    listing = watcher.listings(polls).where(F.col("poll_id") == last_poll)
    listing.write.mode("overwrite").parquet(f"{manifest_path}/batch_id={batch_id}")
    remove_own_folder(spark, out.dataset(f"_staging/batch_id={batch_id}"))


def start_plan_stream(
    spark: SparkSession, listings: DataFrame, out: PlanStreamOutputs, available_now: bool = True
) -> StreamingQuery:
    writer = listings.writeStream.foreachBatch(
        lambda batch, batch_id: plan_batch(spark, out, batch, batch_id)
    ).option("checkpointLocation", out.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
