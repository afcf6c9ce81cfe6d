"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from orderwash.session import scratch_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows once and read them back: later steps neither repeat the work nor lose it
    with an executor. The files stay, as the caller's result may still read them."""
    spark = df.sparkSession
    path = scratch_folder(_with_folder(spark), purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _with_folder(spark: SparkSession) -> SparkSession:
    """A cluster names its shared folder in spark.checkpoint.dir; a purely local session may not."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderwash-"))
    return spark
