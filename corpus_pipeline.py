"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, from Parquet in the cluster's shared folder:
documents that mostly repeat themselves go, then lines that many documents share, near copies and
test items; the rest is packed into sequences. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwash.llm.contamination import remove_leaks
from orderwash.llm.line_dedup import drop_repeated_lines
from orderwash.llm.near_duplicates import keep_one_of_each
from orderwash.llm.packing import packed_texts
from orderwash.llm.repetition import repetition_rules
from orderwash.llm.scratch import staged


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    found = repetition_rules(docs.withColumnRenamed("quality", "own_quality")).where("quality.kept").drop("quality")
    return found.withColumnRenamed("own_quality", "quality").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that three documents or more share from all but one of them."""
    counts = {"n_lines": "own_n_lines", "n_dropped": "own_n_dropped"}
    found = drop_repeated_lines(docs.withColumnsRenamed(counts)).drop(*counts)
    return found.withColumnsRenamed({own: name for name, own in counts.items()}).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs, threshold=80, width=5)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of test items out of the texts."""
    return remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2,048 words."""
    return packed_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
