"""The cleaning stages of one run, built once and shared by every output and report.

typed rows --is_valid--> valid rows --count by (file_id, key)--> groups
   |                          |-- rows of repeated keys ------> duplicate rows --> survivors --|
   |                          |-- rows of unique keys -----------------------------------------|-> clean rows
   |-> invalid rows

Validation comes before deduplication, so invalid rows never join a group; deduplication is
per file, so the same order in two files survives in both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.operators import dedup
from orderwash.operators.validate import annotate_validity

STAGES = ["raw", "valid", "invalid", "duplicate", "clean"]


@dataclass(frozen=True)
class CleaningStages:
    """Lazy stage frames over typed rows that carry an ``is_valid`` flag.

    Duplicates and clean rows read the typed rows more than once, so these should be a written table
    (see ``stage_typed``) where either is used.
    """

    annotated: DataFrame
    groups: DataFrame
    duplicates: DataFrame
    unique: DataFrame

    @classmethod
    def build(cls, typed: DataFrame) -> "CleaningStages":
        annotated = typed if "is_valid" in typed.columns else annotate_validity(typed)
        valid = annotated.where("is_valid").drop("is_valid")
        groups = dedup.key_groups(valid)
        return cls(annotated, groups, dedup.duplicate_rows(valid, groups), dedup.unique_rows(valid, groups))

    @property
    def typed(self) -> DataFrame:
        return self.annotated.drop("is_valid")

    @property
    def valid(self) -> DataFrame:
        return self.annotated.where("is_valid").drop("is_valid")

    @property
    def invalid(self) -> DataFrame:
        return self.annotated.where(~F.col("is_valid")).drop("is_valid")

    @property
    def clean(self) -> DataFrame:
        return dedup.dedup_by_key(self.unique, self.duplicates)

    @property
    def duplicate_keys(self) -> DataFrame:
        return dedup.duplicate_keys(self.groups)

    def file_counts(self) -> DataFrame:
        """One row per file with data lines: its raw, valid, invalid, duplicate and clean counts.

        One pass over the typed rows: they are counted per (file, business key) - all rows and
        valid rows - and those group counts are summed per file. A group's valid rows are its
        duplicates when there are two or more, and a group with any valid row leaves one clean
        row. Invalid rows with empty keys form one large group per file, which the partial
        aggregation collapses before the shuffle.
        """
        per_key = self.annotated.groupBy(*dedup.GROUP_COLUMNS).agg(
            F.count(F.lit(1)).alias("_n"), F.count_if("is_valid").alias("_v")
        )
        return per_key.groupBy("file_id", "source_file").agg(
            F.sum("_n").alias("raw"),
            F.sum("_v").alias("valid"),
            (F.sum("_n") - F.sum("_v")).alias("invalid"),
            F.sum(F.when(F.col("_v") > 1, F.col("_v")).otherwise(0)).alias("duplicate"),
            F.count_if(F.col("_v") > 0).alias("clean"),
        )
