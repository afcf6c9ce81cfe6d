"""Validation against the order contract: split typed rows into valid and invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.contract import RULE_NAMES, broken_rules, is_valid, kept, rules


def annotate_validity(typed: DataFrame) -> DataFrame:
    """Add the boolean is_valid; it is never NULL, so valid and invalid partition the rows.

    The flag is produced by a one-element generator rather than a projection. Catalyst pushes
    a filter on a projected column down through the projection by inlining its expression,
    which here would re-run every parser of the typed row inside the filter; a filter on a
    generated column stays above the generator, so each row is parsed and checked once.
    """
    return typed.select("*", F.explode(F.array(is_valid())).alias("is_valid"))


def valid_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that keep every column rule."""
    return annotate_validity(typed).where("is_valid").drop("is_valid")


def invalid_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that break at least one rule, with their typed values and repeats kept."""
    return annotate_validity(typed).where(~F.col("is_valid")).drop("is_valid")


def invalid_reasons(typed: DataFrame) -> DataFrame:
    """Each invalid row with the names of the rules it breaks, in rule order."""
    return invalid_rows(typed).select(
        "file_id", "line_no", "source_file", broken_rules().alias("reasons")
    )


def rule_failure_counts(typed: DataFrame) -> DataFrame:
    """Per file and broken rule, the number of rows breaking it.

    One pass: each rule becomes a conditional count in a single partial aggregation, then the
    per-file counts are unpivoted, so no row is exploded before the shuffle.
    """
    counts = typed.groupBy("file_id", "source_file").agg(
        *[F.count_if(~kept(rule)).alias(name) for name, rule in rules()]
    )
    stacked = counts.select(
        "file_id",
        "source_file",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("rule"), F.col(name).alias("rows"))
                    for name in RULE_NAMES
                ]
            )
        ).alias("r"),
    )
    return stacked.select("file_id", "source_file", "r.rule", "r.rows").where(F.col("rows") > 0)
