"""File-level analyses: names, slugs, collisions, late arrivals, copies and rewrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderwash.contract import CANONICAL_COLUMNS, KEY_COLUMNS, NON_KEY_COLUMNS
from orderwash.functions.names import slug


def source_slug(landing_files: DataFrame) -> DataFrame:
    """Each file name with its folder-safe slug."""
    return landing_files.select(
        "file_id", F.col("name").alias("source_file"), slug(F.col("name")).alias("source_slug")
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Number of leading elements two arrays share."""
    n = F.least(F.size(a), F.size(b))
    same = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: a[i - 1] == b[i - 1])
    first_diff = F.array_position(same, F.lit(False))
    return F.when(n == 0, 0).when(first_diff == 0, n).otherwise(first_diff - 1)


def source_file_names(landing_files: DataFrame) -> DataFrame:
    """A report label per file: its name, or its path below the common parent of all folders
    that hold a file of that name.

    The longest common prefix of a set of segment lists equals that of its lexicographic
    minimum and maximum, so one partial aggregation per name finds it without collecting the
    folders.
    """
    segs = F.split(F.col("folder"), "/")
    per_name = landing_files.groupBy("name").agg(
        F.min(segs).alias("_lo"),
        F.max(segs).alias("_hi"),
        F.count_distinct("folder").alias("_folders"),
    )
    k = _common_prefix_length(F.col("_lo"), F.col("_hi"))
    per_name = per_name.select(
        "name",
        "_folders",
        k.alias("_k"),
        F.array_join(F.slice(F.col("_lo"), 1, F.greatest(k, F.lit(1))), "/").alias("_prefix"),
    )
    label = (
        F.when(F.col("_folders") <= 1, F.col("name"))
        .when(F.col("_k") == 0, F.col("path"))
        .otherwise(F.expr("substring(path, length(_prefix) + 2)"))
    )
    return landing_files.join(per_name, "name").select(
        "file_id", F.col("name").alias("source_file"), label.alias("label")
    )


def file_slug_collisions(landing_files: DataFrame) -> DataFrame:
    """Slugs produced by at least two distinct file names."""
    return (
        landing_files.groupBy(slug(F.col("name")).alias("source_slug"))
        .agg(
            F.sort_array(F.collect_set("name")).alias("names"),
            F.count(F.lit(1)).alias("files"),
        )
        .where(F.size("names") >= 2)
    )


def basename_collisions(landing_files: DataFrame) -> DataFrame:
    """File names used in at least two distinct folders."""
    return (
        landing_files.groupBy("name")
        .agg(
            F.sort_array(F.collect_set("folder")).alias("folders"),
            F.count(F.lit(1)).alias("files"),
        )
        .where(F.size("folders") >= 2)
    )


def late_arriving_files(landing_files: DataFrame, lag_seconds: float = 86400) -> DataFrame:
    """Files that became visible more than ``lag_seconds`` after their modification time."""
    lag = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.col("arrived_at")) / F.lit(1_000_000.0)
    return landing_files.select(
        "file_id", "path", "modified_at", "arrived_at", lag.alias("lag_seconds")
    ).where(F.col("lag_seconds") > lag_seconds)


def _line_token(c: str) -> Column:
    # Tag values so that NULL, '' and their position are told apart before hashing.
    return F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("S"), F.col(c)))


def file_copies(order_rows: DataFrame) -> DataFrame:
    """Groups of files whose data lines are equal as multisets.

    Each line is hashed twice (two independent 64-bit hashes of its 20 tagged values); a
    file's fingerprint is its line count and the two hash sums, which are order independent
    and count repeats. Files are grouped by fingerprint with partial aggregation, so no file's
    lines are ever collected or compared pairwise.
    """
    tokens = [_line_token(c) for c in CANONICAL_COLUMNS]
    lines = order_rows.select(
        "file_id",
        F.xxhash64(*tokens).cast("decimal(38,0)").alias("_h1"),
        F.xxhash64(F.lit("orderwash"), *tokens).cast("decimal(38,0)").alias("_h2"),
    )
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2")
    )
    return (
        prints.groupBy("lines", "_s1", "_s2")
        .agg(F.sort_array(F.collect_list("file_id")).alias("file_ids"))
        .where(F.size("file_ids") >= 2)
        .select(F.col("file_ids")[0].alias("first_file_id"), "file_ids", "lines")
    )


def version_pairs(landing_files: DataFrame) -> DataFrame:
    """Each file version with the version of the same path before it (by arrival, then id)."""
    w = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    return (
        landing_files.select("path", "file_id", F.lag("file_id").over(w).alias("old_file_id"))
        .where(F.col("old_file_id").isNotNull())
        .select("path", "old_file_id", F.col("file_id").alias("new_file_id"))
    )


def rewrite_changes(landing_files: DataFrame, clean: DataFrame) -> DataFrame:
    """Per rewritten path and version: business keys added, removed, changed and unchanged."""
    pairs = version_pairs(landing_files)
    payload = [*KEY_COLUMNS, *NON_KEY_COLUMNS]
    new = clean.join(pairs.select(F.col("new_file_id").alias("file_id")), "file_id").select(
        F.col("file_id").alias("new_file_id"), *[F.col(c).alias(f"n_{c}") for c in payload]
    )
    old = clean.join(
        pairs.select(F.col("old_file_id").alias("file_id"), F.col("new_file_id").alias("_o_new")),
        "file_id",
    ).select("_o_new", *[F.col(c).alias(f"o_{c}") for c in payload])
    # Each version has one predecessor and one successor at most, so neither join multiplies.
    cond = [F.col("new_file_id") == F.col("_o_new")] + [
        F.col(f"n_{c}") == F.col(f"o_{c}") for c in KEY_COLUMNS
    ]
    joined = new.join(old, cond, "full_outer")
    same = F.lit(True)
    for c in NON_KEY_COLUMNS:
        same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    both = F.col("n_order_id").isNotNull() & F.col("o_order_id").isNotNull()
    per_pair = joined.groupBy(F.coalesce("new_file_id", "_o_new").alias("new_file_id")).agg(
        F.count_if(F.col("o_order_id").isNull()).alias("keys_added"),
        F.count_if(F.col("n_order_id").isNull()).alias("keys_removed"),
        F.count_if(both & ~same).alias("keys_changed"),
        F.count_if(both & same).alias("keys_same"),
    )
    zero = F.lit(0).cast("bigint")
    return pairs.join(per_pair, "new_file_id", "left").select(
        "path",
        "old_file_id",
        "new_file_id",
        *[
            F.coalesce(c, zero).alias(c)
            for c in ["keys_added", "keys_removed", "keys_changed", "keys_same"]
        ],
    )


def path_version_history(landing_files: DataFrame, changes: DataFrame) -> DataFrame:
    """Per path that landed more than once: versions, first and last arrival, the longest gap
    between versions in seconds, and the clean keys its rewrites added, removed and changed."""
    w = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    gaps = landing_files.select(
        "path",
        "arrived_at",
        F.timestamp_diff("MICROSECOND", F.lag("arrived_at").over(w), F.col("arrived_at")).alias("_gap"),
    )
    per_path = gaps.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        (F.max("_gap") / F.lit(1_000_000.0)).alias("max_gap_seconds"),
    )
    churn = changes.groupBy("path").agg(
        F.sum("keys_added").alias("keys_added"),
        F.sum("keys_removed").alias("keys_removed"),
        F.sum("keys_changed").alias("keys_changed"),
    )
    return per_path.where(F.col("versions") >= 2).join(churn, "path", "left").select(
        "path",
        "versions",
        "first_arrival",
        "last_arrival",
        "max_gap_seconds",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("keys_added", "keys_removed", "keys_changed")],
    )
