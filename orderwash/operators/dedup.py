"""Deduplication by business key within each file, and analyses of the duplicate groups.

It takes two steps. Narrow keys are counted first, by a hash aggregation that combines rows before the
shuffle, so a hot key - one order repeated a million times in one file - never lands whole in one task.
Most keys are unique, and their rows pass untouched; only members of repeated groups are compared with
each other, again by an aggregation: the survivor is the least struct whose fields encode the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderwash.contract import CANONICAL_COLUMNS, KEY_COLUMNS, NON_KEY_COLUMNS

GROUP_COLUMNS = ["file_id", "source_file", *KEY_COLUMNS]
_ROW = ["file_id", "line_no", "source_file", *CANONICAL_COLUMNS]


def survivor_order() -> Column:
    """Struct that sorts rows in survivor order: the 16 non-key columns ascending, NULLs last,
    then line_no. Each value is preceded by its NULL flag (false sorts first), so NULLs go last.
    Strings compare by UTF-8 bytes, which is code point order; NaN sorts above every number."""
    fields = []
    for c in NON_KEY_COLUMNS:
        fields.append(F.col(c).isNull().alias(f"_null_{c}"))
        fields.append(F.col(c).alias(c))
    fields.append(F.col("line_no").alias("line_no"))
    return F.struct(*fields)


def key_groups(valid: DataFrame) -> DataFrame:
    """One row per (file_id, business key) of valid rows, with the number of its rows."""
    return valid.groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).alias("group_rows"))


def survivors(duplicates: DataFrame) -> DataFrame:
    """One row of each duplicate group, chosen by :func:`survivor_order`."""
    groups = duplicates.groupBy(*GROUP_COLUMNS).agg(F.min(survivor_order()).alias("_survivor"))
    cols = {c: F.col(c) for c in GROUP_COLUMNS}
    cols.update({c: F.col(f"_survivor.{c}") for c in NON_KEY_COLUMNS})
    cols["line_no"] = F.col("_survivor.line_no")
    return groups.select(*[cols[c].alias(c) for c in _ROW])


def dedup_by_key(unique: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Keep one valid row per file and business key: all rows with a unique key, and the survivors.

    ``unique`` and ``duplicates`` come from :func:`unique_rows` and :func:`duplicate_rows`.
    """
    return unique.select(*_ROW).union(survivors(duplicates))


def unique_rows(valid: DataFrame, groups: DataFrame) -> DataFrame:
    """Every valid row that shares its file and key with no other valid row."""
    repeated = duplicate_keys(groups).select("file_id", *KEY_COLUMNS)
    return valid.join(repeated, ["file_id", *KEY_COLUMNS], "left_anti").select(*_ROW)


def duplicate_keys(groups: DataFrame) -> DataFrame:
    """(file_id, business key) groups held by more than one valid row."""
    return groups.where(F.col("group_rows") > 1).select(*GROUP_COLUMNS, "group_rows")


def duplicate_rows(valid: DataFrame, groups: DataFrame) -> DataFrame:
    """Every valid row whose file and key is shared by another valid row, survivors included.

    An equi-join of the valid rows with the repeated keys. The key side is usually small and
    gets broadcast at run time by adaptive execution; when it is not, the skew-join rule splits
    a hot key's partition across tasks. Keys of valid rows are never NULL, so plain equality is
    exact.
    """
    keys = duplicate_keys(groups).select("file_id", *KEY_COLUMNS)
    return valid.join(keys, ["file_id", *KEY_COLUMNS], "left_semi").select(*_ROW)


def conflicting_duplicates(duplicates: DataFrame) -> DataFrame:
    """Duplicate groups whose rows disagree on the 16 non-key columns.

    Two aggregations: first per distinct version (key plus the 16 values; grouping treats NULL
    as equal to NULL and NaN as equal to NaN), then per key. Both combine map-side.
    """
    versions = duplicates.groupBy(*GROUP_COLUMNS, *NON_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(*GROUP_COLUMNS)
        .agg(F.sum("n").alias("group_rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def cross_file_repeats(clean: DataFrame) -> DataFrame:
    """Business keys that survive cleaning in at least two files, with those files ascending."""
    return (
        clean.groupBy(*KEY_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        )
        .where(F.col("file_count") >= 2)
    )


def _strip_white(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")


def _lower(c: Column) -> Column:
    """Lower case letter by letter. Java's rules for whole words make a final sigma of its own and add a
    dot to the lower case of a dotted capital I."""
    return F.lower(F.translate(c, "\u03a3\u0130", "\u03c3i"))


def key_case_collisions(valid: DataFrame) -> DataFrame:
    """Keys of one file that differ only in letter case or surrounding white space."""
    norm = valid.select(
        "file_id",
        "source_file",
        _lower(_strip_white("order_id")).alias("norm_order_id"),
        _lower(_strip_white("product_id")).alias("norm_product_id"),
        _lower(_strip_white("customer_id")).alias("norm_customer_id"),
        "order_date",
        "order_id",
        "product_id",
        "customer_id",
    )
    group = ["file_id", "source_file", "norm_order_id", "norm_product_id", "norm_customer_id", "order_date"]
    exact = norm.groupBy(*group, "order_id", "product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        exact.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def top_duplicate_groups(groups: DataFrame, k: int = 20) -> DataFrame:
    """The k largest duplicate groups, ranked from 1.

    orderBy + limit plans as a top-k per partition followed by one merge of at most k rows per
    partition, so no full sort of the groups happens.
    """
    order = [
        F.col("group_rows").desc(),
        F.col("file_id").asc(),
        F.col("order_id").asc(),
        F.col("product_id").asc(),
        F.col("order_date").asc(),
        F.col("customer_id").asc(),
    ]
    top = duplicate_keys(groups).orderBy(*order).limit(k)
    # The window below sees at most k rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "file_id",
        "source_file",
        *KEY_COLUMNS,
        "group_rows",
    )
