"""Layouts: classify file headers and bring every layout to the 20 canonical text columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwash.contract import CANONICAL_COLUMNS, SIMPLE_LAYOUT_DEFAULTS
from orderwash.functions.parsing import csv_fields, trim_spaces

UNKNOWN_SOURCE = "unknown.csv"


def _canonical_array() -> Column:
    return F.array(*[F.lit(c) for c in CANONICAL_COLUMNS])


def header_names(header: Column) -> Column:
    """Header split on commas, each name trimmed of spaces and lower-cased."""
    return F.transform(F.split(header, ","), lambda n: F.lower(trim_spaces(n)))


def header_layouts(landing_files: DataFrame) -> DataFrame:
    """One row per file version: its layout and, for order files, missing and extra columns.

    layout is 'none' for a file without a header, 'orders' when the header names order_id,
    'simple' for id,name,amount headers without order_id, and 'other' for the rest.
    """
    names = header_names(F.col("header"))

    def has(n: str) -> Column:
        return F.array_contains(names, n)

    is_orders = F.col("header").isNotNull() & has("order_id")
    layout = (
        F.when(F.col("header").isNull(), "none")
        .when(has("order_id"), "orders")
        .when(has("id") & has("name") & has("amount"), "simple")
        .otherwise("other")
    )
    missing = F.filter(_canonical_array(), lambda c: ~F.array_contains(names, c))
    extra = F.filter(names, lambda n: ~F.array_contains(_canonical_array(), n))
    return landing_files.select(
        "file_id",
        F.col("name").alias("source_file"),
        layout.alias("layout"),
        F.when(is_orders, missing).alias("missing_columns"),
        F.when(is_orders, extra).alias("extra_columns"),
    )


def with_file_values(lines: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Join data lines with a few values of their file, which each task gets for all files, so no line moves."""
    return lines.join(F.broadcast(files), "file_id", how)


def with_source_file(rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Tag rows with their file's name; rows of unknown files get 'unknown.csv'."""
    names = landing_files.select("file_id", F.col("name").alias("_name"))
    source = F.coalesce(F.col("_name"), F.lit(UNKNOWN_SOURCE))
    return with_file_values(rows, names, "left").withColumn("source_file", source).drop("_name")


def _text_frame(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """file_id, line_no and the 20 canonical columns as text, from column expressions."""
    return df.select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        *[values.get(c, F.lit(None)).cast("string").alias(c) for c in CANONICAL_COLUMNS],
    )


def order_text(order_rows: DataFrame) -> DataFrame:
    """Lines of order-layout files, values as stored."""
    return _text_frame(order_rows, {c: F.col(c) for c in CANONICAL_COLUMNS})


def adapt_simple_layout(short_rows: DataFrame) -> DataFrame:
    """Map id,name,amount lines to the canonical text columns with fixed defaults."""
    tid, tname = trim_spaces(F.col("id")), trim_spaces(F.col("name"))
    values = {c: F.lit(v) for c, v in SIMPLE_LAYOUT_DEFAULTS.items()}
    values.update(
        order_id=tid,
        customer_id=F.concat(F.lit("CUST-"), tid),
        product_id=F.concat(F.lit("PROD-"), tid),
        customer_name=tname,
        product_name=F.concat(F.lit("Item-"), tname),
        sales=trim_spaces(F.col("amount")),
    )
    return _text_frame(short_rows, values)


def loose_text(loose_rows: DataFrame) -> DataFrame:
    """Lines of files whose header names no canonical column: all 20 values NULL."""
    return _text_frame(loose_rows, {})


def parse_raw_lines(raw_lines: DataFrame) -> DataFrame:
    """Split plain CSV lines into canonical text columns under each file's own header.

    Line 1 of each file is its header. Header names bind to canonical columns ignoring case,
    so reordered and upper-case headers read correctly. The header positions are worked out
    once per file (a small aggregate) and joined to the data lines; no line is re-read.
    """
    names = (
        raw_lines.where(F.col("line_no") == 1)
        .groupBy("file_id")
        .agg(F.min("text").alias("header"))
        .select(
            "file_id",
            F.transform(csv_fields(F.col("header")), lambda n: F.lower(trim_spaces(n))).alias("_names"),
        )
    )
    lines = raw_lines.where((F.col("line_no") > 1) & ~blank_line(F.col("text")))
    return order_text(named_fields(lines, names, CANONICAL_COLUMNS))


def blank_line(text: Column) -> Column:
    """True for a line that holds nothing but its line ending."""
    return text.isin("", "\r")


def named_fields(lines: DataFrame, names: DataFrame, columns: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """Split CSV lines (file_id, line_no, text) into ``columns``, found by their place among the
    file's header names (file_id, _names). A column the header lacks is NULL. ``keep`` names further
    columns of ``names`` to add."""
    positions = [F.array_position("_names", F.lit(c)).cast("int").alias(f"_pos_{c}") for c in columns]
    fields = lines.select("file_id", "line_no", csv_fields(F.col("text")).alias("_fields"))

    def field(c: str) -> Column:
        pos = F.col(f"_pos_{c}")
        return F.when((pos > 0) & (pos <= F.size("_fields")), F.element_at("_fields", pos)).alias(c)

    joined = with_file_values(fields, names.select("file_id", *keep, *positions))
    return joined.select("file_id", "line_no", *keep, *[field(c) for c in columns])


def csv_headers(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per file of whole CSV lines (file_id, line_no, text): where its header stands (_at) and what it
    names (_names). The first line that isn't blank is the header. ``keep`` names columns of the lines
    that are equal throughout a file, to add.

    The names come from a one-element generator, so they are worked out once, not for each column sought.
    """
    filled = lines.where(~blank_line(F.col("text")))
    first = filled.groupBy("file_id").agg(F.min("line_no").alias("_at"))
    found = with_file_values(filled, first).where("line_no = _at").groupBy("file_id", "_at", *keep).agg(F.min("text").alias("_header"))
    names = F.transform(csv_fields("_header"), lambda n: F.lower(trim_spaces(n)))
    return found.select("file_id", "_at", *keep, F.explode(F.array(names)).alias("_names"))


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The lines below each file's header that aren't blank, with the columns of ``headers`` but the names."""
    filled = lines.where(~blank_line(F.col("text"))).select("file_id", "line_no", "text")
    return with_file_values(filled, headers.drop("_names")).where("line_no > _at")


def csv_text(lines: DataFrame) -> DataFrame:
    """Lines of whole CSV files (file_id, line_no, text) as canonical text columns.

    Files of the simple layout are mapped to the order layout; all others bind their columns by name.
    """
    files = csv_headers(lines)

    def has(n: str) -> Column:
        return F.coalesce(F.array_contains("_names", n), F.lit(False))

    simple = ~has("order_id") & has("id") & has("name") & has("amount")
    data = data_lines(lines, files.withColumn("_simple", simple))
    orders = named_fields(data.where("not _simple"), files, CANONICAL_COLUMNS)
    shorts = named_fields(data.where("_simple"), files, ["id", "name", "amount"])
    return order_text(orders).unionByName(adapt_simple_layout(shorts))


def canonical_text(
    order_rows: DataFrame,
    short_rows: DataFrame,
    loose_rows: DataFrame,
    raw_lines: DataFrame,
) -> DataFrame:
    """Every data line of every layout as file_id, line_no and 20 untrimmed text columns."""
    parts = [
        order_text(order_rows),
        parse_raw_lines(raw_lines),
        adapt_simple_layout(short_rows),
        loose_text(loose_rows),
    ]
    return reduce(DataFrame.unionByName, parts)


def conform_schema(order_rows: DataFrame, loose_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Rows of any header as exactly the 20 canonical text columns plus source_file."""
    rows = order_text(order_rows).unionByName(loose_text(loose_rows))
    return with_source_file(rows, landing_files).select(
        "file_id", "line_no", "source_file", *CANONICAL_COLUMNS
    )
