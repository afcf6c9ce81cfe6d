"""Trimming and typing: canonical text rows become typed order rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.contract import CANONICAL_COLUMNS, DATE_COLUMNS, MONEY_COLUMNS
from orderwash.functions.parsing import (
    parse_date,
    parse_double,
    parse_money,
    parse_quantity,
    trim_spaces,
)
from orderwash.operators.layouts import canonical_text, with_source_file
from orderwash.sources.tables import LandingTables

ROW_ID = ["file_id", "line_no"]


def trim_columns(text_rows: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces from the 20 text columns; other columns pass through."""
    return text_rows.select(
        *[trim_spaces(c).alias(c) if c in CANONICAL_COLUMNS else F.col(c) for c in text_rows.columns]
    )


def type_columns(trimmed: DataFrame) -> DataFrame:
    """Parse trimmed text: dates, money, quantity and discount; the other 14 columns stay text."""
    typed = {c: parse_date(c) for c in DATE_COLUMNS}
    typed.update({c: parse_money(c) for c in MONEY_COLUMNS})
    typed["quantity"] = parse_quantity("quantity")
    typed["discount"] = parse_double("discount")
    return trimmed.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in trimmed.columns]
    )


def typed_rows(text_rows: DataFrame) -> DataFrame:
    """Trim then type: one projection, so the whole step stays in one codegen stage."""
    return type_columns(trim_columns(text_rows))


def typed_orders(tables: LandingTables, written: Sequence[str] = ()) -> DataFrame:
    """Every data line of every landed file as file_id, line_no, source_file and 20 typed columns.

    If ``written`` names columns, a struct of that name holds their trimmed text.
    """
    text = trim_columns(canonical_text(
        tables.order_rows,
        tables.short_rows,
        tables.loose_rows,
        tables.raw_lines,
    ))
    if written:
        text = text.withColumn("written", F.struct(*written))
    return with_source_file(type_columns(text), tables.landing_files).select(
        *ROW_ID, "source_file", *CANONICAL_COLUMNS, *(["written"] if written else [])
    )
