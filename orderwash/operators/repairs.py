"""Repair quarantined rows from their original text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwash.contract import CANONICAL_COLUMNS
from orderwash.functions.parsing import parse_double, parse_quantity

_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# Ways to write a date besides yyyy-MM-dd: the text's shape, and the pattern that reads its day.
DATE_SHAPES = [
    (r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\z", "yyyy-M-d"),
    (r"^([0-9]{2}/[0-9]{2}/[0-9]{4})\z", "MM/dd/yyyy"),
    (rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) {_TIME}\z", "yyyy-MM-dd"),
]


def repair_date(text: Column) -> Column:
    """A real day written in one of `DATE_SHAPES`, else NULL."""
    return F.coalesce(*[
        F.when(text.rlike(shape), F.try_to_date(F.regexp_extract(text, shape, 1), pattern)) for shape, pattern in DATE_SHAPES
    ])


def repair_percentage(text: Column) -> Column:
    """A number directly followed by '%', as hundredths."""
    return F.when(text.endswith("%"), parse_double(F.regexp_replace(text, r"%\z", "")) / 100)


def repair_quantity(text: Column) -> Column:
    """A quantity written with commas."""
    return parse_quantity(F.translate(text, ",", ""))


#: The columns that can be repaired, in canonical order, and how to read their trimmed text.
REPAIRS = {"order_date": repair_date, "ship_date": repair_date, "quantity": repair_quantity, "discount": repair_percentage}


def with_repairs(rows: DataFrame) -> DataFrame:
    """Fill the NULLs of typed rows from `written`, a struct with the trimmed text of `REPAIRS`' columns.

    `repaired` lists the columns whose value a repair supplied. Values that could be read stay.
    """
    found = {c: F.when(F.col(c).isNull(), repair(F.col(f"written.{c}"))) for c, repair in REPAIRS.items()}
    rows = rows.withColumn("_found", F.struct(*[value.alias(c) for c, value in found.items()]))
    repaired = F.array_compact(F.array(*[F.when(F.col(f"_found.{c}").isNotNull(), F.lit(c)) for c in REPAIRS]))
    values = [F.coalesce(c, f"_found.{c}").alias(c) if c in REPAIRS else F.col(c) for c in CANONICAL_COLUMNS]
    rest = [c for c in rows.columns if c not in (*CANONICAL_COLUMNS, "written", "_found", "repaired")]
    return rows.select(*rest, repaired.alias("repaired"), *values)
