"""Parsers and rules on hand-written odd values (made up for the test)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from orderwash.contract import broken_rules, is_valid
from orderwash.functions.names import slug
from orderwash.functions.parsing import csv_fields, parse_date, parse_double, parse_money, parse_quantity

MONEY = [
    ("$1,234.50", 1234.5), ("1e3", 1000.0), ("NaN", "nan"), ("-nan", "nan"), ("Infinity", math.inf),
    ("-inf", -math.inf), ("(5)", None), ("", None), ("  12 ", 12.0), ("oops", None), ("USD 40", None),
    ("12..5", None), ("n/a", None), ("1d", None), ("\t5", None), (".5", 0.5), ("5.", 5.0), (None, None),
    ("+nan", "nan"), ("+NaN", "nan"), ("5\r", None), ("5\n", None), ("nan\n", None),
]
QUANTITY = [
    ("0", 0), ("0.9", 0), ("2.0", 2), ("2.7", 2), ("+3", 3), ("1e2", None), ("1,000", None),
    ("2147483648", None), ("2147483647", 2147483647), ("-2147483648", -2147483648), ("-3", -3),
    ("-0.5", 0), (".7", 0), ("two", None), ("", None), ("00000000000000000000000005", 5),
    ("5\n", None), ("5\r", None),
]
DATES = [
    ("2026-02-30", None), ("2026-3-1", None), ("2026-03-01", dt.date(2026, 3, 1)),
    ("2026-03-01 10:00:00", None), ("03/01/2026", None), ("2024-02-29", dt.date(2024, 2, 29)), ("", None),
]


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("text,expected", MONEY)
def test_parse_money(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_money("s")).first()[0]
    assert _norm(got) == expected


@pytest.mark.parametrize("text,expected", QUANTITY)
def test_parse_quantity(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(parse_quantity("s")).first()[0] == expected


@pytest.mark.parametrize("text,expected", DATES)
def test_parse_date(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(parse_date("s")).first()[0] == expected


def test_discount_without_symbol_stripping(spark):
    rows = spark.createDataFrame([("10%",), (".2",), ("NaN",), ("1.0001",)], "s string")
    got = [_norm(r[0]) for r in rows.select(parse_double("s")).collect()]
    assert got == [None, 0.2, "nan", 1.0001]


def test_csv_fields(spark):
    lines = ['a,"b,c",,"say ""hi""",\r', ",x", ""]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "s string").select(csv_fields("s")).collect()]
    assert got == [["a", "b,c", None, 'say "hi"', None], [None, "x"], [None]]


def test_slug(spark):
    names = [("A.CSV", "A"), ("my file+1%.csv", "my_file_1_"), ("noext", "noext"), ("é.tar.gz", "__tar"), ("a.b-c_d.csv", "a_b-c_d")]
    df = spark.createDataFrame([(n,) for n, _ in names], "s string").select(slug("s"))
    assert [r[0] for r in df.collect()] == [s for _, s in names]


def test_rules_bounds_and_nan(spark):
    schema = "order_id string, order_date date, ship_date date, customer_id string, product_id string, sales double, quantity int, discount double"
    d = dt.date(2026, 1, 1)
    base = ("O", d, d, "C", "P", 0.0, 1, 0.0)
    cases = [
        (base, []),
        (("O", d, d, "C", "P", float("nan"), 1, 1.0), []),
        (("O", d, d, "C", "P", float("-inf"), 1, 0.0), ["sales"]),
        (("O", d, d, "C", "P", 1.0, 0, float("nan")), ["quantity", "discount"]),
        (("", None, d, "\t", None, None, None, -0.01), ["order_id", "order_date", "product_id", "sales", "quantity", "discount"]),
    ]
    df = spark.createDataFrame([c for c, _ in cases], schema).select(is_valid().alias("v"), broken_rules().alias("r"))
    for (_, reasons), row in zip(cases, df.collect()):
        assert row["r"] == reasons
        assert row["v"] == (not reasons)


def test_csv_fields_of_a_megabyte(spark):
    long, quotes = "x" * 1_000_000, '"' * 300_000
    line = f'a,"{long}",b,"{quotes.replace(chr(34), chr(34) * 2)}"'
    got = spark.createDataFrame([(line,)], "s string").select(csv_fields("s")).first()[0]
    assert got == ["a", long, "b", quotes]
