"""The order contract: canonical columns, their types, the business key and the validity rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The 20 business columns of an order line, in canonical order.
CANONICAL_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
]

# Business key: rows of one file sharing these values are duplicates.
KEY_COLUMNS = ["order_id", "product_id", "order_date", "customer_id"]

# The 16 columns outside the key, in canonical order; they rank duplicate survivors.
NON_KEY_COLUMNS = [c for c in CANONICAL_COLUMNS if c not in KEY_COLUMNS]

DATE_COLUMNS = ["order_date", "ship_date"]
MONEY_COLUMNS = ["sales", "profit"]

TYPED_TYPES = {c: StringType() for c in CANONICAL_COLUMNS}
TYPED_TYPES.update(
    order_date=DateType(),
    ship_date=DateType(),
    sales=DoubleType(),
    quantity=IntegerType(),
    discount=DoubleType(),
    profit=DoubleType(),
)

TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in CANONICAL_COLUMNS])
TYPED_SCHEMA = StructType([StructField(c, TYPED_TYPES[c]) for c in CANONICAL_COLUMNS])

# Values given to lines of 3-column id,name,amount files for the columns they lack.
SIMPLE_LAYOUT_DEFAULTS = {
    "order_date": "2026-03-14",
    "ship_date": "2026-03-16",
    "ship_mode": "Standard Class",
    "segment": "Consumer",
    "country": "India",
    "city": "DemoCity",
    "state": "DemoState",
    "postal_code": "000000",
    "region": "Demo",
    "category": "General",
    "sub_category": "General",
    "quantity": "1",
    "discount": "0",
    "profit": "0",
}
SIMPLE_LAYOUT_COLUMNS = ["id", "name", "amount"]


def _present(c: str) -> Column:
    # NULL != '' is NULL, which kept() reads as broken: one reference to the column.
    return F.col(c) != ""


RULE_NAMES = [
    "order_id",
    "order_date",
    "ship_date",
    "customer_id",
    "product_id",
    "sales",
    "quantity",
    "discount",
]


def rules() -> list[tuple[str, Column]]:
    """Validity rules in reporting order: name -> predicate that holds when the rule is kept.

    A NULL value makes its predicate NULL, and :func:`kept` reads NULL as broken, so each rule
    refers to its column once; that keeps the generated code small when Catalyst inlines the
    parsing expressions into a pushed-down filter.

    Spark orders NaN above every number, so a NaN sales passes ``>= 0`` and a NaN discount
    fails ``<= 1``; -Infinity sales fails.
    """
    return [
        ("order_id", _present("order_id")),
        ("order_date", F.col("order_date").isNotNull()),
        ("ship_date", F.col("ship_date").isNotNull()),
        ("customer_id", _present("customer_id")),
        ("product_id", _present("product_id")),
        ("sales", F.col("sales") >= 0),
        ("quantity", F.col("quantity") > 0),
        ("discount", F.col("discount").between(0, 1)),
    ]


def kept(rule: Column) -> Column:
    """A rule's predicate with NULL read as broken, so the result is never unknown."""
    return F.coalesce(rule, F.lit(False))


def is_valid() -> Column:
    """True when a typed row keeps every rule of the order contract; never NULL."""
    cond = F.lit(True)
    for _, rule in rules():
        cond = cond & kept(rule)
    return cond


def broken_rules() -> Column:
    """Array of the names of the rules a typed row breaks, in rule order."""
    return F.filter(
        F.array(*[F.when(~kept(rule), F.lit(name)) for name, rule in rules()]),
        lambda x: x.isNotNull(),
    )
