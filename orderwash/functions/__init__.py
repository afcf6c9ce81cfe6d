"""Column expressions: all JVM-side built-ins, so they stay inside whole-stage codegen."""

from orderwash.functions.parsing import (
    csv_fields,
    parse_date,
    parse_double,
    parse_money,
    parse_quantity,
    trim_spaces,
)
from orderwash.functions.names import basename, slug, strip_extension

__all__ = [
    "basename",
    "csv_fields",
    "parse_date",
    "parse_double",
    "parse_money",
    "parse_quantity",
    "slug",
    "strip_extension",
    "trim_spaces",
]
