"""Lenient parsers for text values: bad input becomes NULL and never fails the job.

Each parser first checks the text against a strict pattern and only then casts, so Spark's own
cast leniency (surrounding white space, Java suffixes such as ``1d``) cannot let junk through.
The results do not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All end with \z: $ would also match before a final line break.
# A decimal number with an optional sign, fraction and exponent: '1', '-2.', '.5', '1e3'.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A decimal number or a special value: NaN, Inf, Infinity, any case, optionally signed.
_NUMBER = _DECIMAL + r"|^[+-]?(?i:nan|inf|infinity)\z"
# A plain decimal without exponent, the only shape a quantity may take.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# yyyy-MM-dd with exactly four, two and two digits.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def parse_date(c: Column | str) -> Column:
    """A real Gregorian day written exactly as yyyy-MM-dd, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_double(c: Column | str) -> Column:
    """A decimal number, or NaN / Inf / Infinity in any case with an optional sign, else NULL.

    The pattern admits exactly these shapes; Spark's cast then reads them, special values
    included, except a signed NaN, which is mapped to NaN first.
    """
    c = _col(c)
    text = F.when(F.lower(c).isin("-nan", "+nan"), F.lit("nan")).otherwise(c)
    return F.when(c.rlike(_NUMBER), text.try_cast("double"))


def parse_money(c: Column | str) -> Column:
    """Trim spaces, delete every '$' and ',', then read as in :func:`parse_double`."""
    return parse_double(F.translate(trim_spaces(c), "$,", ""))


def parse_quantity(c: Column | str) -> Column:
    """A plain decimal truncated toward zero to a 32-bit integer; NULL when out of range.

    Truncation works on the text: the integer digits are kept and the fraction dropped, so no
    floating-point rounding can push a value over a boundary.
    """
    c = _col(c)
    digits = F.regexp_extract(c, r"^[+-]?([0-9]*)", 1)
    magnitude = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))
    value = F.when(c.startswith("-"), -magnitude).otherwise(magnitude)
    in_range = value.between(_INT_MIN, _INT_MAX)
    return F.when(c.rlike(_PLAIN_DECIMAL) & in_range, value.cast("int"))


# One CSV field after a comma: a quoted field that ends at a comma or the end of the line, with
# doubled quotes inside, or any run of characters other than a comma. The possessive repeats never
# step back, so the depth of the matcher's stack doesn't grow with the field.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its fields, as an array of text.

    A trailing carriage return belongs to the line ending. Quoted fields lose their quotes and
    read doubled quotes as one. Empty fields, quoted or not, are NULL.
    """
    line = _col(line)
    line = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, 1 << 30), r'"\z', "")
        value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
        return F.nullif(value, F.lit(""))

    # Most lines hold no quote, and splitting these at their commas takes a fraction of the time.
    plain = F.transform(F.split(line, ","), lambda f: F.nullif(f, F.lit("")))
    return F.when(line.contains('"'), F.transform(raw, unquote)).otherwise(plain)
