"""Input selection for a run: an explicit list of paths, else a glob, else the default folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.operators.numbering import number_rows

DEFAULT_GLOB = "/landing/orders/web/*.csv"


def glob_to_regex(pattern: str) -> str:
    """Anchored regular expression for a glob.

    '*' and '?' stay within one folder level, '[abc]', '[a-z]' and '[^a]' stand for one character, and
    '{a,b}' for either text. A bracket that isn't closed stands for itself.
    """
    out = []
    for part in re.findall(r"\[\^?[^\]/]+\]|\{[^{}/]*\}|.", pattern, re.DOTALL):
        if len(part) > 1 and part[0] == "[":
            inner = part[1:-1].replace("\\", r"\\").replace("[", r"\[").replace("&", r"\&")
            out.append(f"(?!/)[{inner}]")
        elif len(part) > 1:
            out.append("(?:" + "|".join(glob_to_regex(p)[1:-2] for p in part[1:-1].split(",")) + ")")
        elif part == "*":
            out.append("[^/]*")
        elif part == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(part))
    return "^" + "".join(out) + r"\z"


def select_inputs(
    spark: SparkSession,
    landing_files: DataFrame,
    files: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """The run's input paths as (position, path).

    A colon-separated ``files`` list wins: blank entries are dropped, the others kept as given,
    in order, whether or not they exist. Else ``glob`` (or the default folder) is matched
    against the landed paths, case-sensitively; matches are sorted by code point, once each.
    """
    if files is not None and files.strip():
        entries = [e for e in files.strip().split(":") if e.strip()]
        return spark.createDataFrame(
            list(enumerate(entries, start=1)), "position int, path string"
        )
    pattern = glob.strip() if glob is not None and glob.strip() else DEFAULT_GLOB
    matched = landing_files.where(F.col("path").rlike(glob_to_regex(pattern))).select("path").distinct()
    return number_rows(matched, [F.col("path")]).select(F.col("position").cast("int").alias("position"), "path")
