"""Find the rows that have one of some keys without moving the other rows.

A join of two large tables moves all rows of both. Where few rows find a partner, most of that is in vain:
the keys' hashes are small enough for every task to hold, so each row is checked where it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With more keys, their hashes (some 5 bytes each) are too much for every task, and a join has to do.
MOST_KEYS = 20_000_000
KEYS_PER_GROUP = 64


def split_by_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that may equal one of ``keys`` in ``columns``, and the others, which surely don't.

    The first part holds every row with such a key and, as hashes can be equal, a few more; a join with the
    keys settles these. ``keys`` is read twice, so it should be a written table.
    """
    count = keys.count()
    if count > MOST_KEYS:
        return rows, rows.limit(0)
    group = F.pmod(F.xxhash64(*columns), F.lit(count // KEYS_PER_GROUP + 1)).alias("_group")
    hashes = keys.select(group, F.hash(*columns).alias("_hash")).groupBy("_group").agg(F.collect_set("_hash").alias("_hashes"))
    checked = rows.select("*", group).join(F.broadcast(hashes), "_group", "left")
    found = F.coalesce(F.array_contains("_hashes", F.hash(*columns)), F.lit(False))
    return checked.where(found).select(*rows.columns), checked.where(~found).select(*rows.columns)
