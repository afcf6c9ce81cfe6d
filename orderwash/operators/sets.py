"""Set operations over frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(frames: list[DataFrame]) -> DataFrame | None:
    """UNION ALL by column name, filling columns a frame lacks with NULL; None for no frames.

    Columns are those of the first frame in order, then each later frame's new columns.
    """
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
