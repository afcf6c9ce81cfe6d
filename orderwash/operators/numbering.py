"""Row numbers in a given order, for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.session import scratch_folder


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the row's number from 1 in the given order as the column `name`.

    The rows are dealt out by ranges of the order and sorted within each range, so no task sees them
    all. They are written once with their place in the range; the sizes of the earlier ranges, one number
    for each, then give the place in the whole table. Rows that tie in `order` are numbered in any order,
    and a range holds all that tie, so the order should tell rows apart.
    """
    spark, row = df.sparkSession, F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = sorted_rows.select(row, F.spark_partition_id().alias("range"), place.alias("place"))
    folder = scratch_folder(spark, "numbered")
    placed.write.parquet(folder)
    placed = spark.read.schema(placed.schema).parquet(folder)

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row for each range, so as many as there are shuffle partitions.
    numbered = placed.join(F.broadcast(ranges), "range")
    return numbered.select("row.*", (F.col("before") + F.col("place") + 1).alias(name))
