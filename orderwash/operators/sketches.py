"""Estimates from mergeable sketches: HyperLogLog++ distinct counts and quantile summaries.

Both aggregate partially on every partition and merge small sketches in the shuffle, so a
file or a day that holds a third of all rows costs no more than its partial sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.contract import KEY_COLUMNS

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_keys_by_file(valid: DataFrame) -> DataFrame:
    key = F.struct(*KEY_COLUMNS)
    return valid.groupBy("file_id", "source_file").agg(
        F.approx_count_distinct(F.xxhash64(key), DISTINCT_RSD).cast("double").alias("approx_keys")
    )


def approx_sales_quantiles_by_file(clean: DataFrame) -> DataFrame:
    finite = clean.where(
        F.col("sales").isNotNull() & ~F.isnan("sales") & (F.abs("sales") != float("inf"))
    )
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return finite.groupBy("file_id", "source_file").agg(q.alias("_q")).select(
        "file_id",
        "source_file",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_customers_by_day(clean: DataFrame) -> DataFrame:
    return clean.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers")
    )
