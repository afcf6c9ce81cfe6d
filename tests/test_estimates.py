"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderwash import jobs
from orderwash.operators.stages import CleaningStages
from orderwash.operators.normalize import typed_orders
from orderwash.sources.tables import LandingTables


def _stages(spark, root):
    return CleaningStages.build(typed_orders(LandingTables.load(spark, root)))


def test_distinct_keys_within_five_percent(spark, sf001):
    exact = {r["file_id"]: r["clean"] for r in _stages(spark, sf001).file_counts().collect() if r["valid"] > 0}
    approx = {r["file_id"]: r["approx_keys"] for r in jobs.approx_distinct_keys_by_file(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(approx[f] - n) <= 0.05 * n


def test_distinct_customers_within_five_percent(spark, odd):
    clean = _stages(spark, odd).clean
    exact = {r["order_date"]: r["n"] for r in clean.groupBy("order_date").agg(F.countDistinct("customer_id").alias("n")).collect()}
    approx = {r["order_date"]: r["approx_customers"] for r in jobs.approx_distinct_customers_by_day(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    clean = _stages(spark, sf001).clean
    values: dict[int, list[float]] = {}
    for r in clean.select("file_id", "sales").collect():
        v = r["sales"]
        if v is not None and math.isfinite(v):
            values.setdefault(r["file_id"], []).append(v)
    got = {r["file_id"]: r for r in jobs.approx_sales_quantiles_by_file(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for f, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[f][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
