"""Invariants of the cleaning stages, golden shapes built by hand, and plan checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderwash.contract import CANONICAL_COLUMNS, KEY_COLUMNS, NON_KEY_COLUMNS
from orderwash.operators import reports
from orderwash.operators.normalize import typed_orders
from orderwash.operators.stages import CleaningStages
from orderwash.sources.tables import SCHEMAS, LandingTables

TS = dt.datetime(2026, 3, 14, 7, 0, 0)


def _stages(spark, root):
    return CleaningStages.build(typed_orders(LandingTables.load(spark, root)))


def test_count_identities_per_file(spark, sf001):
    stages = _stages(spark, sf001)
    keys = stages.duplicate_keys.groupBy("file_id").agg(F.count(F.lit(1)).alias("keys"))
    counts = stages.file_counts().join(keys, "file_id", "left").fillna(0, ["keys"]).collect()
    assert counts
    for r in counts:
        assert r["raw"] == r["valid"] + r["invalid"]
        assert r["clean"] == r["valid"] - r["duplicate"] + r["keys"]
        assert r["duplicate"] == 0 or r["duplicate"] >= 2


def test_clean_keys_unique_and_run_totals_add_up(spark, sf001):
    stages = _stages(spark, sf001)
    assert stages.clean.groupBy("file_id", *KEY_COLUMNS).count().where("count > 1").count() == 0
    counts = stages.file_counts()
    total = reports.run_summary(counts, "r", "/out", TS).first()
    per_file = counts.agg(*[F.sum(c).alias(c) for c in ("raw", "valid", "invalid", "duplicate", "clean")]).first()
    assert total["raw_rows"] == per_file["raw"] and total["clean_rows"] == per_file["clean"]
    assert total["duplicate_rows"] == per_file["duplicate"] and total["invalid_rows"] == per_file["invalid"]


def test_unchanged_by_repartitioning(spark, odd):
    t = LandingTables.load(spark, odd)
    a = CleaningStages.build(typed_orders(t)).clean
    shuffled = LandingTables(spark, odd, order_rows=t.order_rows.repartition(7, "line_no"))
    b = CleaningStages.build(typed_orders(shuffled)).clean
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_aggregate_survivors_equal_window_survivors(spark, odd):
    stages = _stages(spark, odd)
    order = [F.col(c).asc_nulls_last() for c in NON_KEY_COLUMNS] + [F.col("line_no").asc()]
    w = Window.partitionBy("file_id", *KEY_COLUMNS).orderBy(*order)
    by_window = stages.valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    by_agg = stages.clean
    assert by_window.exceptAll(by_agg).count() == 0 and by_agg.exceptAll(by_window).count() == 0


def test_dedup_of_staged_rows_shuffles_once(spark, sf0001, tmp_path):
    from orderwash.operators.validate import annotate_validity

    path = str(tmp_path / "annotated")
    annotate_validity(typed_orders(LandingTables.load(spark, sf0001))).write.parquet(path)
    groups = CleaningStages.build(spark.read.parquet(path)).groups
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


# Hand-made files (invented values, made up for the test) in the shapes of three sample inputs.

def _order(i, oid="OR-1", cust="CU-1", prod="PR-1", date="2026-03-01", sales="10.5", qty="2", disc="0.1"):
    return dict(order_id=oid, order_date=date, ship_date="2026-03-03", ship_mode="Standard Class",
                customer_id=cust, customer_name="Ana", segment="Consumer", country="India", city="Pune",
                state="MH", postal_code="411001", region="West", product_id=prod, category="Office",
                sub_category="Paper", product_name="Notebook", sales=sales, quantity=qty, discount=disc,
                profit="1.0", line_no=i)


def _tables(spark, landing, orders=(), shorts=(), loose=()):
    lf = spark.createDataFrame(landing, SCHEMAS["landing_files"])
    o = spark.createDataFrame(
        [(k, r.pop("file_id"), r["line_no"], *[r[c] for c in CANONICAL_COLUMNS]) for k, r in enumerate(orders)],
        SCHEMAS["order_rows"],
    )
    s = spark.createDataFrame(list(shorts), SCHEMAS["short_rows"])
    lo = spark.createDataFrame(list(loose), SCHEMAS["loose_rows"])
    raw = spark.createDataFrame([], SCHEMAS["raw_lines"])
    return LandingTables(spark, None, landing_files=lf, order_rows=o, short_rows=s, loose_rows=lo, raw_lines=raw)


def _file(fid, name, header):
    return (fid, f"/in/{name}", name, "/in", header, 100, TS, TS, TS)


def test_golden_shapes(spark):
    full = ",".join(CANONICAL_COLUMNS)
    orders = [
        _order(2, oid="OR-1"), _order(3, oid="OR-2"), _order(4, oid="OR-3"), _order(5, oid="OR-3"),
        _order(6, oid="OR-4"), _order(7, oid="OR-5"), _order(8, oid="OR-6", sales="bad_sales"),
        _order(9, oid="OR-7", qty="-1"), _order(10, oid="OR-8", disc="1.5"), _order(11, oid="OR-9", date="2026-02-30"),
    ]
    for r in orders:
        r["file_id"] = 1
    shorts = [(100 + i, 2, i + 2, "1", "Ana", "10") for i in range(2)]
    shorts += [(200 + i, 2, i + 4, "2", "Bo", "20") for i in range(19)]
    shorts += [(300, 2, 23, "3", "Cy", "5"), (301, 2, 24, "4", "Di", "0"), (302, 2, 25, "5", "Ed", "7"),
               (303, 2, 26, "6", "Fa", "8"), (304, 2, 27, "7", "Gu", "abc"), (305, 2, 28, "8", "Ha", "-4")]
    loose = [(400, 3, 2, ["1", "2", "3"]), (401, 3, 3, ["1", "2", "3"]), (402, 3, 4, ["4", "5", "6"])]
    t = _tables(
        spark,
        [_file(1, "simple_demo_orders.csv", full), _file(2, "simple_demo_3col.csv", "id,name,amount"),
         _file(3, "ad_hoc_insert_test.csv", "x,y,z")],
        orders, shorts, loose,
    )
    got = {r["source_file"]: (r["raw"], r["valid"], r["duplicate"], r["invalid"], r["clean"])
           for r in CleaningStages.build(typed_orders(t)).file_counts().collect()}
    assert got == {
        "simple_demo_orders.csv": (10, 6, 2, 4, 5),
        "simple_demo_3col.csv": (27, 25, 21, 2, 6),
        "ad_hoc_insert_test.csv": (3, 0, 0, 3, 0),
    }


def test_lines_of_one_file_are_spread_before_grouping(spark, sf0001):
    """Without broadcasts, neither the join with file names nor the grouping keeps a file in one task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _stages(spark, sf0001).groups._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(file_id" in line]
    assert any("order_id" in line for line in exchanges)
    # What remains is the aggregation of one header per file.
    assert sum("order_id" not in line and "_part" not in line for line in exchanges) <= 1
