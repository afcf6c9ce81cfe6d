"""CSV files of many shapes, read under their own headers. All values are made up."""

from __future__ import annotations

import datetime as dt
import re
import time

from orderwash.plans.runs import clean_csv_files
from orderwash.sources.inputs import glob_to_regex, select_inputs

ORDER = '{o},2026-03-01,2026-03-02,,C1,"Ana, B",,,,,,,P1,,,"say ""hi""",5,2,0,1'
HEADER = "order_id,order_date,ship_date,ship_mode,customer_id,customer_name,segment,country,city,state,postal_code,region,product_id,category,sub_category,product_name,sales,quantity,discount,profit"


def test_run_over_a_list_of_files(spark, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text(f"{HEADER}\n{ORDER.format(o=name)}\n{ORDER.format(o=name)}\n")
    chosen = [f"{tmp_path}/{name}.csv" for name in "ac"]
    out = clean_csv_files(spark, chosen, str(tmp_path / "out"), "1", dt.datetime(2026, 4, 1), fmt="parquet")
    assert sorted(r.order_id for r in out.read_clean(spark).collect()) == ["a", "c"]


def test_input_selection(spark):
    paths = [f"/in/{'web' if k % 2 else 'pos'}/f{k}.csv" for k in range(40)] * 2 + ["/in/web/F[1].csv", "/in/web/f1.csv\n"]
    landed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(5)
    found = select_inputs(spark, landed, None, "/in/{web,shop}/f[0-3]*.csv").collect()
    wanted = sorted({p for p in paths if re.fullmatch(r"/in/web/f[0-3][0-9]*\.csv", p)})
    assert sorted(map(tuple, found)) == list(enumerate(wanted, start=1))
    match = lambda glob, path: bool(re.search(glob_to_regex(glob).replace(r"\z", r"\Z"), path))
    assert match("a[^b]?", "acd") and not match("a[^b]?", "abd") and not match("a[^b]", "a/") and match("a[b", "a[b")


def test_key_case_follows_single_letters(spark):
    from orderwash.operators.dedup import _lower

    rows = spark.createDataFrame([("ΟΔΟΣ",), ("İX",)], "t string").select(_lower("t")).collect()
    assert [r[0] for r in rows] == ["οδοσ", "ix"]
