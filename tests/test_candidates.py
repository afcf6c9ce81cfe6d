from orderwash.operators.candidates import split_by_keys


def test_rows_without_a_sought_key_are_told_apart_where_they_lie(spark, tmp_path):
    rows = spark.range(20000).selectExpr("id as line_no", "id % 5000 as file_id", "concat('k', id % 7) as order_id")
    rows.where("file_id % 50 = 0").select("file_id", "order_id").distinct().write.parquet(f"{tmp_path}/keys")
    keys = spark.read.parquet(f"{tmp_path}/keys")
    maybe, others = split_by_keys(rows, keys, ["file_id", "order_id"])
    assert maybe.join(keys, ["file_id", "order_id"], "left_semi").count() == 400
    assert maybe.count() < 420 and maybe.count() + others.count() == 20000
    assert others.join(keys, ["file_id", "order_id"], "left_semi").isEmpty()
    # Only the keys' hashes are dealt out by value; the rows stay in their partitions.
    assert others._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    assert others.rdd.getNumPartitions() == rows.rdd.getNumPartitions()
