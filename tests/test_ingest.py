"""Files dropped into a folder are cleaned once each, across restarts. All orders are made up."""

from __future__ import annotations

import os

from orderwash.streaming.ingest import IngestOutputs, first_versions, start_folder_ingest

HEADER = "order_id,order_date,ship_date,customer_id,product_id,sales,quantity,discount"


def drop(path, *orders: str, old: bool = False) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *(f"{x},2026-03-01,2026-03-02,C,P,5,1,0" for x in orders)]))
    if old:
        os.utime(path, (1, 1))


def test_each_file_is_cleaned_once(spark, tmp_path):
    landing, out = tmp_path / "in", IngestOutputs(str(tmp_path / "out"))
    expected = set()

    def poll(*new: tuple[str, str]) -> None:
        expected.update(new)
        start_folder_ingest(spark, str(landing), out).awaitTermination()
        assert sorted((r.path, r.order_id) for r in out.clean_by_path(spark).collect()) == sorted(expected)

    drop(landing / "a 1%+.csv", "x", "x", "y")
    drop(landing / "deep" / "er" / "b.csv", "x", old=True)
    drop(landing / "c.CSV", "no")
    (landing / "empty.csv").touch()
    poll(("/a 1%+.csv", "x"), ("/a 1%+.csv", "y"), ("/deep/er/b.csv", "x"))
    drop(landing / "a 1%+.csv", "rewritten")
    drop(landing / "empty.csv", "late")
    drop(landing / "d.csv", "z", old=True)
    poll(("/d.csv", "z"))
    poll()
    assert out.totals(spark).first().duplicate_rows == 2


def test_first_versions_are_remembered(spark, tmp_path):
    schema = "path string, file_id long, arrived_at timestamp_ntz"
    feed, found = str(tmp_path / "feed"), []
    for rows in ([("a", 3, 5), ("a", 2, 5), ("b", 1, 9)], [("a", 4, 1), ("c", 5, 1)], [("b", 6, 1)]):
        seconds = spark.createDataFrame(rows, "path string, file_id long, s long").selectExpr("path", "file_id", "cast(timestamp_seconds(s) as timestamp_ntz) as arrived_at")
        seconds.coalesce(1).write.mode("append").parquet(feed)
        stream = first_versions(spark.readStream.schema(schema).parquet(feed))
        query = stream.writeStream.foreachBatch(lambda batch, _: found.extend(map(tuple, batch.collect())))
        query.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    assert sorted(found) == [("a", 2), ("b", 1), ("c", 5)]
