"""A watched folder whose files are added, rewritten and removed. All orders are made up."""

from __future__ import annotations

import datetime as dt
import os

from orderwash.plans.watch import FolderWatcher

HEADER = "order_id,order_date,ship_date,customer_id,product_id,sales,quantity,discount"


def test_each_poll_cleans_what_changed(spark, tmp_path):
    landing, time = tmp_path / "in", dt.datetime(2026, 3, 1)

    def put(name: str, *orders: str, at: int) -> None:
        path = landing / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join([HEADER, *(f"{x},2026-03-01,2026-03-02,C,P,5,1,0" for x in orders)]))
        os.utime(path, (at, at))

    def poll(number: int) -> tuple[str, list]:
        watcher = FolderWatcher(spark, str(landing), str(tmp_path / "out"))  # restarted each time
        decision = watcher.poll(number, time + dt.timedelta(days=number))
        rows = watcher.clean_rows().where(f"run_id = {number}").collect()
        assert all(r.processing_timestamp == time + dt.timedelta(days=number) for r in rows)
        return decision, sorted((r.path, r.order_id) for r in rows)

    put("a.csv", "x", "x", "y", at=1)
    put("sub 1%/b.csv", "z", at=2)
    assert poll(1) == ("baseline", [])
    assert poll(2) == ("skip", [])
    put("a.csv", "x", "x", "w", at=3)  # same size, later
    put("c.CSV", "no", at=3)
    assert poll(3) == ("process", [("/a.csv", "w"), ("/a.csv", "x")])
    put("sub 1%/n.csv", "n", at=4)
    (landing / "a.csv").unlink()
    assert poll(4) == ("process", [("/sub 1%/n.csv", "n")])
    (landing / "sub 1%" / "n.csv").unlink()
    assert poll(5) == ("process_all", [("/sub 1%/b.csv", "z")])
    watcher = FolderWatcher(spark, str(landing), str(tmp_path / "out"))
    watcher.run_pattern(f"{landing}/*.CSV", 100, time)
    assert [r.order_id for r in watcher.clean_rows().where("run_id = 100").collect()] == ["no"]
    (landing / "sub 1%" / "b.csv").unlink()
    assert poll(6) == ("process_all", [])
    assert poll(7) == ("baseline", [])
