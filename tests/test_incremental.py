import datetime as dt

import pytest

from helpers import raw_exports
from viewtrail.plans.incremental import IncrementalIngest
from viewtrail.plans.ingest import ingest
from viewtrail.sources.raw import read_raw_exports


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batches_equal_full_ingest_and_rerun_adds_nothing(spark, data_dir, scratch):
    raw = read_raw_exports(spark, f"{data_dir}/sf0.001")
    full = ingest(raw, persist=False)
    inc = IncrementalIngest(spark, raw, f"{scratch}/inc")
    first_half = raw.exports.where("export_id % 2 = 0")
    inc.process(first_half, 0)
    inc.process(first_half, 1)
    log = inc.run(batches=3)
    assert log.count() == raw.exports.count()
    assert inc.run(batches=2).count() == raw.exports.count()
    for name, df in (("watch_history", full.watch_history), ("search_history", full.search_history),
                     ("comments", full.comments), ("subscriptions", full.subscriptions),
                     ("rejects", full.rejects)):
        assert _same(inc.table(name).select(*df.columns), df), name


def test_compaction_keeps_rows_and_bounds_disk_use(spark, scratch, monkeypatch):
    exports = [(i, f"a{i % 3}", dt.datetime(2021, 1, 1 + i)) for i in range(12)]
    element = '{"title": "Watched v", "titleUrl": "u%d", "time": "2021-01-01T00:00:00Z"}'
    raw = raw_exports(spark, exports=exports, watch=[(i, f"a{i % 3}", k, element % k) for i in range(12) for k in range(i + 1)])
    inc = IncrementalIngest(spark, raw, f"{scratch}/inc4")
    sizes = []
    for start in (0, 6):
        for i in range(start, start + 6, 2):
            inc.process(raw.exports.where(f"export_id IN ({i}, {i + 1})"), i)
        before = {name: inc.table(name) .collect() for name in ("watch_history", "rejects")}
        switch = inc.copies.switch
        monkeypatch.setattr(inc.copies, "switch", lambda: 1 / 0)  # a stop just before the new copy counts
        with pytest.raises(ZeroDivisionError):
            inc.compact()
        monkeypatch.setattr(inc.copies, "switch", switch)
        report = {r.table_name: r for r in inc.compact().collect()}
        for name, old in before.items():
            assert sorted(old) == sorted(inc.table(name).collect())
            assert report[name].row_count == len(old)
        assert all(r.files_after <= r.files_before and r.bytes_after <= r.bytes_before for r in report.values())
        assert report["watch_history"].files_after == 1
        sizes.append(report["watch_history"].bytes_after)
    assert sizes[1] < 2 * sizes[0]
    full = ingest(raw, persist=False)
    assert _same(inc.table("watch_history"), full.watch_history)
    assert inc.run(batches=2).count() == 12


def test_newer_empty_subscriptions_clear_the_account(spark, scratch):
    exports = [(1, "a", dt.datetime(2021, 1, 1)), (2, "b", dt.datetime(2021, 1, 1)), (3, "a", dt.datetime(2022, 1, 1))]
    header = "Channel Id,Channel Url,Channel Title\n"
    raw = raw_exports(spark, exports=exports, subs=[(1, "a", "s.csv", header + "c1,u,T\n"), (2, "b", "s.csv", header + "c2,u,T\n"),
                                                    (3, "a", "s.csv", header)])
    inc = IncrementalIngest(spark, raw, f"{scratch}/inc3")
    inc.process(raw.exports.where("export_id < 3"), 0)
    assert inc.table("subscriptions").count() == 2
    # A batch that stopped before its log line leaves rows that nobody reads.
    inc.table("subscriptions").write.parquet(f"{inc.folder()}/subscriptions/version=stopped")
    again = IncrementalIngest(spark, raw, f"{scratch}/inc3")
    again.process(raw.exports, 1)
    assert [r.account_id for r in again.table("subscriptions").collect()] == ["b"]


def test_logged_items_equal_the_export_inventory(spark, data_dir, scratch):
    from viewtrail.plans.exports import export_inventory

    raw = read_raw_exports(spark, f"{data_dir}/sf0.001")
    log = {r.export_id: r.items for r in IncrementalIngest(spark, raw, f"{scratch}/inc2")
           .run(batches=2).collect()}
    inv = {r.export_id: r.watch_elements + r.search_elements + r.comment_items + r.subscription_records
           for r in export_inventory(raw).collect()}
    assert log == inv
