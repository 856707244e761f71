"""Exports delivered as files, and the removal of accounts from stored tables."""

import datetime as dt
import json
from pathlib import Path

import pytest

from helpers import raw_exports, rows
from viewtrail import schemas
from viewtrail.plans import store
from viewtrail.sources.folders import array_elements

# Made-up exports for the test, some of them deliberately broken.
EXPORTS = [(1, "a", dt.datetime(2021, 1, 1)), (2, "b", dt.datetime(2021, 1, 2)), (3, "a", dt.datetime(2021, 1, 3))]
PAGE = '<ul><li><a href="v/a?lc=%d">comment</a> on <a href="v/a">a video</a> at 2020-05-14 09:05:00<br>Text</li></ul>'
SUBSCRIPTIONS = "Channel Id,Channel Url,Channel Title\nc%d,c/1,One\n"


def watched(n):
    return json.dumps({"title": f"Watched v{n}", "titleUrl": f"u{n}", "time": "2021-01-01T00:00:00Z"})


def searched(n):
    return json.dumps({"title": f"Searched for q{n}", "titleUrl": f"s{n}", "time": "2021-01-01T00:00:00Z"}, indent=1)


WATCH = {1: [watched(1), '"text"', "5", "null"], 2: [watched(2)], 3: [watched(1), watched(3)]}
SEARCH = {1: [searched(1)], 2: [searched(2), '"' + searched(3).replace("\n", "").replace('"', '\\"') + '"'], 3: []}


def deliver(root, broken=None):
    for export_id, _, _ in EXPORTS:
        files = {"history/watch-history.json": "[" + ",".join(WATCH[export_id]) + "]",
                 "history/search-history.json": " [\n" + " ,\n".join(SEARCH[export_id]) + "]\n",
                 "my-comments/my-comments.html": PAGE % export_id, "subscriptions/subscriptions.csv": SUBSCRIPTIONS % export_id}
        for name, text in files.items():
            path = Path(root) / str(export_id) / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text((broken or {}).get((export_id, name), text), encoding="utf-8")


def as_tables(spark):
    accounts = {e: a for e, a, _ in EXPORTS}
    return raw_exports(
        spark, exports=EXPORTS, watch=[(e, accounts[e], i, t) for e, own in WATCH.items() for i, t in enumerate(own)],
        search=[(e, accounts[e], i, t) for e, own in SEARCH.items() for i, t in enumerate(own)],
        pages=[(e, a, "p", (PAGE % e).encode()) for e, a in accounts.items()],
        subs=[(e, a, "s", SUBSCRIPTIONS % e) for e, a in accounts.items()], lengths=[("u1", 60)])


def contents(stored):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in stored.items()}


def test_elements_are_cut_out_unchanged():
    assert array_elements(' [1, {"a": [2, "],"]} ,\n"x"] ') == ["1", '{"a": [2, "],"]}', '"x"']
    assert array_elements("[]") == array_elements(" [ ] ") == []
    for broken in ("", "{}", "[1", "[1,]", "[1] 2", "[1 2]", "[{'a': 1}]", "[NaN]", '["a\nb"]', "[" * 100_000):
        assert array_elements(broken) is None


def test_folders_equal_tables_and_broken_files_are_set_aside(spark, scratch):
    raw = as_tables(spark)
    deliver(f"{scratch}/in")
    summary = store.ingest_folders(spark, f"{scratch}/in", raw.exports, raw.video_lengths, f"{scratch}/out")
    folder = store.TableCopies(spark, f"{scratch}/out").current()
    expected = contents(store.store_ingest(raw, f"{scratch}/tables"))
    assert contents(store._read_stored(spark, folder)) == expected
    assert sorted((*r, 0) for r in expected["ingest_summary"]) == sorted(map(tuple, summary.collect()))

    deliver(f"{scratch}/in", {(1, "history/watch-history.json"): "[" + watched(1)[:-5] + "]",
                              (2, "history/watch-history.json"): "[", (2, "subscriptions/subscriptions.csv"): '"'})
    summary = store.ingest_folders(spark, f"{scratch}/in", raw.exports, raw.video_lengths, f"{scratch}/out")
    got = {(r.account_id, r.table_name): tuple(r)[2:] for r in summary.collect()}
    assert got["a", "watch_history"] == (2, 2, 0, 0, 1)
    assert got["b", "watch_history"] == (0, 0, 0, 0, 1)
    assert got["b", "search_history"] == (2, 1, 1, 0, 0)
    stored = store._read_stored(spark, store.TableCopies(spark, f"{scratch}/out").current())
    assert rows(stored["rejects"].where("reason = 'bad_file'"), "table_name", "export_id", "pos") == [
        ("watch_history", 1, None), ("watch_history", 2, None)]


def test_erased_accounts_leave_no_row_in_any_copy(spark, scratch, monkeypatch):
    raw, root = as_tables(spark), f"{scratch}/store"
    store.store_ingest(raw, root)
    before = contents(store.store_ingest(raw, root))  # now both copies hold rows
    copies = store.TableCopies

    def stop(self, names):
        raise RuntimeError("stopped")

    monkeypatch.setattr(copies, "empty_spare", stop)
    with pytest.raises(RuntimeError):
        store.erase_accounts(spark, root, ["a", "a", "unknown"])
    assert contents(store._read_stored(spark, copies(spark, root).current()))["watch_history"]
    monkeypatch.undo()
    again = store.erase_accounts(spark, root, ["a", "a", "unknown"])
    assert [(r.table_name, r.erased) for r in again.collect()] == [(n, 0) for n in store.STORED[:5]]
    left = contents(store._read_stored(spark, copies(spark, root).current()))
    assert left == {name: [r for r in own if "a" not in r] for name, own in before.items()}
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").format("binaryFile").load(root)
    assert files.count() == files.where("path LIKE '%" + copies(spark, root).current().rsplit("/", 1)[1] + "%'").count()

    store.store_ingest(raw, root)
    counts = {r.table_name: tuple(r)[1:] for r in store.erase_accounts(spark, root, ["a"]).collect()}
    assert counts["watch_history"] == (3, 2, 1)
    assert counts["rejects"] == (5, 4, 1)
