"""Reports and newest watch history that are replaced account by account."""

import datetime as dt
from collections import Counter

import pytest

from helpers import raw_exports
from viewtrail.plans.current_reports import CurrentReports
from viewtrail.plans.exports import latest_export_watch_history, refresh_latest_watch_history
from viewtrail.plans.ingest import ingest
from viewtrail.plans.reports import all_reports

WATCH = '{"title": "Watched %s", "titleUrl": "%s", "time": "%s", "subtitles": [{"name": "C%s", "url": "c"}]}'
SEARCH = '{"title": "Searched for %s", "titleUrl": "s%s", "time": "2021-01-0%sT00:00:00Z"}'


def counted(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up exports: ``a`` delivers every year, ``b`` once, ``none`` nothing valid."""
    exports = [(1, "a", dt.datetime(2019, 5, 1)), (2, "b", dt.datetime(2020, 1, 1)), (3, "a", dt.datetime(2020, 6, 1)),
               (4, "none", dt.datetime(2021, 1, 1)), (5, "a", dt.datetime(2021, 2, 1))]
    watch = [(e, "b" if e == 2 else "a", k, WATCH % (f"t{k % 3}", f"v{k}", f"20{18 + k % 4}-0{k % 6 + 1}-01T00:00:00Z", k % 2))
             for e in (1, 2, 3, 5) for k in range(e, e + 9)] + [(4, "none", 0, "broken")]
    search = [(e, "a", k, SEARCH % (f"q{k % 2}", k, k)) for e in (1, 5) for k in range(1, 4 + e)]
    header = "Channel Id,Channel Url,Channel Title\n"
    return raw_exports(spark, exports=exports, watch=watch, search=search, lengths=[("v3", 60), ("v4", 5)],
                       subs=[(1, "a", "s.csv", header + "c1,u,C1\n"), (5, "a", "s.csv", header)])


def test_reports_equal_a_full_run_after_every_batch(spark, raw, scratch, monkeypatch):
    parameters = {"cutoff": "2019-03-01 00:00:00", "as_of": "2021-02-03 00:00:00", "months": 1}
    current = CurrentReports(spark, raw, f"{scratch}/reports", **parameters)
    names = list(all_reports(vars(ingest(raw, persist=False))))
    assert len(names) == 11 and not any(counted(current.report(name)) for name in names)
    before, want = {name: Counter() for name in names}, {}
    for batch, year in enumerate((2019, 2020, 2021), 1):
        exports = raw.exports.where(f"year(exported_at) = {year}")
        if year == 2020:  # a stop between loading the batch and storing its reports
            commit = current.stored.commit
            monkeypatch.setattr(current.stored, "commit", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                current.receive(exports)
            monkeypatch.setattr(current.stored, "commit", commit)
        current.receive(exports)
        received = ingest(raw.only_exports(raw.exports.where(f"year(exported_at) <= {year}")))
        for name, df in all_reports(vars(received), **parameters).items():
            after = counted(df)
            assert counted(current.report(name)) == after, (name, year)
            for account in ("a", "b", "none"):
                old, new = (Counter({r: n for r, n in rows.items() if r[df.columns.index("account_id")] == account})
                            for rows in (before[name], after))
                if old != new:
                    want[batch, name, account] = ((new - old).total(), (old - new).total())
            before[name] = after
        received.release()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in current.changes().collect()}
    assert got == want and any(removed for _, removed in got.values())
    assert counted(CurrentReports(spark, raw, f"{scratch}/reports", **parameters).run()) == counted(current.changes())
    yearly = CurrentReports(spark, raw, f"{scratch}/yearly", **parameters)
    assert counted(yearly.run()) == counted(current.changes())


def test_newest_watch_history_replaces_only_changed_accounts(spark, raw, scratch):
    root = f"{scratch}/latest"
    first = raw.only_exports(raw.exports.where("export_id < 4"))
    assert counted(refresh_latest_watch_history(first, root)) == counted(latest_export_watch_history(first))
    assert counted(refresh_latest_watch_history(raw, root)) == counted(latest_export_watch_history(raw))
    log = spark.read.parquet(f"{root}/_accounts")
    assert Counter(r.account_id for r in log.collect()) == {"a": 2, "b": 1, "none": 1}
    refresh_latest_watch_history(raw, root)
    assert spark.read.parquet(f"{root}/_accounts").count() == 4
