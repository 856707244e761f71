"""Jobs without a DuckDB statement, checked against plain-Python versions
computed from the loaded tables or the raw rows of the smallest scale."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from viewtrail import schemas
from viewtrail.functions.html_items import decode_page
from viewtrail.plans import jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def loaded(spark, sf):
    t = jobs.tables(spark, sf)
    return {name: [r.asDict() for r in jobs.table_columns(df, name).collect()] if name in (
        "watch_history", "search_history", "comments", "subscriptions") else [r.asDict() for r in df.collect()]
        for name, df in t.items()}


def _month(ts):
    return ts.strftime("%Y-%m")


def test_ingest_summary_law_and_tables(spark, sf, loaded):
    summary = [r.asDict() for r in jobs.ingest_exports(spark, sf).collect()]
    for r in summary:
        assert r["items"] == r["kept"] + r["rejected"] + r["filtered"]
    kept = Counter((r["account_id"], t) for t in ("watch_history", "search_history", "comments", "subscriptions")
                   for r in loaded[t])
    rejected = Counter((r["account_id"], r["table_name"]) for r in loaded["rejects"])
    for r in summary:
        assert r["kept"] == kept[(r["account_id"], r["table_name"])]
        assert r["rejected"] == rejected[(r["account_id"], r["table_name"])]
    raw_watch = Counter(r.account_id for r in spark.read.parquet(f"{sf}/watch_records.parquet").collect())
    got = {r["account_id"]: r["items"] for r in summary if r["table_name"] == "watch_history"}
    assert got == dict(raw_watch)


def test_top_commented_videos(spark, sf, loaded):
    per = defaultdict(list)
    for c in loaded["comments"]:
        per[c["video_url"]].append(c["account_id"])
    expected = sorted(((u, len(a), len(set(a))) for u, a in per.items()), key=lambda x: (-x[1], x[0]))[:20]
    got = [(r.video_url, r.comments, r.accounts) for r in jobs.top_commented_videos(spark, sf).collect()]
    assert sorted(got) == sorted(expected)


def test_monthly_activity(spark, sf, loaded):
    agg = defaultdict(lambda: [0, 0, 0, set(), 0])
    for w in loaded["watch_history"]:
        a = agg[(w["account_id"], _month(w["watch_ts"]))]
        a[0] += 1
        a[3].add(w["video_url"])
        a[4] += w["length_s"] or 0
    for s in loaded["search_history"]:
        agg[(s["account_id"], _month(s["search_ts"]))][1] += 1
    for c in loaded["comments"]:
        agg[(c["account_id"], _month(c["comment_ts"]))][2] += 1
    expected = {k: (v[0], v[1], v[2], len(v[3]), v[4]) for k, v in agg.items()}
    got = {(r.account_id, r.month): (r.watches, r.searches, r.comments, r.distinct_videos, r.watch_seconds)
           for r in jobs.monthly_activity(spark, sf).collect()}
    assert got == expected


def test_comments_on_watched_videos(spark, sf, loaded):
    first = {}
    for w in loaded["watch_history"]:
        k = (w["account_id"], w["video_url"])
        first[k] = min(first.get(k, w["watch_ts"]), w["watch_ts"])
    agg = defaultdict(lambda: [0, 0])
    for c in loaded["comments"]:
        a = agg[c["account_id"]]
        a[0] += 1
        f = first.get((c["account_id"], c["video_url"]))
        a[1] += int(f is not None and f <= c["comment_ts"])
    got = {r.account_id: (r.comments, r.on_watched, round(r.share, 9))
           for r in jobs.comments_on_watched_videos(spark, sf).collect()}
    assert got == {k: (v[0], v[1], round(v[1] / v[0], 9)) for k, v in agg.items()}


def test_width_violations(spark, sf, loaded):
    agg = {}
    for table, widths in schemas.COLUMN_WIDTHS.items():
        for r in loaded[table]:
            for col, n in widths.items():
                v = r[col]
                if v is not None and len(v.encode("utf-8")) > n:
                    k = (r["account_id"], table, col)
                    cnt, mx = agg.get(k, (0, 0))
                    agg[k] = (cnt + 1, max(mx, len(v.encode("utf-8"))))
    got = {(r.account_id, r.table_name, r.column_name): (r.violations, r.max_bytes)
           for r in jobs.width_violations(spark, sf).collect()}
    assert got == agg


def test_reject_reasons_and_account_summary(spark, sf, loaded):
    agg = defaultdict(list)
    for r in loaded["rejects"]:
        agg[(r["table_name"], r["reason"])].append(r)
    expected = {k: (len(v), len({x["account_id"] for x in v}), len({x["export_id"] for x in v}))
                for k, v in agg.items()}
    got = {(r.table_name, r.reason): (r.rejects, r.accounts, r.exports)
           for r in jobs.reject_reasons_summary(spark, sf).collect()}
    assert got == expected
    exports = Counter(r.account_id for r in spark.read.parquet(f"{sf}/exports.parquet").collect())
    summary = {r.account_id: r for r in jobs.account_activity_summary(spark, sf).collect()}
    assert set(summary) == set(exports)
    for acct, r in summary.items():
        ws = [w["watch_ts"] for w in loaded["watch_history"] if w["account_id"] == acct]
        assert r.exports == exports[acct]
        assert (r.first_watch, r.last_watch) == ((min(ws), max(ws)) if ws else (None, None))
        assert r.watches == len(ws)
        for table, col in (("search_history", "searches"), ("comments", "comments"),
                           ("subscriptions", "subscriptions"), ("rejects", "rejects")):
            assert r[col] == sum(1 for x in loaded[table] if x["account_id"] == acct)


def test_export_inventory(spark, sf):
    exports = {r.export_id: r for r in spark.read.parquet(f"{sf}/exports.parquet").collect()}
    watch = Counter(r.export_id for r in spark.read.parquet(f"{sf}/watch_records.parquet").collect())
    search = Counter(r.export_id for r in spark.read.parquet(f"{sf}/search_records.parquet").collect())
    items = {}
    for r in spark.read.parquet(f"{sf}/comment_pages.parquet").collect():
        html = decode_page(r.html, exports[r.export_id].encoding)
        items[r.export_id] = len(re.findall(r"<li[\s>]", html, flags=re.I))
    records = {}
    for r in spark.read.parquet(f"{sf}/subscription_files.parquet").collect():
        lines = [x for x in re.split(r"\r?\n", r.csv_text) if x != ""]
        records[r.export_id] = max(len(lines) - 1, 0)
    for r in jobs.export_inventory(spark, sf).collect():
        counts = {"history/watch-history.json": watch.get(r.export_id, 0),
                  "history/search-history.json": search.get(r.export_id, 0),
                  "my-comments/my-comments.html": items.get(r.export_id, 0),
                  "subscriptions/subscriptions.csv": records.get(r.export_id, 0)}
        assert (r.watch_elements, r.search_elements, r.comment_items, r.subscription_records) == tuple(
            counts.values())
        assert r.empty_files == sorted(f for f in exports[r.export_id].files if counts.get(f, 1) == 0)


def test_cowatch_components(spark, sf, loaded):
    groups = defaultdict(set)
    for w in loaded["watch_history"]:
        if w["channel_url"] is not None:
            groups[(w["account_id"], w["watch_ts"].date())].add(w["channel_url"])
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for chans in groups.values():
        for c in chans:
            parent.setdefault(c, c)
        chans = sorted(chans)
        for c in chans[1:]:
            a, b = find(chans[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    expected = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r.channel_url: (r.component, r.size) for r in jobs.channel_cowatch_components(spark, sf).collect()}
    assert got == expected


def test_transition_rank(spark, sf, loaded):
    by_acct = defaultdict(list)
    for w in loaded["watch_history"]:
        by_acct[w["account_id"]].append((w["watch_ts"], w["video_url"], w["channel_url"]))
    weights = Counter()
    for rows in by_acct.values():
        rows.sort(key=lambda x: (x[0], x[1]))
        for (_, _, a), (_, _, b) in zip(rows, rows[1:]):
            if a is not None and b is not None and a != b:
                weights[(a, b)] += 1
    nodes = sorted({n for e in weights for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), x in weights.items():
        out[idx[a]] += x
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for (a, b), x in weights.items():
            flow[idx[b]] += r[idx[a]] * x / out[idx[a]]
        new = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.max(np.abs(new - r) / r) < 1e-13:
            r = new
            break
        r = new
    got = {row.channel_url: row.rank for row in jobs.channel_transition_rank(spark, sf).collect()}
    assert set(got) == set(nodes)
    assert all(math.isclose(got[c], r[idx[c]], rel_tol=1e-6) for c in nodes)


def test_daily_watch_forecast(spark, sf, loaded):
    import datetime as dt

    exports = spark.read.parquet(f"{sf}/exports.parquet").collect()
    origin = {}
    for e in exports:
        origin[e.account_id] = max(origin.get(e.account_id, e.exported_at.date()), e.exported_at.date())
    daily = Counter((w["account_id"], w["watch_ts"].date()) for w in loaded["watch_history"])
    expected = {}
    for acct in {a for a, _ in daily}:
        o = origin[acct]
        hist = defaultdict(int)
        for (a, d), n in daily.items():
            if a == acct and o - dt.timedelta(days=56) < d <= o:
                hist[d.weekday()] += n
        for i in range(1, 29):
            day = o + dt.timedelta(days=i)
            expected[(acct, day)] = hist[day.weekday()] / 8.0
    got = {(r.account_id, r.forecast_day): r.expected_watches for r in jobs.daily_watch_forecast(spark, sf).collect()}
    assert got == expected


def test_habit_clusters_cover_every_account(spark, sf, loaded):
    got = jobs.account_habit_clusters(spark, sf).collect()
    accounts = {w["account_id"] for w in loaded["watch_history"]}
    assert {r.account_id for r in got} == accounts
    assert all(0 <= r.cluster < 4 for r in got)
