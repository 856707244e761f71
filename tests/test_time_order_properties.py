"""Time-ordered operators against brute-force Python versions on random
small histories with many equal times and midnight crossings."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewtrail.operators.sessions import watch_sessions
from viewtrail.plans import analytics, reports

BASE = dt.datetime(2020, 5, 14, 23, 0, 0)
WATCH_SCHEMA = ("account_id string, title string, video_url string, channel_name string, "
                "channel_url string, watch_ts timestamp_ntz, length_s long")
SEARCH_SCHEMA = "account_id string, search_query string, search_ts timestamp_ntz, search_url string"

minutes = st.integers(min_value=0, max_value=60 * 30)
watch_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), minutes, st.sampled_from(["v1", "v2", "v3"]),
                                st.sampled_from([None, 10, 20]), st.sampled_from(["c1", "c2", None])),
                      max_size=25)
search_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), minutes, st.sampled_from(["q1", "q2"])),
                       max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _watch(spark, rows):
    seen, out = set(), []
    for acct, m, url, length, ch in rows:
        key = (acct, url, m)
        if key in seen:
            continue
        seen.add(key)
        out.append((acct, "t", url, ch, ch, BASE + dt.timedelta(minutes=m), length))
    return out, spark.createDataFrame(out, WATCH_SCHEMA)


def _search(spark, rows):
    seen, out = set(), []
    for acct, m, q in rows:
        key = (acct, q, m)
        if key in seen:
            continue
        seen.add(key)
        out.append((acct, q, BASE + dt.timedelta(minutes=m), f"s/{q}"))
    return out, spark.createDataFrame(out, SEARCH_SCHEMA)


@SETTINGS
@given(w=watch_rows, s=search_rows)
def test_pairs_after_search_equal_brute_force(spark, w, s):
    wl, wdf = _watch(spark, w)
    sl, sdf = _search(spark, s)
    expected = Counter()
    for acct, q, ts, _ in sl:
        n = sum(1 for r in wl if r[0] == acct and r[5] >= ts)
        if n:
            expected[(acct, q, ts.date())] += n
    got = Counter((r.account_id, r.search_query, r.watch_count)
                  for r in reports.watches_after_search(sdf, wdf).collect())
    assert got == Counter((a, q, n) for (a, q, _), n in expected.items())


@SETTINGS
@given(w=watch_rows, s=search_rows)
def test_next_watch_equal_brute_force(spark, w, s):
    wl, wdf = _watch(spark, w)
    sl, sdf = _search(spark, s)
    expected = set()
    for acct, q, ts, url in sl:
        later = sorted((r[5], r[2]) for r in wl if r[0] == acct and r[5] >= ts)
        nxt = later[0] if later else (None, None)
        gap = (nxt[0] - ts).total_seconds() if nxt[0] else None
        expected.add((acct, url, ts, q, nxt[0], nxt[1], gap))
    got = {(r.account_id, r.search_url, r.search_ts, r.search_query, r.next_watch_ts, r.next_video_url,
            r.gap_seconds) for r in analytics.next_watch_after_search(sdf, wdf).collect()}
    assert got == expected


@SETTINGS
@given(w=watch_rows)
def test_sessions_equal_brute_force(spark, w):
    wl, wdf = _watch(spark, w)
    expected = set()
    for acct in {r[0] for r in wl}:
        mine = sorted((r for r in wl if r[0] == acct), key=lambda r: (r[5], r[2]))
        groups, cur = [], []
        for r in mine:
            if cur and (r[5] - cur[-1][5]).total_seconds() > 30 * 60:
                groups.append(cur)
                cur = []
            cur.append(r)
        if cur:
            groups.append(cur)
        for g in groups:
            expected.add((acct, g[0][5], g[-1][5], len(g), len({r[2] for r in g}),
                          sum(r[6] or 0 for r in g)))
    got = {(r.account_id, r.session_start, r.session_end, r.watches, r.distinct_videos, r.watch_seconds)
           for r in watch_sessions(wdf).collect()}
    assert got == expected


def test_gap_of_exactly_thirty_minutes_continues(spark):
    rows = [("a", "t", "v", None, None, BASE, None), ("a", "t", "w", None, None, BASE + dt.timedelta(minutes=30), None),
            ("a", "t", "x", None, None, BASE + dt.timedelta(minutes=60, microseconds=1), None)]
    df = spark.createDataFrame(rows, WATCH_SCHEMA)
    got = sorted((r.session_start, r.watches) for r in watch_sessions(df).collect())
    assert got == [(BASE, 2), (BASE + dt.timedelta(minutes=60, microseconds=1), 1)]
