import datetime as dt
import math
import random

from viewtrail.plans import analytics

SCHEMA = ("account_id string, title string, video_url string, channel_name string, channel_url string, "
          "watch_ts timestamp_ntz, length_s long")


def test_habit_shift_significance_matches_welch(spark):
    rng = random.Random(2)
    start = dt.datetime(2020, 4, 1, 10)
    rows, daily = [], {}
    for d in range(90):
        n = rng.randint(0, 2) if d < 44 else rng.randint(2, 6)
        day = start + dt.timedelta(days=d)
        daily[day.date()] = n
        rows += [("a", "t", f"v{i}", "c", "c", day + dt.timedelta(minutes=i), None) for i in range(n)]
    got = analytics.habit_shift_significance(spark.createDataFrame(rows, SCHEMA)).first()
    first = min(d for d, n in daily.items() if n)
    last = max(d for d, n in daily.items() if n)
    series = {first + dt.timedelta(days=i): daily.get(first + dt.timedelta(days=i), 0)
              for i in range((last - first).days + 1)}
    b = [n for d, n in series.items() if d < dt.date(2020, 5, 15)]
    a = [n for d, n in series.items() if d >= dt.date(2020, 5, 15)]

    def mv(x):
        m = sum(x) / len(x)
        return m, sum((v - m) ** 2 for v in x) / (len(x) - 1)
    (mb, vb), (ma, va) = mv(b), mv(a)
    se2b, se2a = vb / len(b), va / len(a)
    t = (ma - mb) / math.sqrt(se2b + se2a)
    df = (se2b + se2a) ** 2 / (se2b ** 2 / (len(b) - 1) + se2a ** 2 / (len(a) - 1))
    assert (got.days_before, got.days_after) == (len(b), len(a))
    assert abs(got.t_stat - t) < 1e-9 and abs(got.welch_df - df) < 1e-9
    assert got.significant is (abs(t) > 1.96)


def test_one_sided_account_has_no_test(spark):
    rows = [("a", "t", "v", "c", "c", dt.datetime(2021, 1, d, 10), None) for d in range(1, 9)]
    got = analytics.habit_shift_significance(spark.createDataFrame(rows, SCHEMA)).first()
    assert got.days_before == 0 and got.t_stat is None and got.significant is None


def test_session_channel_mix_matches_brute_force(spark, data_dir):
    from collections import Counter, defaultdict

    from viewtrail.plans import jobs

    sf = f"{data_dir}/sf0.001"
    w = [r.asDict() for r in jobs.load_watch_history(spark, sf).collect()]
    by_acct = defaultdict(list)
    for r in w:
        by_acct[r["account_id"]].append(r)
    expected = {}
    for acct, rows in by_acct.items():
        rows.sort(key=lambda r: (r["watch_ts"], r["video_url"]))
        start, chans = None, Counter()
        prev = None
        for r in rows:
            if prev is None or (r["watch_ts"] - prev).total_seconds() > 1800:
                if start is not None:
                    expected[(acct, start)] = chans
                start, chans = r["watch_ts"], Counter()
            chans[r["channel_url"]] += 1
            prev = r["watch_ts"]
        expected[(acct, start)] = chans
    got = {(r.account_id, r.session_start): (r.watches, r.channels, round(r.top_channel_share, 9))
           for r in jobs.session_channel_mix(spark, sf).collect()}
    assert got == {k: (sum(c.values()), sum(1 for u in c if u is not None), round(max(c.values()) / sum(c.values()), 9))
                   for k, c in expected.items()}
