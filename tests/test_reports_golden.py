"""The eleven reports on one small hand-made account whose answers were
derived by hand (ties, NULL groups, month ends, midnight cutoffs)."""

import datetime as dt

import pytest

from viewtrail.plans import reports

D = dt.datetime


@pytest.fixture(scope="module")
def golden(spark):
    watch = spark.createDataFrame([
        ("0", "Alpha", "v/a", "Red", "c/red", D(2020, 5, 14, 9), 100),
        ("0", "Alpha", "v/a", "Red", "c/red", D(2020, 5, 14, 23, 59, 59, 999000), 100),
        ("0", "Beta", "v/b", "Blue", "c/blue", D(2020, 5, 15), 50),
        ("0", "Beta", "v/b", "Blue", "c/blue", D(2020, 5, 15, 0, 0, 0, 1000), 50),
        ("0", "Alpha", "v/a2", "Green", "c/green", D(2020, 5, 15, 12), None),
        ("0", "Gamma", "v/g", "Gray", "c/gray", D(2020, 6, 1, 8), None),
        ("0", None, "v/n", None, None, D(2020, 6, 1, 9), None),
    ], "account_id string, title string, video_url string, channel_name string, channel_url string, "
       "watch_ts timestamp_ntz, length_s long")
    search = spark.createDataFrame([
        ("0", "old", D(2019, 2, 27, 12), "s/old"),
        ("0", "edge", D(2019, 2, 28, 6, 0, 0, 400000), "s/edge"),
        ("0", "leap", D(2019, 2, 28, 12), "s/leap"),
        ("0", "cats", D(2020, 5, 14, 9), "s/cats"),
        ("0", "cats", D(2020, 5, 14, 10), "s/cats"),
        ("0", "cats", D(2020, 5, 15), "s/cats"),
        ("0", "late", D(2020, 7, 1), "s/late"),
    ], "account_id string, search_query string, search_ts timestamp_ntz, search_url string")
    subs = spark.createDataFrame([
        ("0", "c1", "Red", "c/red"), ("0", "c2", "Red", "c/red2"), ("0", "c3", "Blue", None),
        ("0", "c4", "Unseen", "c/unseen"), ("0", "c5", "Green", "c/green"),
    ], "account_id string, channel_id string, channel_name string, channel_url string")
    return {"watch_history": watch, "search_history": search, "subscriptions": subs}


def ordered(df, sort_cols, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*sort_cols).collect()]


def test_top_titles(golden):
    df = reports.top_titles(golden["watch_history"])
    got = sorted(((r.title, r.watch_count) for r in df.collect()), key=lambda x: (-x[1], x[0] is None, x[0] or ""))
    assert got == [("Alpha", 3), ("Beta", 2), ("Gamma", 1), (None, 0)]


def test_subscribed_channel_views(golden):
    df = reports.subscribed_channel_views(golden["watch_history"], golden["subscriptions"])
    assert sorted((r.channel_name, r.watch_count) for r in df.collect()) == [("Blue", 2), ("Green", 1), ("Red", 4)]


def test_busiest_day_and_averages(golden):
    assert [r.watch_day for r in reports.busiest_day(golden["watch_history"]).collect()] == ["2020-05-15"]
    assert round(reports.avg_watches_per_day(golden["watch_history"]).first().avg_per_day, 6) == 2.333333
    assert round(reports.avg_searches_per_day(golden["search_history"]).first().avg_per_day, 6) == 1.4


def test_recent_searches_month_end(golden):
    df = reports.recent_searches(golden["search_history"], as_of=D(2020, 2, 29, 6))
    assert sorted((r.search_query, r.search_count) for r in df.collect()) == [("cats", 3), ("late", 1), ("leap", 1)]


def test_top_unsubscribed_channels(golden):
    df = reports.top_unsubscribed_channels(golden["watch_history"], golden["subscriptions"])
    assert sorted(((r.channel_name, r.watched_videos) for r in df.collect()), key=repr) == sorted(
        [("Blue", 2), ("Gray", 1), (None, 1)], key=repr)


def test_watches_after_search(golden):
    df = reports.watches_after_search(golden["search_history"], golden["watch_history"])
    assert sorted((r.search_query, r.watch_count) for r in df.collect()) == sorted(
        [("cats", 13), ("edge", 7), ("leap", 7), ("old", 7), ("cats", 5)])


def test_top_watch_time_days(golden):
    df = reports.top_watch_time_days(golden["watch_history"])
    assert sorted((r.watch_day, r.watch_seconds) for r in df.collect()) == [
        ("2020-05-14", 200), ("2020-05-15", 100), ("2020-06-01", 0)]


def test_top_videos_around_cutoff(golden):
    before = reports.top_videos_before(golden["watch_history"])
    after = reports.top_videos_after(golden["watch_history"])
    assert sorted((r.title, r.channel_name, r.views) for r in before.collect()) == [
        ("Alpha", "Red", 2), ("Beta", "Blue", 1)]
    assert sorted(((r.title, r.channel_name, r.views) for r in after.collect()), key=repr) == sorted(
        [("Alpha", "Green", 1), ("Beta", "Blue", 1), ("Gamma", "Gray", 1), (None, None, 1)], key=repr)


def test_top_k_keeps_k_per_account_with_key_ties(spark):
    df = spark.createDataFrame([(a, f"t{i}", "v", "c", "u", D(2020, 1, 1, 0, i), None)
                                for a in ("x", "y") for i in range(12)],
                               "account_id string, title string, video_url string, channel_name string, "
                               "channel_url string, watch_ts timestamp_ntz, length_s long")
    got = reports.top_titles(df)
    assert {r.account_id: 0 for r in got.collect()} == {"x": 0, "y": 0}
    assert sorted(r.title for r in got.where("account_id = 'x'").collect()) == sorted(
        ["t0", "t1", "t10", "t11", "t2", "t3", "t4", "t5", "t6", "t7"])


def test_whole_table_form_matches_single_account(golden):
    per_account = reports.all_reports(golden)
    whole = reports.all_reports(golden, by=())
    for name, df in per_account.items():
        expected = sorted((tuple(r[c] for c in whole[name].columns) for r in df.collect()), key=repr)
        got = sorted((tuple(r) for r in whole[name].collect()), key=repr)
        assert got == expected, name
        assert "account_id" not in whole[name].columns


def test_whole_table_average_of_nothing_is_null(spark, golden):
    empty = golden["watch_history"].limit(0)
    assert [r.avg_per_day for r in reports.avg_watches_per_day(empty, by=()).collect()] == [None]
    assert reports.avg_watches_per_day(empty).count() == 0
