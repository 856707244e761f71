import datetime as dt

from pyspark.sql import functions as F

from helpers import raw_exports, rows
from viewtrail.operators.history import stride_sample
from viewtrail.plans.ingest import ingest

# Made-up watch elements for the test, some deliberately broken.
WATCH_FILE = [
    '{"title": "Watched Café tour", "titleUrl": "v/a", "time": "2020-05-14T09:00:00.123Z", '
    '"subtitles": [{"name": "Red", "url": "c/red"}, {"name": "Other", "url": "c/x"}]}',
    '{"title": "Watched Beta", "titleUrl": "v/b", "time": "2020-05-13T09:00:00Z"}',
    '{"title": "Watched a removed video", "time": "2020-05-12T09:00:00Z"}',
    '{"title": "Watched Beta again", "titleUrl": "v/b", "time": "2020-05-13T09:00:00Z", "subtitles": []}',
    '{"title": "Watched Gamma", "titleUrl": "v/g", "time": "2020"}',
    '7',
]


def _ingest(spark, watch, exports=None, lengths=None):
    raw = raw_exports(spark, exports=exports, watch=watch, lengths=lengths)
    return ingest(raw, persist=False)


def test_elements_become_rows_or_rejects(spark):
    watch = [(1, "acct", i, r) for i, r in enumerate(WATCH_FILE)]
    res = _ingest(spark, watch, lengths=[("v/a", 100)])
    kept = rows(res.watch_history, "title", "video_url", "channel_name", "channel_url", "watch_ts", "length_s")
    assert kept == sorted([
        ("Café tour", "v/a", "Red", "c/red", dt.datetime(2020, 5, 14, 9, 0, 0, 123000), 100),
        ("Beta", "v/b", None, None, dt.datetime(2020, 5, 13, 9, 0, 0), None),
    ], key=repr)
    rej = rows(res.rejects, "pos", "reason")
    assert rej == [(2, "null:video_url"), (3, "duplicate_key"), (4, "bad_timestamp"), (5, "bad_record")]


def test_items_add_up(spark):
    watch = [(1, "acct", i, r) for i, r in enumerate(WATCH_FILE)]
    res = _ingest(spark, watch)
    s = res.summary.where("table_name = 'watch_history'").first()
    assert (s["items"], s["kept"], s["rejected"], s["filtered"]) == (6, 2, 4, 0)


def test_bad_times_are_rejected(spark):
    # Invented elements with malformed or impossible times.
    times = ["2021-02-30T10:00:00Z", "2021-01-01T24:00:00Z", "2021-01-01T10:00:60Z", "2021-01-01 10:00:00Z",
             "2021-01-01T10:00:00", "2021-01-01T10:00:00+00:00", "2021-01-01", "", None]
    watch = [(1, "acct", i, '{"title": "Watched x", "titleUrl": "v/%d", "time": %s}'
              % (i, "null" if t is None else f'"{t}"')) for i, t in enumerate(times)]
    res = _ingest(spark, watch)
    assert res.watch_history.count() == 0
    assert {r["reason"] for r in res.rejects.collect()} == {"bad_timestamp"}


def test_titles_prefixes_and_empty_strings(spark):
    # Made-up elements, including truncated and non-object ones.
    recs = [
        '{"title": "Watched ", "titleUrl": "v/1", "time": "2021-01-01T10:00:00Z"}',
        '{"title": "Visited a page", "titleUrl": "v/2", "time": "2021-01-01T10:00:00Z"}',
        '{"titleUrl": "v/3", "time": "2021-01-01T10:00:00Z", "subtitles": [{"name": "", "url": ""}]}',
        '{"title": "watched lower", "titleUrl": "v/4", "time": "2021-01-01T10:00:00Z"}',
        '{"title": "Watched  pad ", "titleUrl": "https://x.example/watch?v\\u003dabc", '
        '"time": "2021-01-01T10:00:00Z", "subtitles": [{"name": "  Spaced  ", "url": "c/1"}]}',
        '{\n  "title": "Watched multi",\n  "titleUrl": "v/5",\n  "time": "2021-01-01T10:00:00Z"\n}',
        '{"title": "Watched', '[]', 'null', '"Watched"',
    ]
    res = _ingest(spark, [(1, "acct", i, r) for i, r in enumerate(recs)])
    kept = rows(res.watch_history, "video_url", "title", "channel_name", "channel_url")
    assert kept == sorted([
        ("v/1", None, None, None), ("v/2", "Visited a page", None, None), ("v/3", None, None, None),
        ("v/4", "watched lower", None, None), ("https://x.example/watch?v=abc", " pad ", "  Spaced  ", "c/1"),
        ("v/5", "multi", None, None)], key=repr)
    assert sorted(r["reason"] for r in res.rejects.collect()) == ["bad_record"] * 4


def test_newest_export_wins_key_ties(spark):
    exports = [(1, "acct", dt.datetime(2021, 1, 1)), (2, "acct", dt.datetime(2022, 1, 1)),
               (3, "other", dt.datetime(2020, 1, 1))]
    rec = '{"title": "Watched %s", "titleUrl": "v/a", "time": "2020-05-01T10:00:00Z"}'
    watch = [(1, "acct", 0, rec % "old"), (2, "acct", 5, rec % "new"), (2, "acct", 6, rec % "new copy"),
             (3, "other", 0, rec % "other account")]
    res = _ingest(spark, watch, exports=exports)
    assert rows(res.watch_history, "account_id", "title") == [("acct", "new"), ("other", "other account")]
    assert rows(res.rejects, "export_id", "pos", "reason") == [(1, 0, "duplicate_key"), (2, 6, "duplicate_key")]


def test_length_is_largest_known(spark):
    rec = '{"title": "Watched a", "titleUrl": "%s", "time": "2020-05-01T10:00:00Z"}'
    watch = [(1, "acct", 0, rec % "v/a"), (1, "acct", 1, rec % "v/b"), (1, "acct", 2, rec % "v/c")]
    res = _ingest(spark, watch, lengths=[("v/a", 10), ("v/a", 30), ("v/a", None), ("v/b", None)])
    assert rows(res.watch_history, "video_url", "length_s") == [("v/a", 30), ("v/b", None), ("v/c", None)]


def test_stride_sample_sizes(spark):
    sizes = {0: 0, 1000: 1000, 1001: 1001, 1999: 1999, 2000: 1000, 2999: 1500, 3000: 1000, 10500: 1050}
    data = [(n, "acct", p, "x") for n in sizes for p in range(n)]
    df = spark.createDataFrame(data, "export_id long, account_id string, pos long, record string")
    got = {r["export_id"]: r["count"] for r in stride_sample(df, 1000).groupBy("export_id").count().collect()}
    assert {n: got.get(n, 0) for n in sizes} == sizes


def test_stride_sample_keeps_multiples_of_stride(spark):
    df = spark.range(25).select(F.lit(9).cast("long").alias("export_id"), F.lit("a").alias("account_id"),
                                F.col("id").alias("pos"), F.lit("x").alias("record"))
    assert sorted(r["pos"] for r in stride_sample(df, 10).collect()) == [0, 2, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22, 24]


def test_a_row_delivered_twice_is_one_item(spark):
    rec = '{"title": "Watched a", "titleUrl": "v/a", "time": "2020-05-01T10:00:00Z"}'
    # The same raw row twice, plus one copy of a rejected element.
    watch = [(1, "acct", 0, rec), (1, "acct", 0, rec), (1, "acct", 1, rec), (1, "acct", 2, "7"), (1, "acct", 2, "7")]
    res = _ingest(spark, watch)
    assert rows(res.watch_history, "video_url") == [("v/a",)]
    assert rows(res.rejects, "pos", "reason") == [(1, "duplicate_key"), (2, "bad_record")]
    s = res.summary.first()
    assert (s["items"], s["kept"], s["rejected"]) == (3, 1, 2)
