import datetime as dt

from helpers import raw_exports, rows
from viewtrail.plans.ingest import ingest

# Made-up search elements for the test, some deliberately broken.
SEARCH_FILE = [
    '{"title": "Searched for rock \'n\' roll & blues", "titleUrl": "s/1", "time": "2020-05-14T08:59:00Z"}',
    '{"title": "Watched Some advert", "titleUrl": "v/ad", "time": "2020-05-14T08:58:00Z"}',
    '{"title": "Searched for no link", "time": "2020-05-14T08:57:00Z"}',
    '{"title": "Searched for ", "titleUrl": "s/2", "time": "2020-05-14T08:56:00Z"}',
    '{"title": "Visited some other page", "titleUrl": "s/3", "time": "2020-05-14T08:55:00Z"}',
    '{"title": "Watched but bad time", "titleUrl": "v/ad", "time": "2020"}',
    '{"title": "Searched for Cats  ", "titleUrl": "s/4", "time": "2020-05-14T08:54:00.5Z"}',
    '{"title": "Searched for bad time", "titleUrl": "s/5", "time": "2020-05-14"}',
    '[1, 2]',
    '{"title": "Searched for Cats  ", "titleUrl": "s/4", "time": "2020-05-14T08:54:00.5Z"}',
]


def test_search_elements(spark):
    raw = raw_exports(spark, search=[(1, "acct", i, r) for i, r in enumerate(SEARCH_FILE)])
    res = ingest(raw, persist=False)
    assert rows(res.search_history, "search_query", "search_url", "search_ts") == sorted([
        ("rock 'n' roll & blues", "s/1", dt.datetime(2020, 5, 14, 8, 59)),
        ("Cats  ", "s/4", dt.datetime(2020, 5, 14, 8, 54, 0, 500000)),
    ], key=repr)
    assert rows(res.rejects, "pos", "reason") == [
        (2, "null:search_url"), (3, "null:search_query"), (4, "bad_prefix"), (7, "bad_timestamp"),
        (8, "bad_record"), (9, "duplicate_key")]
    s = res.summary.where("table_name = 'search_history'").first()
    assert (s["items"], s["kept"], s["rejected"], s["filtered"]) == (10, 2, 6, 2)
