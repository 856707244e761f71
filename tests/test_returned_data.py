"""Export files written for accounts, read again by the ingest."""

import datetime as dt
from collections import Counter
from pathlib import Path
from urllib.parse import unquote_plus

from helpers import raw_exports
from viewtrail.plans import jobs
from viewtrail.plans.ingest import ingest
from viewtrail.sources.folders import array_elements
from viewtrail.sources.raw import read_raw_exports
from viewtrail.sources.returned import return_account_data
from viewtrail.sources.tables import TABLE_COLUMNS

TABLES = ("watch_history", "search_history", "comments", "subscriptions")


def counted(df, name):
    """Rows of a table; white space at the end of a cut comment may go."""
    cut = {"comment_text"} if name == "comments" else set()
    return Counter(tuple(r[c].rstrip() or None if c in cut and r[c] else r[c] for c in TABLE_COLUMNS[name])
                   for r in df.select(*TABLE_COLUMNS[name]).collect())


def read_again(spark, root, lengths):
    """One export for each folder, as the ingest takes them."""
    exports, watch, search, pages, subs = [], [], [], [], []
    for n, folder in enumerate(sorted(Path(root).glob("account-*"))):
        account = unquote_plus(folder.name.removeprefix("account-"))
        assert len([p for p in folder.rglob("*") if p.is_file() and not p.name.startswith(".")]) == 4
        exports.append((n, account, dt.datetime(2024, 1, 1)))
        for rows, name in ((watch, "watch"), (search, "search")):
            text = (folder / f"history/{name}-history.json").read_bytes().decode()
            rows += [(n, account, i, element) for i, element in enumerate(array_elements(text))]
        pages.append((n, account, "p", (folder / "my-comments/my-comments.html").read_bytes()))
        subs.append((n, account, "s", (folder / "subscriptions/subscriptions.csv").read_bytes().decode()))
    return ingest(raw_exports(spark, exports, watch, search, pages, subs, lengths), persist=False)


def test_files_give_the_same_rows_again(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    raw, stored = read_raw_exports(spark, folder), jobs.tables(spark, folder)
    report = jobs.return_account_data(spark, folder, root=f"{scratch}/out").collect()
    again = read_again(spark, f"{scratch}/out", [tuple(r) for r in raw.video_lengths.collect()])
    assert again.rejects.count() == 0
    for name in TABLES:
        assert counted(getattr(again, name), name) == counted(stored[name], name), name
    assert len(report) == 4 * raw.exports.select("account_id").distinct().count()
    assert sum(r["items"] for r in report) == sum(stored[name].count() for name in TABLES)
    few = jobs.return_account_data(spark, folder, [report[0].account_id, report[0].account_id, "unknown"])
    assert {r.account_id for r in few.collect()} == {report[0].account_id} and few.count() == 4


def test_odd_texts_and_ids(spark, scratch):
    """Made-up rows with markup, quotes, line breaks and missing values."""
    odd, ts = 'Watched "a", <b>&amp;</b>\r\n\\ \'é漢\U0001f600 2001-01-01 00:00:00', dt.datetime(2020, 2, 29, 1, 2, 3)
    who = "../a b%2F*é"
    rows = {
        "watch_history": ([(who, odd, odd, odd, None, ts.replace(microsecond=120), None), (who, None, "v", None, None, ts, 7),
                           ("other", "x", "v", None, "c", ts, 7)],
                          "account_id string, title string, video_url string, channel_name string, channel_url string, watch_ts timestamp_ntz, length_s long"),
        "search_history": ([(who, odd, odd, ts)], "account_id string, search_query string, search_url string, search_ts timestamp_ntz"),
        "comments": ([(who, odd, None, odd, ts), (who, "c", odd, None, ts)],
                     "account_id string, comment_url string, video_url string, comment_text string, comment_ts timestamp_ntz"),
        "subscriptions": ([(who, odd, None, odd), (who, "NA", "NA", None)],
                          "account_id string, channel_id string, channel_url string, channel_name string"),
    }
    tables = {name: spark.createDataFrame(data, schema) for name, (data, schema) in rows.items()}
    accounts = spark.createDataFrame([(who,), ("empty",), (who,), (None,)], "account_id string")
    report = {(r.account_id, r.file.split("/")[1]): r["items"] for r in return_account_data(tables, accounts, scratch).collect()}
    assert len(report) == 8 and report[who, "watch-history.json"] == 2 and report["empty", "watch-history.json"] == 0
    again = read_again(spark, scratch, [("v", 7)])
    assert again.rejects.count() == 0
    for name, df in tables.items():
        assert counted(getattr(again, name), name) == counted(df.where("account_id != 'other'"), name), name
    nobody = return_account_data(tables, accounts.limit(0), f"{scratch}/nobody")
    assert nobody.count() == 0
