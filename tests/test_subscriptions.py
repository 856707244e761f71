import datetime as dt

from helpers import raw_exports, rows
from viewtrail.plans.ingest import ingest

# A made-up subscriptions file for the test, with a repeated and a missing id.
CSV = ('Channel Id,Channel Url,Channel Title\n'
       'c1,c/red,"Red, ""the"" channel"\n'
       'c2,c/na,NA\n'
       'c3,c/blank,\n'
       'c1,c/again,Again\n'
       'c4,c/long,A channel name of over thirty characters\n'
       ',c/noid,No id\n')


def test_csv_records(spark):
    raw = raw_exports(spark, subs=[(1, "acct", "subscriptions/subscriptions.csv", CSV)])
    res = ingest(raw, persist=False)
    assert rows(res.subscriptions, "channel_id", "channel_name", "channel_url") == [
        ("c1", "Again", "c/again"), ("c2", "NA", "c/na"), ("c3", None, "c/blank"),
        ("c4", "A channel name of over thirty characters", "c/long")]
    assert rows(res.rejects, "pos", "reason") == [(0, "duplicate_key"), (5, "null:channel_id")]


def test_header_order_crlf_and_newest_file(spark):
    exports = [(1, "acct", dt.datetime(2021, 1, 1)), (2, "acct", dt.datetime(2022, 1, 1)),
               (3, "solo", dt.datetime(2022, 1, 1))]
    old = 'Channel Id,Channel Url,Channel Title\nc9,c/old,Old\n'
    new = 'Channel Id,Channel Title,Channel Url\r\nc1,"Quoted, title",c/1\r\nc2,Two,c/2'
    raw = raw_exports(spark, exports=exports, subs=[(1, "acct", "s.csv", old), (2, "acct", "s.csv", new),
                                                    (3, "solo", "s.csv", "Channel Id,Channel Url,Channel Title\r\n")])
    res = ingest(raw, persist=False)
    assert rows(res.subscriptions, "account_id", "channel_id", "channel_name", "channel_url") == [
        ("acct", "c1", "Quoted, title", "c/1"), ("acct", "c2", "Two", "c/2")]
    items = {(r["account_id"], r["table_name"]): r["items"] for r in res.summary.collect()}
    assert items == {("acct", "subscriptions"): 2}


def test_many_columns_and_quoted_line_breaks(spark):
    text = ('a,b,c,d,e,f,g,h,Channel Id,Channel Url,Channel Title\r\n'
            '1,2,3,4,5,6,7,8,c1,c/one,"two\nlines, ""quoted"""\r\n\r\n')
    raw = raw_exports(spark, subs=[(1, "acct", "s.csv", text)])
    res = ingest(raw, persist=False)
    assert rows(res.subscriptions, "channel_id", "channel_name", "channel_url") == [
        ("c1", 'two\nlines, "quoted"', "c/one")]


def test_unclosed_quote_in_a_large_file(spark):
    # A deliberately broken file, made up for the test.
    text = 'Channel Id,Channel Url,Channel Title\nc1,c/1,One\nc2,c/2,"Two\n' + "c3,c/3,Three\n" * 20_000
    raw = raw_exports(spark, exports=[(1, "acct", dt.datetime(2021, 1, 1)), (2, "other", dt.datetime(2021, 1, 1))],
                      subs=[(1, "acct", "s.csv", text), (2, "other", "s.csv", CSV)])
    res = ingest(raw, persist=False)
    assert rows(res.subscriptions.where("account_id = 'acct'"), "channel_id") == [("c1",), ("c2",)]
    assert res.subscriptions.where("account_id = 'other'").count() == 4
