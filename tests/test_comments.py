import datetime as dt

from helpers import raw_exports, rows
from viewtrail.functions.html_items import list_items
from viewtrail.plans.ingest import ingest

# A made-up comment page for the test, with deliberately broken items.
PAGE = """<ul>
<li>You added a <a href="v/a?x=1&amp;lc=1">comment</a> on <a href="v/a">a video</a> at 2020-05-14 09:05:00 UTC.<br/> Tom &amp; <b>Jerry</b> </li>
<li>You <a href="v/b?lc=3">replied</a> to a <a href="v/b?lc=2">comment</a> on <a href="v/b">a video</a> at 2020-05-15T10:00:00.789Z.<br>see <a href="v/z">this</a><br></li>
<li><a href="v/c?lc=4">comment</a> on <a href="v/c">a video</a> at 2020-05-16 10:00:00<br>one<br>two</li>
<li><a href="v/d?lc=5">comment</a> on <a href="v/d">a video</a><br>no date</li>
<li><a href="v/e?lc=6">comment</a> at 2020-05-17 10:00:00<br>one link</li>
<li><a href="v/f?lc=7">comment</a> on <a href="v/f">a video</a> at 2020-02-30 10:00:00<br>bad day</li>
<li><a href="v/g?lc=8">comment</a> on <a href="v/g">a video</a> at 2020-05-18 10:00:00<br>%s</li>
<li><a href="v/h?lc=9">comment</a> on <a href="v/h">a video</a> at 2020-05-19 10:00:00<br> 　 </li>
<li><a href="v/a?x=1&amp;lc=1">comment</a> on <a href="v/a">a video</a> at 2020-05-20 10:00:00<br>again</li>
</ul>""" % ("x" * 300)


def _page_rows(spark, html: bytes, encoding="UTF-8"):
    return raw_exports(spark, exports=[(1, "acct", dt.datetime(2021, 1, 1), encoding)],
                       pages=[(1, "acct", "my-comments/my-comments.html", html)])


def test_list_items_direct_child_breaks():
    items = list_items("<ul><li>a<b>x<br>y</b><br>body<br></li><li>only</li></ul>")
    assert [(n, lines, links) for n, _, lines, links in items] == [(0, ["axy", "body"], []), (1, ["only"], [])]


def test_nested_items_numbered_in_document_order():
    items = list_items("<ul><li>outer<ul><li>inner</li></ul><br>tail</li><li>next</li></ul>")
    assert [(n, text) for n, text, _, _ in items] == [(0, "outerinnertail"), (1, "inner"), (2, "next")]


def test_comment_items(spark):
    res = ingest(_page_rows(spark, PAGE.encode("utf-8")), persist=False)
    kept = rows(res.comments, "comment_url", "video_url", "comment_text", "comment_ts")
    assert kept == sorted([
        ("v/a?x=1&lc=1", "v/a", "Tom & Jerry", dt.datetime(2020, 5, 14, 9, 5)),
        ("v/b?lc=3", "v/b", "see this", dt.datetime(2020, 5, 15, 10)),
        ("v/g?lc=8", "v/g", "x" * 255, dt.datetime(2020, 5, 18, 10)),
        ("v/h?lc=9", "v/h", None, dt.datetime(2020, 5, 19, 10)),
    ], key=repr)
    assert rows(res.rejects, "pos", "reason") == [
        (2, "bad_line_count"), (3, "bad_timestamp"), (4, "missing_link"), (5, "bad_timestamp"),
        (8, "duplicate_key")]


def test_links_after_the_first_line_name_no_video(spark):
    html = ('<ul><li><a href="v/a?lc=1">comment</a> at 2020-01-01 10:00:00<br>see <a href="v/x">this</a></li>'
            '<li><a href="v/b?lc=2">comment</a> on <a href="v/b">a video</a> at 2020-01-01 10:00:00<br><a href="v/y">y</a></li></ul>')
    res = ingest(_page_rows(spark, html.encode()), persist=False)
    assert rows(res.comments, "comment_url", "video_url") == [("v/b?lc=2", "v/b")]
    assert rows(res.rejects, "pos", "reason") == [(0, "missing_link")]


def test_page_encoding_and_byte_order_mark(spark):
    html = '<ul><li><a href="v/1?lc=1">c</a> <a href="v/1">Café</a> at 2020-01-01 10:00:00<br>Crème brûlée</li></ul>'
    latin = ingest(_page_rows(spark, html.encode("iso-8859-1"), "ISO-8859-1"), persist=False)
    assert rows(latin.comments, "comment_text") == [("Crème brûlée",)]
    bom = ingest(_page_rows(spark, b"\xef\xbb\xbf" + html.encode("utf-8"), None), persist=False)
    assert rows(bom.comments, "comment_text") == [("Crème brûlée",)]
