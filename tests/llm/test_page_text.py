import html
import os
import re

import numpy as np

from viewtrail.llm import jobs, page_text

# Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li>Menu</ul></nav><script>var x = "</p><article>";</script><div class="cookie-notice">Accept <div>all</div></div>
<article><header><h1>Head &amp; line</h1></header><p>One<b>two</b>  three<br>four<p class="ad">buy<p>Five &lt;tag&gt;
<!-- hidden > --><form>name<input></form><aside>see also</aside><section id="comments"><p>nice!</section> six</article>
<div class="sidebar">Links</div><footer>&copy; me</footer></body></html>"""


def test_surroundings_are_left_out():
    assert page_text.page_parts(PAGE) == ("Head & line Onetwo three four Five <tag> six", True)
    assert page_text.page_parts(None) == ("", False)
    assert page_text.page_parts("<p>a<nav>never closed <p>b") == ("a", False)
    assert page_text.page_parts("plain < text") == ("plain < text", False)


def test_what_holds_the_article_is_not_left_out():
    def text(page):
        return page_text.page_parts(page)[0]

    assert text('<div class="layout with-sidebar"><article>one</article></div>') == "one"
    assert text('<form id="aspnet"><nav>menu</nav><main>two</main></form>') == "two"
    assert text('<div class="widget"><p>x<div class="menu"><article>three</article></div></div>') == "three"
    assert text('<article>a<section id="social-history">b</section><p class="ad">c</p></article>') == "a b"
    assert text('<main><div class="widget"><article>four</article></div></main>') == "four"
    assert text('<div class="with-sidebar"><div role="main">role</div></div>') == "role"
    # Teasers of other articles.
    assert text('<article>five</article><aside><article>more</article></aside>') == "five"
    assert text('<nav><script>"<main>"</script>menu</nav><p>six') == "six"


def test_own_words_equal_a_plain_search():
    rng = np.random.default_rng(5)
    pages = [rng.choice(list("abc"), rng.integers(0, 40)).tolist() for _ in range(12)] + [["z"] * 30, []]
    runs = [{tuple(p[i:i + 4]) for i in range(len(p) - 3)} for p in pages]
    expected = []
    for k, page in enumerate(pages):
        others = set().union(*(r for i, r in enumerate(runs) if i != k))
        gone = {i + j for i in range(len(page) - 3) if tuple(page[i:i + 4]) in others for j in range(4)}
        expected.append([w for i, w in enumerate(page) if i not in gone])
    assert page_text.own_words(pages, 4) == expected


def test_boilerplate_of_a_host_without_marked_articles(spark):
    top = "welcome to the best site of all the world today"
    rows = [(i, f"http://a.example/{i}", f"<div>{top}</div><div>page{i} has its own words w{i}</div>", "x")
            for i in range(450)]
    rows += [(900, "http://b.example/", f"<p>{top}</p>", "x"), (901, None, None, "x"), (902, "no url", "<p>text", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in page_text.main_text(df).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == f"page{i} has its own words w{i}" for i in range(450))
    assert [got[i] for i in (900, 901, 902)] == [top, "", "text"]
    assert page_text.main_text(df.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    top, own = "welcome to the best site of all the world today", "this page has nine words of its very own"
    rows = [(1, "http://a.example/x", f"<p>{top}<p>{own}"), (2, "http://a.example/mirror", f"<div>{top}</div>{own}"),
            (3, "http://a.example/y", f"<p>{top}<p>other")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_text(df).collect()} == {1: own, 2: own, 3: "other"}


def test_boilerplate_on_few_pages_of_a_large_host(spark):
    """Every menu stands on two of 450 pages only, mostly in different groups."""
    rows = [(i, f"http://a.example/{i}", f"<p>text own{i}<p>menu of section s{i // 2} with a b c d e<p>end{i}")
            for i in range(450)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_text(df).collect()} == {i: f"text own{i} end{i}" for i in range(450)}


def test_corpus_articles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = jobs.page_main_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id], re.S)[1]
        plain = re.sub(r"</?b>", "", article)
        assert r.text == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", plain)).split())
        assert r.n_chars == len(r.text)


def test_omitted_tags_headers_and_comment_lists():
    for page, text in [
            ("<html><head><title>T</title><meta charset=utf-8><body><p>Text</p></body>", "Text"),
            ("<head><title>T</title><link rel=x><p>Text", "Text"),
            ("<head><script>document.write('<p>no</p>')</script><style>p {}</style></head><p>Text", "Text"),
            ("<p>One <svg viewBox='0 0 1 1' /> two</p><svg><text>no</text></svg><p>three", "One two three"),
            ('<div class="site-header">Site</div><div class="masthead big">Site</div><p>Text', "Text"),
            ('<article><div class="header">Title</div><p>Text<div class="comment-list"><p>Me too</div></article>', "Title Text"),
            ('<article><section id="comment-on-history">Text</section></article>', "Text")]:
        assert page_text.page_parts(page)[0] == text


def test_text_around_a_marked_article_is_compared_too(spark):
    """Made-up pages: of what stands around the article, a lead is the page's
    own, while the site's slogan and a teaser of another article are not."""
    slogan = "the best news of all the world on one site"
    lead = "w{0} leads page {0} with x{0} y{0} z{0} of its{0} own{0}"
    body = "article {0} starts a{0} b{0} c{0} d{0} e{0} f{0} g{0} and quotes the best news of all the world on one site"
    teaser = "starts a{0} b{0} c{0} d{0} e{0} f{0} g{0}"

    def page(i, other):
        return (f"<div>{slogan}</div><p>{lead.format(i)}</p><article>{body.format(i)}</article><i>short</i>"
                f"<div>{teaser.format(other)}</div>")

    for n in (3, 450):  # the larger host is compared in several groups
        df = spark.createDataFrame([(i, "http://a.example/", page(i, (i + 1) % n)) for i in range(n)],
                                   "page_id long, url string, html string")
        got = {r.page_id: r.text for r in page_text.main_text(df).collect()}
        assert got == {i: f"{lead.format(i)} {body.format(i)}" for i in range(n)}
