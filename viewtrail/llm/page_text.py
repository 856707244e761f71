"""Main text of web pages: the article without what surrounds it.

Text in menus, footers, sidebars, notices, adverts, forms, scripts and comment
sections (by element, or by a word of the class or id) is left out. What
surrounds the article element itself is never left out with it, and inside an
article only whole names count: ``social-history`` may be a chapter.

What is left of every page is compared with the other pages of its host. The
words of a group of pages are joined into one stream, and a suffix array finds
the long runs that distinct pages share: the site's boilerplate, and teasers of
other articles. Only runs of words that are the page's own remain. If a page
marks its article, that stays whole, as articles may quote each other. Around it
only long runs of own words stay, like a lead; pieces too short to be compared
are left out there.

Large hosts are cut into groups of pages of bounded size; there, runs are also
counted over the whole host, so that text shared by few pages is found in
whatever groups they are.

Defined cases: a null page has an empty text; unclosed elements end with the
page; very long pages are read whole; pages of equal text on a host count as one and
get the same result.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.tables import cut, drop, slices
from viewtrail.llm.windows import WordHashes, starts_inside, window_hashes, word_groups

SHARED_WORDS = 8
GROUP_PAGES = 200
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>?|<[!?][^>]*>?""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MAIN_ROLE = re.compile(r"""role\s*=\s*["']?main""")
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words of class and id names that mark what surrounds an article.
SURROUNDINGS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation",
                "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
                "sponsored", "subscribe", "widget"}
# Whole names of a site's header. Inside an article they may hold its title.
SITE_HEADERS = {"global-header", "header", "masthead", "page-header", "site-header", "topbar"}
COMMENTS = re.compile(r"comments?[-_]?(?:area|block|box|container|feed|form|list|section|thread|wrapper)s?")


def surrounding(name: str, attributes: str, in_article: bool) -> str:
    """Whether an element surrounds an article: "surely" by its kind or a whole
    name, "maybe" by a word of a longer name, or "" if it doesn't."""
    if name in LEFT_OUT or (name == "header" and not in_article):
        return "surely"
    if name in ("html", "body", "article", "main"):
        return ""
    names = " ".join(m[1] or m[2] or m[3] or "" for m in NAMES.finditer(attributes))
    whole = names.lower().split()
    if not SURROUNDINGS.isdisjoint(whole) or any(map(COMMENTS.fullmatch, whole)):
        return "surely"
    if not in_article and not SITE_HEADERS.isdisjoint(whole):
        return "surely"
    words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())
    return "" if in_article or SURROUNDINGS.isdisjoint(words) else "maybe"


def page_parts(page: str | None) -> tuple[str, bool]:
    """What a page's markup alone tells: its text outside its surroundings, and
    whether the page marks an article, of which alone the text then is."""
    words, article = page_words(page)
    if article is None:
        return " ".join(words), False
    return " ".join(w for begin, end in zip(article[::2], article[1::2]) for w in words[begin:end]), True


def page_words(page: str | None) -> tuple[list[str], list[int] | None]:
    """The page's words outside its surroundings, and where those of its marked
    article begin and end, in turns; None if it marks none.

    Articles in a sure surrounding are teasers or comments if the page has
    another article with text; otherwise they are what the page is about.
    """
    words, article, teasers = read_page(page or "", False)
    if teasers and not article:
        words, article, _ = read_page(page or "", True)
    return words, article


def read_page(page: str, with_teasers: bool) -> tuple[list[str], list[int] | None, bool]:
    """Words, the places of marked articles, and whether articles in sure
    surroundings were left out."""
    kept: list[str] = []
    parts = [(False, kept)]  # whether in an article, and the text
    depth = 0  # of open article or main elements
    marked = False
    skipped, nested = "", 0  # the element being left out, and how often its name is open
    begin, sure = 0, False  # where its content begins, and whether it surely is a surrounding
    wrappers: set[int] = set()  # begins of elements that hold the article
    teasers = False
    at = 0
    while at < len(page):
        tag = TAG.search(page, at)
        if not skipped and (text := page[at:tag.start() if tag else len(page)]):
            kept.append(text)
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name == "svg" and attributes.endswith("/"):
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            if not skipped:
                kept.append(" ")
            continue
        if skipped:
            if name == skipped and not attributes.endswith("/"):
                nested += -1 if closing else 1
                if name in ("p", "li") and not closing:  # these close themselves
                    nested = 0
            if nested > 0:
                if not closing and (name in ("article", "main") or MAIN_ROLE.search(attributes)):
                    if name != "article" or with_teasers or not sure:
                        wrappers.add(begin)
                        at, skipped = begin, ""
                    else:
                        teasers = True
                continue
            skipped = ""
            if closing:
                kept.append(" ")
                continue
        if name not in INLINE:
            kept.append(" ")
        if name in ("article", "main") or (name != "body" and MAIN_ROLE.search(attributes)):
            if closing:
                depth = max(0, depth - 1)
            elif name in ("article", "main"):
                depth, marked = depth + 1, True
            if parts[-1][0] != (depth > 0):
                kept = []
                parts.append((depth > 0, kept))
        elif not closing and name not in VOID and not attributes.endswith("/") and at not in wrappers:
            if kind := surrounding(name, attributes, depth > 0):
                skipped, nested, begin, sure = name, 1, at, kind == "surely"
    words: list[str] = []
    article: list[int] = []
    for inside, texts in parts:
        begin = len(words)
        words += html.unescape("".join(texts)).split()
        if inside and len(words) > begin:
            article += [begin, len(words)]
    return words, article if marked else None, teasers


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length. Only suffixes
    that were equal so far are sorted again."""
    n = len(tokens)
    order, rank = np.empty(n, np.int64), np.empty(n, np.int64)
    key, at, places, step = tokens, np.arange(n), np.arange(n), 1
    while True:
        by = np.argsort(key)
        key, at = key[by], at[by]
        order[places] = at
        begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(begins, len(key)))
        rank[at] = places[np.repeat(begins, sizes)]
        equal = np.repeat(sizes > 1, sizes)
        at, places = at[equal], places[equal]
        if not len(at):
            return order
        ahead = np.where(at + step < n, rank[np.minimum(at + step, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + ahead
        step *= 2


def own_words(pages: list[list[str]], shared: int = SHARED_WORDS,
              elsewhere: list[list[int]] | None = None) -> list[list[str]]:
    """Each page's words outside runs of ``shared`` words or more that a
    different page has too."""
    return [[w for w, c in zip(words, common.tolist()) if not c]
            for words, common in zip(pages, shared_words(pages, shared, elsewhere))]


def shared_words(pages: list[list[str]], shared: int = SHARED_WORDS,
                 elsewhere: list[list[int]] | None = None) -> list[np.ndarray]:
    """For each word of each page, whether it lies in a run of ``shared`` words
    or more that a different page has too. ``elsewhere`` lists for each page
    where runs of ``shared`` words start that pages outside of ``pages`` have."""
    ids: dict[str, int] = {}
    streams = [np.array([ids.setdefault(w, len(ids)) for w in words] + [-1 - i], np.int64)
               for i, words in enumerate(pages)]  # a mark of its own ends each page
    tokens, owner = np.concatenate(streams), np.repeat(np.arange(len(pages)), [len(s) for s in streams])
    order = suffix_array(tokens)
    padded = np.concatenate([tokens, -1 - len(pages) - np.arange(shared)])
    # Suffixes that begin with the same words are neighbours.
    same = np.ones(len(order) - 1, bool)
    for k in range(shared):
        same &= padded[order[:-1] + k] == padded[order[1:] + k]
    run = np.concatenate([[0], np.cumsum(~same)])
    first = np.full(run[-1] + 1, len(pages))
    last = np.full(run[-1] + 1, -1)
    np.minimum.at(first, run, owner[order])
    np.maximum.at(last, run, owner[order])
    starts = order[(first < last)[run]]
    if elsewhere is not None:
        begins = np.cumsum([0, *(len(s) for s in streams)])
        starts = np.concatenate([starts, *(b + np.array(at, np.int64) for b, at in zip(begins.tolist(), elsewhere))])
    edges = np.zeros(len(tokens) + shared + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + shared, -1)
    covered = np.cumsum(edges)[:len(tokens)] > 0
    ends = np.cumsum([len(s) for s in streams])
    return [covered[end - len(words) - 1:end - 1] for words, end in zip(pages, ends.tolist())]


def borders(flags: np.ndarray) -> np.ndarray:
    """Where runs of true ``flags`` begin and end, in turns."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))


def between(places: list[int], n: int) -> np.ndarray:
    """The ``n`` flags that have these ``borders``."""
    flags = np.zeros(n, bool)
    for begin, end in zip(places[::2], places[1::2]):
        flags[begin:end] = True
    return flags


def main_words(words: list[str], article: list[int] | None, common: list[int]) -> list[str]:
    """The words that make up the main text, given where the marked article and
    the runs shared with other pages are."""
    stays = ~between(common, len(words))
    if article is not None:
        inside = between(article, len(words))
        around = borders(stays & ~inside).reshape(-1, 2)
        long = around[around[:, 1] - around[:, 0] >= SHARED_WORDS]
        stays = inside | between(long.ravel().tolist(), len(words))
    return [w for w, s in zip(words, stays.tolist()) if s]


def runs_of_words(texts: DataFrame, in_article: bool) -> DataFrame:
    """Every run of words that lies wholly in a marked article, or every other
    one: host, item, at, run (a hash)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in slices(batches):
            articles = batch.column("article").to_pylist()
            for first, words, lengths in word_groups(batch.column("text").to_pylist(), memory, 200_000):
                inside = np.concatenate([between(a or [], n) for a, n in zip(articles[first:], lengths.tolist())])
                before = np.concatenate([[0], np.cumsum(inside)])
                starts = np.flatnonzero(starts_inside(lengths, SHARED_WORDS))
                starts = starts[(before[starts + SHARED_WORDS] - before[starts] == SHARED_WORDS) == in_article]
                owner = np.repeat(np.arange(len(lengths)), lengths)[starts]
                rows = pa.array(owner + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("host").take(rows), batch.column("item").take(rows),
                     pa.array((starts - (np.cumsum(lengths) - lengths)[owner]).astype(np.int32)),
                     pa.array(window_hashes(words, SHARED_WORDS)[starts].view(np.int64))], ["host", "item", "at", "run"])

    return (texts.select("host", "item", "text", "article")
            .mapInArrow(read, "host string, item long, at int, run long").distinct())


def runs_on_several_pages(texts: DataFrame) -> DataFrame | None:
    """Where runs of words outside articles start that another of a host's
    ``texts`` (host, item, text, article, around) has too: host, item,
    elsewhere. None if there are no such runs at all."""
    around = cut(runs_of_words(texts.where("around"), False))
    if around.isEmpty():
        drop(around)
        return None
    # Of the far more numerous runs in articles, only those that also stand outside of one matter.
    quoted = runs_of_words(texts.where("article is not null"), True).join(around, ["host", "run"], "left_semi")
    several = (around.select("host", "run", "item").union(quoted.select("host", "run", "item")).groupBy("host", "run")
               .agg(F.min("item").alias("least"), F.max("item").alias("most")).where("least < most"))
    found = cut(around.join(several, ["host", "run"], "left_semi")
                .groupBy("host", "item").agg(F.collect_set("at").alias("elsewhere")))
    drop(around)
    return found


def page_texts(pages: DataFrame) -> DataFrame:
    """Every page's text outside its surroundings: page_id, url, host, text, item
    (a hash of the text), article (its places), and whether there are words
    around the article."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [page_words(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"),
                 pa.array([" ".join(words) for words, _ in parts], pa.string()),
                 pa.array([article for _, article in parts], pa.list_(pa.int32())),
                 pa.array([bool(words) and article != [0, len(words)] for words, article in parts], pa.bool_())],
                ["page_id", "url", "text", "article", "around"])

    return (pages.select("page_id", "url", "html")
            .mapInArrow(read, "page_id long, url string, text string, article array<int>, around boolean")
            .withColumns({"host": host_of("url"), "item": F.xxhash64("text")}))


def host_of(url: str) -> Column:
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.coalesce(host, F.lit("")))


def runs_shared_on_hosts(texts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Where each of the ``texts`` with words around an article, or without one,
    has runs of words that another text of its host has too: host, item, common.

    ``hosts`` (host, groups) lists those of which the pages are compared in
    several groups.
    """
    repeated = runs_on_several_pages(texts.join(hosts, "host", "left_semi"))
    grouped = (texts.join(hosts, "host", "left")
               .withColumn("group", F.pmod("item", F.coalesce("groups", F.lit(1)))))
    if repeated is None:
        grouped = grouped.withColumn("elsewhere", F.lit(None).cast("array<int>"))
    else:
        grouped = grouped.join(repeated, ["host", "item"], "left")

    def compare(table: pa.Table) -> pa.Table:
        common = shared_words([t.split() for t in table.column("text").to_pylist()],
                              elsewhere=[at or [] for at in table.column("elsewhere").to_pylist()])
        found = [borders(flags).tolist() if around else []
                 for flags, around in zip(common, table.column("around").to_pylist())]
        rows = pa.array([i for i, places in enumerate(found) if places], pa.int64())
        return pa.table({"host": table.column("host").take(rows), "item": table.column("item").take(rows),
                         "common": pa.array([places for places in found if places], pa.list_(pa.int32()))})

    # Copies of a page must not count as other pages that share its text. They
    # are in one group, so this needs no shuffle of its own.
    distinct = (grouped.select("host", "group", "item", "text", "around", "elsewhere").repartition("host", "group")
                .groupBy("host", "group", "item")
                .agg(F.first("text").alias("text"), F.max("around").alias("around"), F.first("elsewhere").alias("elsewhere")))
    common = cut(distinct.groupBy("host", "group").applyInArrow(compare, "host string, item long, common array<int>"))
    if repeated is not None:
        drop(repeated)
    return common


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page."""
    texts = page_texts(pages)
    hosts = cut(pages.groupBy(host_of("url").alias("host")).agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups"))
                .where("groups > 1"))
    common = runs_shared_on_hosts(texts, hosts)
    drop(hosts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("text", "article", "common", "around")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"),
                 pa.array([" ".join(main_words(text.split(), article, common or [])) if around else text
                           for text, article, common, around in rows], pa.string())], ["page_id", "url", "text"])

    return (texts.join(common, ["host", "item"], "left").select("page_id", "url", "text", "article", "around", "common")
            .mapInArrow(choose, "page_id long, url string, text string"))
