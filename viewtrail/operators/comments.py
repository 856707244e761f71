"""Comment pages: HTML files to typed, validated comment rows.

Pages are expanded to one row per ``<li>`` with ``mapInPandas`` (the HTML
walk is the only Python step); every rule after that is a column
expression: the embedded time, the line count, the links and the body text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.functions.html_items import decode_page, list_items
from viewtrail.functions.text import empty_to_null, strip_unicode_space
from viewtrail.functions.times import extract_embedded_time

# Longest comment body kept, in characters.
MAX_COMMENT_CHARS = 255

ITEM_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lines", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(T.StringType())),
])


def _explode_pages(batches):
    for pdf in batches:
        rows = {"export_id": [], "account_id": [], "pos": [], "text": [], "lines": [], "links": []}
        for export_id, account_id, html, encoding in zip(
                pdf["export_id"], pdf["account_id"], pdf["html"], pdf["encoding"]):
            if html is None:
                continue
            enc = encoding if isinstance(encoding, str) else None
            for number, text, lines, links in list_items(decode_page(html, enc)):
                rows["export_id"].append(export_id)
                rows["account_id"].append(account_id)
                rows["pos"].append(number)
                rows["text"].append(text)
                rows["lines"].append(lines)
                rows["links"].append(links)
        if rows["pos"]:
            yield pd.DataFrame(rows, columns=list(rows))


def explode_list_items(pages: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per <li> of every page: export_id, account_id, pos (0-based
    item number), text, lines, links. Each page is decoded with its export's
    declared encoding."""
    with_encoding = pages.join(exports.select("export_id", "encoding"), "export_id", "left")
    return with_encoding.select("export_id", "account_id", "html", "encoding") \
        .mapInPandas(_explode_pages, ITEM_SCHEMA)


def parse_comment_items(items: DataFrame) -> DataFrame:
    """Decide each item's fate and project the comment columns.

    Rules in order: no embedded time or an impossible one (bad_timestamp);
    other than two lines (bad_line_count); fewer than two distinct links in
    the first line (missing_link); then the key must be present (null:comment_url).
    """
    ts = extract_embedded_time(F.col("text"))
    body = F.substring(strip_unicode_space(F.get(F.col("lines"), 1)), 1, MAX_COMMENT_CHARS)
    comment_url = empty_to_null(F.get(F.col("links"), 0))
    return items.select(
        "export_id", "account_id", "pos",
        comment_url.alias("comment_url"),
        empty_to_null(F.get(F.col("links"), F.size("links") - 1)).alias("video_url"),
        empty_to_null(body).alias("comment_text"),
        ts.alias("comment_ts"),
        F.when(ts.isNull(), F.lit("bad_timestamp"))
         .when(F.size("lines") != 2, F.lit("bad_line_count"))
         .when(F.size("links") < 2, F.lit("missing_link"))
         .when(comment_url.isNull(), F.lit("null:comment_url"))
         .alias("reason"))
