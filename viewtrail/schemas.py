"""Declared schemas of the raw export tables and of the loaded tables.

Nothing is inferred: raw tables are read with these schemas and JSON
elements are decoded with the element schemas below.
"""

from __future__ import annotations

from pyspark.sql import types as T

EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("archive_name", T.StringType()),
    T.StructField("files", T.ArrayType(T.StringType())),
])

HISTORY_RECORDS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("record", T.StringType()),
])

SEARCH_SYNC_RECORDS = T.StructType([
    T.StructField("sync_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("pos", T.LongType()),
    T.StructField("record", T.StringType()),
])

COMMENT_PAGES = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("html", T.BinaryType()),
])

SUBSCRIPTION_FILES = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("csv_text", T.StringType()),
])

VIDEO_LENGTHS = T.StructType([
    T.StructField("video_url", T.StringType()),
    T.StructField("length_s", T.LongType()),
])

RAW_TABLES = {
    "exports": EXPORTS,
    "watch_records": HISTORY_RECORDS,
    "search_records": HISTORY_RECORDS,
    "comment_pages": COMMENT_PAGES,
    "subscription_files": SUBSCRIPTION_FILES,
    "video_lengths": VIDEO_LENGTHS,
}

# Corrupt-record column filled by from_json when an element does not parse.
CORRUPT = "_corrupt"

_CHANNEL = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])

WATCH_ELEMENT = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("titleUrl", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("subtitles", T.ArrayType(_CHANNEL)),
    T.StructField(CORRUPT, T.StringType()),
])

SEARCH_ELEMENT = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("titleUrl", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

WATCH_HISTORY_COLUMNS = ["account_id", "title", "video_url", "channel_name",
                         "channel_url", "watch_ts", "length_s"]
SEARCH_HISTORY_COLUMNS = ["account_id", "search_query", "search_ts", "search_url"]
COMMENTS_COLUMNS = ["account_id", "comment_url", "video_url", "comment_text", "comment_ts"]
SUBSCRIPTIONS_COLUMNS = ["account_id", "channel_id", "channel_name", "channel_url"]
REJECTS_COLUMNS = ["account_id", "table_name", "export_id", "pos", "reason"]

TABLE_KEYS = {
    "watch_history": ["account_id", "video_url", "watch_ts"],
    "search_history": ["account_id", "search_url", "search_ts"],
    "comments": ["account_id", "comment_url"],
    "subscriptions": ["account_id", "channel_id"],
}

# Column widths in UTF-8 bytes of the original relational tables.
COLUMN_WIDTHS = {
    "comments": {"comment_url": 150, "video_url": 100, "comment_text": 255},
    "watch_history": {"title": 100, "video_url": 100, "channel_name": 30, "channel_url": 100},
    "search_history": {"search_query": 255, "search_url": 255},
    "subscriptions": {"channel_id": 30, "channel_name": 30, "channel_url": 100},
}

# Files of an export, relative to its product folder, and the raw table
# holding their content.
EXPORT_FILES = {
    "history/watch-history.json": "watch_records",
    "history/search-history.json": "search_records",
    "my-comments/my-comments.html": "comment_pages",
    "subscriptions/subscriptions.csv": "subscription_files",
}
