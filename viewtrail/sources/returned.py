"""Stored rows given back to their accounts as export files.

Each account gets one folder with the four files of an export, which the ingest
reads again without rejects. Spark renders every row as text; a task then writes
each file in order, piece by piece, so it never holds a whole account.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.functions.text import SEARCHED_PREFIX, WATCHED_PREFIX
from viewtrail.operators.subscriptions import CHANNEL_ID_HEADER, CHANNEL_TITLE_HEADER, CHANNEL_URL_HEADER

FILES = {table: file for file, table in schemas.EXPORT_FILES.items()}
#: What stands before, between and after the rows of each file.
FRAMES = {
    FILES["watch_records"]: ("[", ",\n", "]\n"),
    FILES["search_records"]: ("[", ",\n", "]\n"),
    FILES["comment_pages"]: ('<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>Comments</title></head><body><ul>\n', "\n", "\n</ul></body></html>\n"),
    FILES["subscription_files"]: (f"{CHANNEL_ID_HEADER},{CHANNEL_URL_HEADER},{CHANNEL_TITLE_HEADER}\n", "\n", "\n"),
}


def folder_name(account: Column) -> Column:
    """An account's folder: its id, with characters that paths treat specially encoded."""
    return F.concat(F.lit("account-"), F.url_encode(account))


def _element(prefix: str, title: str, url: str, ts: str, *more: Column) -> Column:
    time = F.concat(F.replace(F.col(ts).cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))
    return F.to_json(F.struct(F.concat(F.lit(prefix), title).alias("title"), F.col(url).alias("titleUrl"), time.alias("time"), *more))


def _html(column: str) -> Column:
    text = F.coalesce(column, F.lit(""))
    for char, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(char), F.lit(name))
    return text


def _cell(column: str) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(F.col(column), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(quoted, F.lit(""))


def rendered_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """account_id, file, place (what the file is ordered by) and text of every row."""
    channel = F.array(F.struct(F.col("channel_name").alias("name"), F.col("channel_url").alias("url"))).alias("subtitles")
    # A space keeps the second line of a comment without text.
    comment = F.concat(F.lit("<li>"), F.col("comment_ts").cast("string"), F.lit(': <a href="'), _html("comment_url"),
                       F.lit('">comment</a> on <a href="'), _html("video_url"), F.lit('">video</a><br>'),
                       F.coalesce(F.nullif(_html("comment_text"), F.lit("")), F.lit(" ")), F.lit("</li>"))
    subscription = F.concat_ws(",", _cell("channel_id"), _cell("channel_url"), _cell("channel_name"))
    parts = [("watch_history", "watch_records", "watch_ts", _element(WATCHED_PREFIX, "title", "video_url", "watch_ts", channel)),
             ("search_history", "search_records", "search_ts", _element(SEARCHED_PREFIX, "search_query", "search_url", "search_ts")),
             ("comments", "comment_pages", "comment_ts", comment),
             ("subscriptions", "subscription_files", "channel_id", subscription)]
    return reduce(DataFrame.unionByName, (
        tables[table].select("account_id", F.lit(FILES[source]).alias("file"), F.col(place).cast("string").alias("place"), text.alias("text"))
        for table, source, place, text in parts))


def return_account_data(tables: dict[str, DataFrame], accounts: DataFrame, root: str) -> DataFrame:
    """Write the stored rows of ``accounts`` (account_id) to folders below ``root``.

    Every account gets all four files, some perhaps without rows. An attempt's
    file takes its place only when complete, so repeated tasks do no harm.
    Returns account_id, file and items, its number of rows.
    """
    wanted = accounts.select("account_id").where("account_id IS NOT NULL").distinct()
    files = wanted.select("account_id", F.explode(F.array(*map(F.lit, FRAMES))).alias("file"),
                          F.lit(None).cast("string").alias("place"), F.lit(None).cast("string").alias("text"))
    rows = (rendered_rows(tables).join(wanted, "account_id", "left_semi").unionByName(files)
            .withColumn("folder", folder_name(F.col("account_id")))
            .repartition("account_id", "file").sortWithinPartitions("account_id", "file", F.asc_nulls_first("place"), F.asc_nulls_first("text"))
            .select("account_id", "file", "folder", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(root)
        current, out, items = None, None, 0

        def finish() -> pa.RecordBatch:
            account, file, folder = current
            out.write(FRAMES[file][2].encode())
            out.close()
            system.move(f"{base}/{folder}/{file}.{attempt}", f"{base}/{folder}/{file}")
            return pa.RecordBatch.from_pydict({"account_id": [account], "file": [file], "items": [items]})

        for batch in batches:
            for row in batch.to_pylist():
                key = (row["account_id"], row["file"], row["folder"])
                if key != current:
                    if current:
                        yield finish()
                    current, items, attempt = key, 0, uuid.uuid4().hex
                    path = f"{base}/{key[2]}/{key[1]}"
                    system.create_dir(path.rsplit("/", 1)[0])
                    out = system.open_output_stream(f"{path}.{attempt}", compression=None)
                    out.write(FRAMES[key[1]][0].encode())
                if row["text"] is not None:
                    out.write(((FRAMES[key[1]][1] if items else "") + row["text"]).encode())
                    items += 1
        if current:
            yield finish()

    written = f"{root}/_written"
    rows.mapInArrow(write, "account_id string, file string, items long").write.mode("overwrite").parquet(written)
    return accounts.sparkSession.read.parquet(written)
