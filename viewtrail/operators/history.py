"""Watch and search history: JSON elements to typed, validated rows.

Each raw row holds one element of an export's history array. Elements are
decoded with a declared schema (``from_json``); the element's validity is
decided with column expressions, and the first failing rule becomes the
row's ``reason``. Everything here is narrow (no shuffle) except the join to
the export list for the winner order, which Spark broadcasts when the export
list is small and sort-merges with skew splitting otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.functions.text import (SEARCHED_PREFIX, WATCHED_PREFIX, WATCHED_WORD,
                                      after_prefix, empty_to_null, strip_prefix)
from viewtrail.functions.times import parse_activity_time


def _first_reason(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else NULL."""
    expr = None
    for cond, reason in reversed(rules):
        expr = F.when(cond, F.lit(reason)) if expr is None else F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def is_json_object(record: Column, parsed: Column) -> Column:
    """True when the whole element text is one JSON object.

    The decoder stops after the first value and ignores what follows. Put
    inside an array and inside an object, text after the value can close at
    most one of the two, so both must hold exactly one value. Only when the
    decoder found a fault is the text parsed again, to tell a malformed or
    non-object element from an object with one mistyped field.
    """
    single = ((F.json_array_length(F.concat(F.lit("["), record, F.lit("]"))) == 1)
              & (F.size(F.json_object_keys(F.concat(F.lit('{"x":'), record, F.lit("}")))) == 1))
    entries = F.from_json(record, "map<string,string>", {"allowSingleQuotes": "false"})
    well_formed = F.when(parsed[schemas.CORRUPT].isNull(), F.lit(True)).otherwise(entries.isNotNull())
    return F.coalesce(single & parsed.isNotNull() & well_formed, F.lit(False))


def with_export_order(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Attach ``exported_at`` of each element's export (for winner order)."""
    return records.join(exports.select("export_id", "exported_at"), "export_id", "left")


def _decoded(records: DataFrame, schema) -> DataFrame:
    """Decode each element once and derive the shared fields once.

    The decoded struct comes out of a one-element ``explode`` (a generator):
    a filter on the parsed fields can then not be pushed below it, where
    Spark would substitute the decode into the filter and run it once per
    use. Fields used by several rules (the parsed time, the URL) get
    their own projection, so each regex and cast runs once per element.
    """
    j = F.from_json("record", schema, {"columnNameOfCorruptRecord": schemas.CORRUPT, "allowSingleQuotes": "false"})
    df = records.select("export_id", "account_id", "pos", "record", F.explode(F.array(j)).alias("e"))
    return df.select("export_id", "account_id", "pos", "e",
                     is_json_object(F.col("record"), F.col("e")).alias("_object"),
                     parse_activity_time(F.col("e.time")).alias("_ts"),
                     empty_to_null(F.col("e.titleUrl")).alias("_url"))


def parse_watch_elements(records: DataFrame) -> DataFrame:
    """Decode watch elements and decide each element's fate.

    Output columns: export_id, account_id, pos, title, video_url,
    channel_name, channel_url, watch_ts, reason (NULL for valid elements).
    Rules in order: not a JSON object (bad_record); time not shaped
    YYYY-MM-DDTHH:MM:SS[.f]Z or impossible (bad_timestamp); missing or empty
    titleUrl (null:video_url).
    """
    df = _decoded(records, schemas.WATCH_ELEMENT)
    first = F.get(F.col("e.subtitles"), 0)
    return df.select(
        "export_id", "account_id", "pos",
        empty_to_null(strip_prefix(F.col("e.title"), WATCHED_PREFIX)).alias("title"),
        F.col("_url").alias("video_url"),
        empty_to_null(first["name"]).alias("channel_name"),
        empty_to_null(first["url"]).alias("channel_url"),
        F.col("_ts").alias("watch_ts"),
        _first_reason(
            (~F.col("_object"), "bad_record"),
            (F.col("_ts").isNull(), "bad_timestamp"),
            (F.col("_url").isNull(), "null:video_url"),
        ).alias("reason"))


def parse_search_elements(records: DataFrame) -> DataFrame:
    """Decode search elements and decide each element's fate.

    Output columns: export_id, account_id, pos, search_query, search_url,
    search_ts, filtered (True for 'Watched…' ad elements, which are dropped
    silently), reason. Rules in order: not a JSON object (bad_record); bad
    time (bad_timestamp); title not starting with 'Searched for '
    (bad_prefix); empty query (null:search_query); missing or empty titleUrl
    (null:search_url).
    """
    df = _decoded(records, schemas.SEARCH_ELEMENT)
    title = F.col("e.title")
    query = after_prefix(title, SEARCHED_PREFIX)
    filtered = F.coalesce(title.startswith(WATCHED_WORD), F.lit(False))
    return df.select(
        "export_id", "account_id", "pos",
        empty_to_null(query).alias("search_query"),
        F.col("_url").alias("search_url"),
        F.col("_ts").alias("search_ts"),
        filtered.alias("filtered"),
        F.when(~filtered, _first_reason(
            (~F.col("_object"), "bad_record"),
            (F.col("_ts").isNull(), "bad_timestamp"),
            (query.isNull(), "bad_prefix"),
            (empty_to_null(query).isNull(), "null:search_query"),
            (F.col("_url").isNull(), "null:search_url"),
        )).alias("reason"))


def stride_sample(records: DataFrame, target: int = 1000) -> DataFrame:
    """Keep the elements of each file whose position is a multiple of
    ``max(1, floor(n / target))``, n being the file's element count.

    Deterministic and applied before validation. The per-file count is a
    small aggregate joined back on ``export_id``.
    """
    sizes = records.groupBy("export_id").agg(F.count(F.lit(1)).alias("_n"))
    stride = F.greatest(F.lit(1), F.floor(F.col("_n") / F.lit(target)))
    return (records.join(sizes, "export_id")
            .where(F.col("pos") % stride == 0)
            .drop("_n"))
