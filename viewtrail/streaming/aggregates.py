"""Aggregates maintained by the history streams.

Each aggregate is kept per (account, calendar day) inside the buckets of the
stream's items table, so a micro-batch recomputes it exactly for the buckets
it touched; rolling the per-day rows up to their final shape is a cheap
read-time aggregation over a table far smaller than the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.functions.times import calendar_day
from viewtrail.operators.sessions import SESSION_GAP_SECONDS, gap_seconds
from viewtrail.streaming.buckets import BUCKET

DAILY_COUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("watch_day", T.DateType()),
    T.StructField("watches", T.LongType()), T.StructField(BUCKET, T.IntegerType())])

SEARCH_DAY_COUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("search_day", T.DateType()),
    T.StructField("search_query", T.StringType()), T.StructField("search_count", T.LongType()),
    T.StructField("last_search_ts", T.TimestampNTZType()), T.StructField(BUCKET, T.IntegerType())])

FRAGMENTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("frag_start", T.TimestampNTZType()), T.StructField("frag_end", T.TimestampNTZType()),
    T.StructField("watches", T.LongType()), T.StructField("watch_seconds", T.LongType()),
    T.StructField("videos", T.ArrayType(T.StringType())), T.StructField(BUCKET, T.IntegerType())])


def daily_watch_counts(winners: DataFrame) -> DataFrame:
    return winners.groupBy(BUCKET, "account_id", calendar_day("watch_ts").alias("watch_day")) \
        .agg(F.count(F.lit(1)).alias("watches"))


def search_day_counts(winners: DataFrame) -> DataFrame:
    return winners.groupBy(BUCKET, "account_id", calendar_day("search_ts").alias("search_day"),
                           "search_query") \
        .agg(F.count(F.lit(1)).alias("search_count"), F.max("search_ts").alias("last_search_ts"))


def search_counts(day_counts: DataFrame) -> DataFrame:
    """Roll per-day search counts up to (account, query)."""
    return day_counts.groupBy("account_id", "search_query").agg(
        F.sum("search_count").cast("long").alias("search_count"),
        F.max("last_search_ts").alias("last_search_ts"))


def session_fragments(winners: DataFrame, gap_s: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions cut at midnight: within each (account, day), watches split by
    gaps over ``gap_s``."""
    w = winners.withColumn("day", calendar_day("watch_ts"))
    order = Window.partitionBy(BUCKET, "account_id", "day").orderBy("watch_ts", "video_url")
    prev = F.lag("watch_ts").over(order)
    w = w.withColumn("_starts", prev.isNull() | (gap_seconds(F.col("watch_ts"), prev) > gap_s))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = w.withColumn("frag_start", F.max(F.when(F.col("_starts"), F.col("watch_ts"))).over(running))
    return w.groupBy(BUCKET, "account_id", "day", "frag_start").agg(
        F.max("watch_ts").alias("frag_end"), F.count(F.lit(1)).alias("watches"),
        F.sum(F.coalesce("length_s", F.lit(0))).cast("long").alias("watch_seconds"),
        F.collect_set("video_url").alias("videos"))


def sessions_from_fragments(frags: DataFrame, gap_s: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join day fragments into sessions: a fragment continues the session of
    the previous one when it starts at most ``gap_s`` after it ends.

    The window is per account over fragments, which number at most a few
    dozen per calendar day, so its size is bounded by the calendar.
    """
    order = Window.partitionBy("account_id").orderBy("frag_start")
    prev_end = F.lag("frag_end").over(order)
    f = frags.withColumn("_starts", prev_end.isNull() | (gap_seconds(F.col("frag_start"), prev_end) > gap_s))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    f = f.withColumn("session_start", F.max(F.when(F.col("_starts"), F.col("frag_start"))).over(running))
    return f.groupBy("account_id", "session_start").agg(
        F.max("frag_end").alias("session_end"), F.sum("watches").cast("long").alias("watches"),
        F.size(F.array_distinct(F.flatten(F.collect_list("videos")))).cast("long").alias("distinct_videos"),
        F.sum("watch_seconds").cast("long").alias("watch_seconds"))
