"""Time-ordered lookups between searches and watches of one account.

Both operators avoid the quadratic (search, watch) pair join and never put a
whole account in one task: rows are bucketed by (account, calendar day), the
window inside a bucket handles the same day, and a small per-(account, day)
table carries what later days contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions.times import calendar_day


def watches_at_or_after(searches: DataFrame, watches: DataFrame, group_by_day: bool = True) -> DataFrame:
    """Per search: the number of the account's watches with watch_ts >= search_ts.

    Output columns: account_id, search_day, search_query, search_ts, after.
    """
    w = watches.select("account_id", F.col("watch_ts").alias("ts"))
    s = searches.select("account_id", F.col("search_ts").alias("ts"), "search_query")
    rows = (w.select("account_id", "ts", F.lit(1).alias("w"), F.lit(None).cast("string").alias("search_query"),
                     F.lit(False).alias("is_search"))
            .unionByName(s.select("account_id", "ts", F.lit(0).alias("w"), "search_query",
                                  F.lit(True).alias("is_search")))
            .withColumn("day", calendar_day("ts")))
    # Same day: watches at or after the search time (RANGE frame: ties pair).
    same_day = Window.partitionBy("account_id", "day").orderBy(F.col("ts").desc()) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    with_same = rows.withColumn("same_day", F.sum("w").over(same_day))
    # Later days: per (account, day) watch totals, summed over strictly later days.
    per_day = rows.groupBy("account_id", "day").agg(F.sum("w").alias("n"))
    later = Window.partitionBy("account_id").orderBy(F.col("day").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("later_days", F.coalesce(F.sum("n").over(later), F.lit(0))) \
        .select("account_id", "day", "later_days")
    return (with_same.where("is_search")
            .join(per_day, ["account_id", "day"])
            .select("account_id", F.col("day").alias("search_day"), "search_query",
                    F.col("ts").alias("search_ts"),
                    (F.col("same_day") + F.col("later_days")).alias("after")))


def next_watch(searches: DataFrame, watches: DataFrame) -> DataFrame:
    """Per search: the account's first watch at or after it.

    Among watches at that same first time the smallest video_url wins.
    Output: the search's columns plus next_watch_ts, next_video_url,
    next_channel_url (NULL when there is none).
    """
    watch_rows = watches.select(
        "account_id", F.col("watch_ts").alias("ts"),
        F.struct(F.col("watch_ts").alias("t"), F.col("video_url").alias("u"),
                 F.col("channel_url").alias("c")).alias("watch"),
        F.lit(None).cast("string").alias("search_url"),
        F.lit(None).cast("string").alias("search_query"))
    search_rows = searches.select(
        "account_id", F.col("search_ts").alias("ts"),
        F.lit(None).cast(watch_rows.schema["watch"].dataType).alias("watch"),
        "search_url", "search_query")
    rows = watch_rows.unionByName(search_rows).withColumn("day", calendar_day("ts"))
    # Same day: min (time, url) over rows at or after this time (RANGE: ties
    # included). Ordered descending so the frame starts at the partition's
    # beginning, which Spark evaluates incrementally (a frame running to the
    # end is re-aggregated for every row).
    same = Window.partitionBy("account_id", "day").orderBy(F.col("ts").desc()) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    with_same = rows.withColumn("same_day_next", F.min("watch").over(same))
    # Later days: the first watch of the next day that has one.
    per_day = rows.groupBy("account_id", "day").agg(F.min("watch").alias("first_watch"))
    following = Window.partitionBy("account_id").orderBy(F.col("day").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("later_next", F.min("first_watch").over(following)) \
        .select("account_id", "day", "later_next")
    found = (with_same.where(F.col("watch").isNull())
             .join(per_day, ["account_id", "day"])
             .withColumn("nxt", F.coalesce("same_day_next", "later_next")))
    return found.select(
        "account_id", "search_url", F.col("ts").alias("search_ts"), "search_query",
        F.col("nxt.t").alias("next_watch_ts"), F.col("nxt.u").alias("next_video_url"),
        F.col("nxt.c").alias("next_channel_url"))
