"""Ordered-per-account operators without a whole account in one task.

A window over ``partitionBy(account_id)`` would send every row of a very
active account to one task. These operators instead order rows inside
(account, calendar day) buckets and carry information across days through a
per-(account, day) table, which holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.functions.times import calendar_day

SESSION_GAP_SECONDS = 30 * 60


def with_previous(df: DataFrame, ts_col: str, tie_col: str, carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for ``ts_col`` and each carried column: the values
    of the account's previous row in (ts_col, tie_col) order, NULL for the
    account's first row."""
    fields = [ts_col, tie_col] + [c for c in carry if c not in (ts_col, tie_col)]
    rows = df.withColumn("_day", calendar_day(ts_col)) \
        .withColumn("_row", F.struct(*[F.col(c) for c in fields]))
    in_day = Window.partitionBy("account_id", "_day").orderBy(ts_col, tie_col)
    rows = rows.withColumn("_prev_row", F.lag("_row").over(in_day))
    last_of_day = rows.groupBy("account_id", "_day").agg(F.max("_row").alias("_last"))
    days = Window.partitionBy("account_id").orderBy("_day")
    last_of_day = last_of_day.withColumn("_prev_day_last", F.lag("_last").over(days)) \
        .select("account_id", "_day", "_prev_day_last")
    joined = rows.join(last_of_day, ["account_id", "_day"])
    prev = F.coalesce("_prev_row", "_prev_day_last")
    out = joined
    for c in fields:
        out = out.withColumn(f"prev_{c}", prev[c])
    return out.drop("_day", "_row", "_prev_row", "_prev_day_last")


def gap_seconds(later, earlier) -> F.Column:
    """Seconds from ``earlier`` to ``later`` (NTZ timestamps), fraction kept."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(1e6)


def assign_sessions(watch: DataFrame, gap_s: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``session_start`` to every watch: a watch starts a session when
    it is the account's first or comes more than ``gap_s`` seconds after
    the previous watch; a gap of exactly ``gap_s`` continues the session.

    One window over (account, day) finds the breaks inside each day; a
    per-day summary (first and last time, last in-day break) is aggregated
    on the same partitioning; a small window over each account's days
    decides whether a day's first watch breaks from the previous active day
    and carries the session start in effect. Session starts only grow with
    time, so the start in effect is always a running maximum.
    """
    w = watch.withColumn("_day", calendar_day("watch_ts"))
    in_day = Window.partitionBy("account_id", "_day").orderBy("watch_ts", "video_url")
    prev = F.lag("watch_ts").over(in_day)
    w = w.withColumn("_break", F.when(prev.isNotNull() & (gap_seconds(F.col("watch_ts"), prev) > gap_s),
                                      F.col("watch_ts")))
    w = w.withColumn("_start_so_far", F.max("_break").over(
        in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = w.groupBy("account_id", "_day").agg(
        F.min("watch_ts").alias("_first"), F.max("watch_ts").alias("_last"),
        F.max("_break").alias("_last_break"))
    by_day = Window.partitionBy("account_id").orderBy("_day")
    prev_last = F.lag("_last").over(by_day)
    days = days.withColumn("_opens", F.when(
        prev_last.isNull() | (gap_seconds(F.col("_first"), prev_last) > gap_s), F.col("_first")))
    days = days.withColumn("_day_start_max", F.greatest("_opens", "_last_break"))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_at_day_start", F.coalesce(
        "_opens", F.max("_day_start_max").over(earlier))).select("account_id", "_day", "_at_day_start")
    return (w.join(days, ["account_id", "_day"])
            .withColumn("session_start", F.coalesce("_start_so_far", "_at_day_start"))
            .drop("_day", "_break", "_start_so_far", "_at_day_start"))


def watch_sessions(watch: DataFrame, gap_s: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: account_id, session_start, session_end, watches,
    distinct_videos, watch_seconds (NULL length as 0)."""
    return (assign_sessions(watch, gap_s)
            .groupBy("account_id", "session_start")
            .agg(F.max("watch_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("watches"),
                 F.count_distinct("video_url").alias("distinct_videos"),
                 F.sum(F.coalesce("length_s", F.lit(0))).cast("long").alias("watch_seconds")))


def longest_streak(days: DataFrame) -> DataFrame:
    """Per account, the longest run of consecutive calendar days in
    ``days`` (account_id, day; distinct), earliest run on ties.

    The window is per account but over distinct days, so it holds at most
    one row per calendar day however active the account is.
    """
    w = Window.partitionBy("account_id").orderBy("day")
    runs = (days.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
            .groupBy("account_id", "_grp")
            .agg(F.count(F.lit(1)).alias("streak_days"), F.min("day").alias("streak_start"),
                 F.max("day").alias("streak_end")))
    best = Window.partitionBy("account_id").orderBy(F.col("streak_days").desc(), F.col("streak_start"))
    return (runs.withColumn("_r", F.row_number().over(best)).where("_r = 1")
            .select("account_id", "streak_days", "streak_start", "streak_end"))
