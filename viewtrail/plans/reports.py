"""The eleven viewing-habit reports, computed for every account at once.

Each report adds ``account_id`` to every group, join and output; a limit
becomes a per-account top-k. ``by=()`` instead treats the whole input as one
account (the shape of a single person's report). Ties are broken by the
group keys ascending with NULLs last, so results are deterministic.
Aggregations run before joins wherever the join only multiplies counts, so
the large watch table is never joined row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.times import add_months_keep_time, calendar_day
from viewtrail.operators.asof import watches_at_or_after
from viewtrail.operators.keyed import top_k_per_group
from viewtrail.sources.tables import prune_years

# Moment splitting viewing into before (<=) and after (>).
DEFAULT_CUTOFF = dt.datetime(2020, 5, 15, 0, 0, 0)
# Moment the trailing twelve months of searches end at.
DEFAULT_AS_OF = dt.datetime(2021, 5, 10, 0, 0, 0)

ACCOUNT = ("account_id",)


def ntz(value) -> F.Column:
    """A TIMESTAMP_NTZ literal. Built from text, so neither the Python
    process's nor the session's time zone can shift the wall-clock value."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def _scoped(by, *dfs: DataFrame) -> list[DataFrame]:
    """Inputs ready for per-account computation.

    ``by=("account_id",)`` computes per account. ``by=()`` treats the whole
    input as one account: a constant stands in for account_id and
    ``_unscoped`` drops it from the result.
    """
    if tuple(by) == ACCOUNT:
        return list(dfs)
    if tuple(by):
        raise ValueError("by must be ('account_id',) or ()")
    return [df.withColumn("account_id", F.lit("")) for df in dfs]


def _unscoped(by, df: DataFrame) -> DataFrame:
    return df if tuple(by) == ACCOUNT else df.drop("account_id")


def top_titles(watch: DataFrame, k: int = 10, by=ACCOUNT) -> DataFrame:
    """The k most-watched titles; the NULL title counts 0."""
    (w,) = _scoped(by, watch)
    counts = w.groupBy("account_id", "title").agg(F.count("title").alias("watch_count"))
    return _unscoped(by, top_k_per_group(
        counts, ["account_id"], [F.col("watch_count").desc(), F.col("title").asc_nulls_last()], k))


def subscribed_channel_views(watch: DataFrame, subs: DataFrame, by=ACCOUNT) -> DataFrame:
    """Per subscribed channel name, the (watch, subscription) pairs with equal
    channel_name; duplicate names multiply the count."""
    w, s = _scoped(by, watch, subs)
    wc = (w.where(F.col("channel_name").isNotNull())
          .groupBy("account_id", "channel_name").agg(F.count(F.lit(1)).alias("w")))
    sc = (s.where(F.col("channel_name").isNotNull())
          .groupBy("account_id", "channel_name").agg(F.count(F.lit(1)).alias("s")))
    return _unscoped(by, wc.join(sc, ["account_id", "channel_name"]).select(
        "account_id", "channel_name", (F.col("w") * F.col("s")).alias("watch_count")))


def busiest_day(watch: DataFrame, by=ACCOUNT) -> DataFrame:
    """The day with most watches (earliest on ties), as 'YYYY-MM-DD'."""
    (w,) = _scoped(by, watch)
    daily = w.groupBy("account_id", calendar_day("watch_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(daily, ["account_id"], [F.col("n").desc(), F.col("day").asc()], 1)
    return _unscoped(by, top.select("account_id", F.col("day").cast("string").alias("watch_day")))


def average_per_active_day(df: DataFrame, ts_col: str, by=ACCOUNT) -> DataFrame:
    """Rows divided by distinct calendar days with a row.

    Two aggregation levels (per day, then per account), each combined map
    side, instead of a distinct count over a possibly huge account.
    """
    (d,) = _scoped(by, df)
    per_day = d.groupBy("account_id", calendar_day(ts_col).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    avg = F.try_divide(F.sum("n"), F.count(F.lit(1))).cast("double").alias("avg_per_day")
    if tuple(by) != ACCOUNT:
        # One row for the whole input; NULL when it is empty.
        return per_day.agg(avg)
    return per_day.groupBy("account_id").agg(avg)


def avg_watches_per_day(watch: DataFrame, by=ACCOUNT) -> DataFrame:
    return average_per_active_day(watch, "watch_ts", by)


def avg_searches_per_day(search: DataFrame, by=ACCOUNT) -> DataFrame:
    return average_per_active_day(search, "search_ts", by)


def recent_searches(search: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12, by=ACCOUNT) -> DataFrame:
    """Per exact query, the searches whose time, moved ``months`` later
    (month-end aware, whole seconds), is strictly after ``as_of``.

    A looser bound on the raw column (``months + 1`` months back) goes first
    so the scan can skip data; the exact test follows.
    """
    (s,) = _scoped(by, search)
    bound = F.add_months(ntz(as_of).cast("date"), -(months + 1)).cast("timestamp_ntz")
    recent = (prune_years(s, lo=bound).where(F.col("search_ts") >= bound)
              .where(add_months_keep_time("search_ts", months) > ntz(as_of)))
    return _unscoped(by, recent.groupBy("account_id", "search_query").agg(
        F.count("search_query").alias("search_count")))


def top_unsubscribed_channels(watch: DataFrame, subs: DataFrame, k: int = 5, by=ACCOUNT) -> DataFrame:
    """The k channel names with most watches not matched by a subscription
    with a URL.

    Equivalent to the left join on channel_name filtered on a NULL
    subscription URL: a watch group with no same-name subscription keeps one
    pair per watch, otherwise one pair per (watch, URL-less subscription).
    """
    w, s = _scoped(by, watch, subs)
    wc = w.groupBy("account_id", "channel_name").agg(F.count("video_url").alias("w"))
    sc = (s.where(F.col("channel_name").isNotNull())
          .groupBy("account_id", "channel_name")
          .agg(F.count(F.lit(1)).alias("s_all"),
               F.count_if(F.col("channel_url").isNull()).alias("s_no_url")))
    joined = wc.join(sc, ["account_id", "channel_name"], "left")
    pairs = F.when(F.col("s_all").isNull(), F.col("w")).otherwise(F.col("w") * F.col("s_no_url"))
    counted = joined.select("account_id", "channel_name", pairs.alias("watched_videos")) \
        .where(F.col("watched_videos") > 0)
    return _unscoped(by, top_k_per_group(
        counted, ["account_id"], [F.col("watched_videos").desc(), F.col("channel_name").asc_nulls_last()], k))


def watches_after_search(search: DataFrame, watch: DataFrame, by=ACCOUNT) -> DataFrame:
    """Per search day and query: the (search, watch at or after it) pairs,
    counted without building them. The day is not returned."""
    s, w = _scoped(by, search, watch)
    per_search = watches_at_or_after(s, w)
    return _unscoped(by, per_search.groupBy("account_id", "search_day", "search_query")
                     .agg(F.sum("after").cast("long").alias("watch_count"))
                     .where(F.col("watch_count") > 0)
                     .select("account_id", "search_query", "watch_count"))


def top_watch_time_days(watch: DataFrame, k: int = 5, by=ACCOUNT) -> DataFrame:
    """The k days with the most summed video length (NULL as 0)."""
    (w,) = _scoped(by, watch)
    per_day = w.groupBy("account_id", calendar_day("watch_ts").alias("day")).agg(
        F.sum(F.coalesce("length_s", F.lit(0))).cast("long").alias("watch_seconds"))
    top = top_k_per_group(per_day, ["account_id"], [F.col("watch_seconds").desc(), F.col("day").asc()], k)
    return _unscoped(by, top.select("account_id", F.col("day").cast("string").alias("watch_day"),
                                    "watch_seconds"))


def _top_videos(watch: DataFrame, k: int, by) -> DataFrame:
    (w,) = _scoped(by, watch)
    counts = w.groupBy("account_id", "title", "channel_name").agg(F.count(F.lit(1)).alias("views"))
    return _unscoped(by, top_k_per_group(
        counts, ["account_id"], [F.col("views").desc(), F.col("title").asc_nulls_last(),
                                 F.col("channel_name").asc_nulls_last()], k))


def top_videos_before(watch: DataFrame, cutoff=DEFAULT_CUTOFF, k: int = 5, by=ACCOUNT) -> DataFrame:
    """The k most-viewed (title, channel) at or before ``cutoff``."""
    return _top_videos(prune_years(watch, hi=ntz(cutoff)).where(F.col("watch_ts") <= ntz(cutoff)), k, by)


def top_videos_after(watch: DataFrame, cutoff=DEFAULT_CUTOFF, k: int = 5, by=ACCOUNT) -> DataFrame:
    """The k most-viewed (title, channel) strictly after ``cutoff``."""
    return _top_videos(prune_years(watch, lo=ntz(cutoff)).where(F.col("watch_ts") > ntz(cutoff)), k, by)


def all_reports(tables: dict[str, DataFrame], cutoff=DEFAULT_CUTOFF,
                as_of=DEFAULT_AS_OF, months: int = 12, by=ACCOUNT) -> dict[str, DataFrame]:
    """The eleven reports over the loaded tables, by report name."""
    w, s, subs = tables["watch_history"], tables["search_history"], tables["subscriptions"]
    return {
        "top_titles": top_titles(w, by=by),
        "subscribed_channel_views": subscribed_channel_views(w, subs, by=by),
        "busiest_day": busiest_day(w, by=by),
        "avg_watches_per_day": avg_watches_per_day(w, by=by),
        "recent_searches": recent_searches(s, as_of, months, by=by),
        "top_unsubscribed_channels": top_unsubscribed_channels(w, subs, by=by),
        "avg_searches_per_day": avg_searches_per_day(s, by=by),
        "watches_after_search": watches_after_search(s, w, by=by),
        "top_watch_time_days": top_watch_time_days(w, by=by),
        "top_videos_before": top_videos_before(w, cutoff, by=by),
        "top_videos_after": top_videos_after(w, cutoff, by=by),
    }
