"""Analytics over the loaded tables beyond the eleven reports: global
rankings, per-account profiles, sessions, time-ordered lookups, graph and
series analyses, data-quality summaries.

Every function takes DataFrames and returns a DataFrame; aggregation is
pushed before joins so the watch table is reduced before it meets anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.functions.text import normal_query, utf8_bytes
from viewtrail.functions.times import calendar_day, month_label
from viewtrail.operators import graph, series, sessions
from viewtrail.operators.asof import next_watch
from viewtrail.operators.keyed import top_k_per_group
from viewtrail.plans.reports import DEFAULT_CUTOFF, ntz

# Default time range of the ad-hoc watch extract: the spring of 2020.
DEFAULT_RANGE = ("2020-03-01 00:00:00", "2020-07-01 00:00:00")


def _mode_struct(count_col: str, value_col: str) -> F.Column:
    """Struct ordering the most frequent value first, then the smallest
    value: min() over it picks the mode with ties to the smallest."""
    return F.when(F.col(value_col).isNotNull(),
                  F.struct((-F.col(count_col)).alias("neg"), F.col(value_col).alias("v")))


# Global rankings ---------------------------------------------------------

def global_top_videos(watch: DataFrame, k: int = 100) -> DataFrame:
    """The k videos watched by most distinct accounts (then most watches,
    then URL); title is the video's most frequent non-null title.

    Titles are counted only for the k chosen videos (a broadcast semi join
    of k rows), not for the whole catalog.
    """
    per_account = watch.groupBy("video_url", "account_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_account.groupBy("video_url").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("watches"))
    top = counts.orderBy(F.col("accounts").desc(), F.col("watches").desc(), F.col("video_url").asc()).limit(k)
    chosen = watch.join(F.broadcast(top.select("video_url")), "video_url", "left_semi")
    per_title = chosen.groupBy("video_url", "title").agg(F.count(F.lit(1)).alias("n"))
    titles = per_title.groupBy("video_url").agg(F.min(_mode_struct("n", "title")).alias("m")) \
        .select("video_url", F.col("m.v").alias("title"))
    return top.join(titles, "video_url", "left").select("video_url", "title", "accounts", "watches")


def global_top_queries(search: DataFrame, k: int = 100) -> DataFrame:
    """The k normalised queries used by most distinct accounts."""
    per_account = (search.withColumn("normal_query", normal_query("search_query"))
                   .groupBy("normal_query", "account_id").agg(F.count(F.lit(1)).alias("n")))
    counts = per_account.groupBy("normal_query").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("searches"))
    return counts.orderBy(F.col("accounts").desc(), F.col("searches").desc(),
                          F.col("normal_query").asc()).limit(k)


def daily_active_accounts(watch: DataFrame) -> DataFrame:
    per = watch.groupBy(calendar_day("watch_ts").alias("watch_day"), "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("length_s", F.lit(0))).alias("s"))
    return per.groupBy("watch_day").agg(
        F.count(F.lit(1)).alias("active_accounts"), F.sum("n").alias("watches"),
        F.sum("s").cast("long").alias("watch_seconds"))


def channel_audience(watch: DataFrame, subs: DataFrame) -> DataFrame:
    """Per channel URL: accounts watching, accounts subscribed, and both."""
    w = watch.where(F.col("channel_url").isNotNull()).groupBy("channel_url", "account_id") \
        .agg(F.lit(True).alias("w"))
    s = subs.where(F.col("channel_url").isNotNull()).groupBy("channel_url", "account_id") \
        .agg(F.lit(True).alias("s"))
    both = w.join(s, ["channel_url", "account_id"], "full")
    return both.groupBy("channel_url").agg(
        F.count("w").alias("watchers"), F.count("s").alias("subscribers"),
        F.count_if(F.col("w").isNotNull() & F.col("s").isNotNull()).alias("both"))


def top_commented_videos(comments: DataFrame, k: int = 20) -> DataFrame:
    per = comments.groupBy("video_url", "account_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per.groupBy("video_url").agg(F.sum("n").alias("comments"),
                                          F.count(F.lit(1)).alias("accounts"))
    return counts.orderBy(F.col("comments").desc(), F.col("video_url").asc_nulls_last()).limit(k)


def unknown_length_videos(watch: DataFrame) -> DataFrame:
    per = watch.where(F.col("length_s").isNull()).groupBy("video_url", "account_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("video_url").agg(F.sum("n").alias("watches"), F.count(F.lit(1)).alias("accounts"))


def channel_name_variants(watch: DataFrame, subs: DataFrame) -> DataFrame:
    """Channel URLs seen under two or more exact names (watches and subscriptions)."""
    pairs = (watch.select("channel_url", "channel_name")
             .unionByName(subs.select("channel_url", "channel_name"))
             .where(F.col("channel_url").isNotNull() & F.col("channel_name").isNotNull())
             .groupBy("channel_url", "channel_name").agg(F.lit(1).alias("_one")))
    return (pairs.groupBy("channel_url")
            .agg(F.sort_array(F.collect_list("channel_name")).alias("names"),
                 F.count(F.lit(1)).alias("n_names"))
            .where(F.col("n_names") >= 2))


def search_query_variants(search: DataFrame) -> DataFrame:
    """Normal forms reached by two or more distinct raw query texts."""
    s = search.withColumn("normal_query", normal_query("search_query"))
    raw = s.groupBy("normal_query", "search_query").agg(F.count(F.lit(1)).alias("n"))
    variants = raw.groupBy("normal_query").agg(
        F.sort_array(F.collect_list("search_query")).alias("variants"),
        F.sum("n").alias("searches")).where(F.size("variants") >= 2)
    accounts = s.groupBy("normal_query", "account_id").agg(F.lit(1).alias("_one")) \
        .groupBy("normal_query").agg(F.count(F.lit(1)).alias("accounts"))
    return variants.join(accounts, "normal_query").select("normal_query", "variants", "searches", "accounts")


# Per-account profiles ---------------------------------------------------

def _period(ts_col: str, cutoff) -> F.Column:
    return F.when(F.col(ts_col) <= ntz(cutoff), F.lit("before")).otherwise(F.lit("after"))


def title_shift(watch: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    before = F.col("watch_ts") <= ntz(cutoff)
    return (watch.groupBy("account_id", "title", "channel_name")
            .agg(F.count_if(before).alias("views_before"), F.count_if(~before).alias("views_after"))
            .withColumn("change", F.col("views_after") - F.col("views_before")))


def habit_shift(watch: DataFrame, search: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per account and period (before / after the cutoff): volumes, active
    days, per-day averages and summed video length."""
    w = (watch.groupBy("account_id", _period("watch_ts", cutoff).alias("period"),
                       calendar_day("watch_ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("length_s", F.lit(0))).alias("sec"))
         .groupBy("account_id", "period")
         .agg(F.sum("n").alias("watches"), F.count(F.lit(1)).alias("watch_days"),
              F.sum("sec").alias("watch_seconds")))
    s = (search.groupBy("account_id", _period("search_ts", cutoff).alias("period"),
                        calendar_day("search_ts").alias("day"))
         .agg(F.count(F.lit(1)).alias("n"))
         .groupBy("account_id", "period")
         .agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("search_days")))
    j = w.join(s, ["account_id", "period"], "full")
    zero = F.lit(0).cast("long")
    return j.select(
        "account_id", "period",
        F.coalesce("watches", zero).alias("watches"),
        F.coalesce("watch_days", zero).alias("watch_days"),
        F.try_divide(F.col("watches").cast("double"), F.col("watch_days")).alias("watches_per_day"),
        F.coalesce("searches", zero).alias("searches"),
        F.coalesce("search_days", zero).alias("search_days"),
        F.try_divide(F.col("searches").cast("double"), F.col("search_days")).alias("searches_per_day"),
        F.coalesce("watch_seconds", zero).cast("long").alias("watch_seconds"))


def monthly_activity(watch: DataFrame, search: DataFrame, comments: DataFrame) -> DataFrame:
    w = (watch.groupBy("account_id", month_label("watch_ts").alias("month"), "video_url")
         .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("length_s", F.lit(0))).alias("sec"))
         .groupBy("account_id", "month")
         .agg(F.sum("n").alias("watches"), F.count(F.lit(1)).alias("distinct_videos"),
              F.sum("sec").alias("watch_seconds")))
    s = search.groupBy("account_id", month_label("search_ts").alias("month")) \
        .agg(F.count(F.lit(1)).alias("searches"))
    c = comments.groupBy("account_id", month_label("comment_ts").alias("month")) \
        .agg(F.count(F.lit(1)).alias("comments"))
    j = w.join(s, ["account_id", "month"], "full").join(c, ["account_id", "month"], "full")
    zero = F.lit(0).cast("long")
    return j.select("account_id", "month",
                    F.coalesce("watches", zero).alias("watches"),
                    F.coalesce("searches", zero).alias("searches"),
                    F.coalesce("comments", zero).alias("comments"),
                    F.coalesce("distinct_videos", zero).alias("distinct_videos"),
                    F.coalesce("watch_seconds", zero).cast("long").alias("watch_seconds"))


def subscribed_watch_share(watch: DataFrame, subs: DataFrame) -> DataFrame:
    per = watch.groupBy("account_id", month_label("watch_ts").alias("month"), "channel_url") \
        .agg(F.count(F.lit(1)).alias("n"))
    subscribed = subs.where(F.col("channel_url").isNotNull()) \
        .groupBy("account_id", "channel_url").agg(F.lit(True).alias("sub"))
    j = per.join(subscribed, ["account_id", "channel_url"], "left")
    return (j.groupBy("account_id", "month")
            .agg(F.sum("n").alias("watches"),
                 F.sum(F.when(F.col("sub"), F.col("n")).otherwise(0)).alias("subscribed_watches"))
            .withColumn("share", F.col("subscribed_watches") / F.col("watches")))


def subscribed_never_watched(subs: DataFrame, watch: DataFrame) -> DataFrame:
    watched = watch.where(F.col("channel_url").isNotNull()) \
        .groupBy("account_id", "channel_url").agg(F.lit(1).alias("_one"))
    return subs.join(watched, ["account_id", "channel_url"], "left_anti") \
        .select("account_id", "channel_id", "channel_name", "channel_url")


def new_channels_monthly(watch: DataFrame) -> DataFrame:
    w = watch.where(F.col("channel_url").isNotNull())
    per = w.groupBy("account_id", month_label("watch_ts").alias("month"), "channel_url") \
        .agg(F.min("watch_ts").alias("first_ts"))
    first = per.groupBy("account_id", "channel_url").agg(F.min("month").alias("month")) \
        .groupBy("account_id", "month").agg(F.count(F.lit(1)).alias("new_channels"))
    channels = per.groupBy("account_id", "month").agg(F.count(F.lit(1)).alias("channels"))
    return channels.join(first, ["account_id", "month"], "left").select(
        "account_id", "month", F.coalesce("new_channels", F.lit(0)).cast("long").alias("new_channels"),
        "channels")


def rewatched_videos(watch: DataFrame) -> DataFrame:
    return (watch.groupBy("account_id", "video_url")
            .agg(F.count(F.lit(1)).alias("watches"), F.min("watch_ts").alias("first_watch"),
                 F.max("watch_ts").alias("last_watch"))
            .where(F.col("watches") >= 2))


def hourly_profile(watch: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return watch.groupBy("account_id", _period("watch_ts", cutoff).alias("period"),
                         F.hour("watch_ts").alias("hour")).agg(F.count(F.lit(1)).alias("watches"))


def weekday_profile(watch: DataFrame) -> DataFrame:
    per_day = watch.groupBy("account_id", calendar_day("watch_ts").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy("account_id", (F.weekday("day") + 1).alias("weekday"))
            .agg(F.sum("n").alias("watches"), F.count(F.lit(1)).alias("active_days"))
            .withColumn("avg_per_active_day", F.col("watches") / F.col("active_days")))


def top_channels(watch: DataFrame, k: int = 10) -> DataFrame:
    per = watch.groupBy("account_id", "channel_url", "channel_name").agg(F.count(F.lit(1)).alias("n"))
    grouped = per.groupBy("account_id", "channel_url").agg(
        F.sum("n").alias("watches"), F.min(_mode_struct("n", "channel_name")).alias("m"))
    top = top_k_per_group(grouped, ["account_id"],
                          [F.col("watches").desc(), F.col("channel_url").asc_nulls_last()], k)
    return top.select("account_id", "channel_url", F.col("m.v").alias("channel_name"), "watches")


def longest_watch_streak(watch: DataFrame) -> DataFrame:
    days = watch.groupBy("account_id", calendar_day("watch_ts").alias("day")).agg(F.lit(1).alias("_one"))
    return sessions.longest_streak(days.select("account_id", "day"))


def watch_sessions(watch: DataFrame) -> DataFrame:
    return sessions.watch_sessions(watch).select(
        "account_id", "session_start", "session_end", "watches", "distinct_videos", "watch_seconds")


def next_watch_after_search(search: DataFrame, watch: DataFrame) -> DataFrame:
    nxt = next_watch(search, watch)
    return nxt.select("account_id", "search_url", "search_ts", "search_query", "next_watch_ts",
                      "next_video_url",
                      sessions.gap_seconds(F.col("next_watch_ts"), F.col("search_ts")).alias("gap_seconds"))


def search_channel_follow(search: DataFrame, watch: DataFrame) -> DataFrame:
    nxt = next_watch(search, watch).where(F.col("next_watch_ts").isNotNull())
    return nxt.groupBy("account_id", "search_query", F.col("next_channel_url").alias("channel_url")) \
        .agg(F.count(F.lit(1)).alias("follows"))


def comments_on_watched_videos(comments: DataFrame, watch: DataFrame) -> DataFrame:
    first = watch.groupBy("account_id", "video_url").agg(F.min("watch_ts").alias("first_watch"))
    j = comments.join(first, ["account_id", "video_url"], "left")
    return (j.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_if(F.col("first_watch") <= F.col("comment_ts")).alias("on_watched"))
            .withColumn("share", F.col("on_watched") / F.col("comments")))


def watch_change_point(watch: DataFrame) -> DataFrame:
    daily = watch.groupBy("account_id", calendar_day("watch_ts").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return series.change_point(series.daily_series(daily))


def daily_watch_forecast(watch: DataFrame, exports: DataFrame, weeks: int = 8,
                         horizon_days: int = 28) -> DataFrame:
    """Per account, expected watches for each of the ``horizon_days`` days
    after its newest export, from the weekday means of the last ``weeks``
    weeks before it."""
    daily = watch.groupBy("account_id", calendar_day("watch_ts").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"))
    origin = exports.groupBy("account_id").agg(F.max("exported_at").cast("date").alias("origin_day")) \
        .join(daily.select("account_id").distinct(), "account_id", "left_semi")
    return series.weekday_mean_forecast(series.daily_series(daily), origin, weeks, horizon_days)


# Graphs -------------------------------------------------------------------

def channel_transitions(watch: DataFrame) -> DataFrame:
    """Directed channel-to-channel transitions between consecutive watches
    of an account (order: watch_ts, video_url), both channels known and
    different; weight is the number of such transitions."""
    prev = sessions.with_previous(watch, "watch_ts", "video_url", ["channel_url"])
    return (prev.where(F.col("prev_channel_url").isNotNull() & F.col("channel_url").isNotNull() &
                       (F.col("prev_channel_url") != F.col("channel_url")))
            .groupBy(F.col("prev_channel_url").alias("src"), F.col("channel_url").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def channel_transition_rank(watch: DataFrame) -> DataFrame:
    ranks = graph.pagerank(channel_transitions(watch))
    return ranks.select(F.col("node").alias("channel_url"), "rank")


def channel_cowatch_components(watch: DataFrame) -> DataFrame:
    """Channels linked when one account watched both on one day, grouped
    into connected components. Each (account, day) group links its channels
    to the group's smallest channel, which keeps connectivity without
    enumerating all pairs of the group."""
    w = watch.where(F.col("channel_url").isNotNull())
    per = w.groupBy("account_id", calendar_day("watch_ts").alias("day"), "channel_url") \
        .agg(F.lit(1).alias("_one"))
    hub = per.groupBy("account_id", "day").agg(F.min("channel_url").alias("hub"))
    edges = (per.join(hub, ["account_id", "day"])
             .where(F.col("channel_url") != F.col("hub"))
             .select(F.col("channel_url").alias("a"), F.col("hub").alias("b")).distinct())
    vertices = per.select(F.col("channel_url").alias("v")).distinct()
    comp = graph.connected_components(edges, vertices)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("v").alias("channel_url"), "component", "size")


# Exports and data quality -------------------------------------------------

def reject_reasons_summary(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("account_id").alias("accounts"),
        F.count_distinct("export_id").alias("exports"))


def width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per account, table and column: values wider (UTF-8 bytes) than the
    column width of the original relational tables."""
    out = None
    for table, widths in schemas.COLUMN_WIDTHS.items():
        df = tables[table]
        cols = list(widths)
        long = df.select("account_id", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), utf8_bytes(c).alias("bytes"),
                     F.lit(widths[c]).alias("width")) for c in cols])).alias("v"))
        part = (long.where(F.col("v.bytes") > F.col("v.width"))
                .groupBy("account_id", F.col("v.column_name").alias("column_name"))
                .agg(F.count(F.lit(1)).alias("violations"), F.max("v.bytes").cast("long").alias("max_bytes"))
                .withColumn("table_name", F.lit(table)))
        out = part if out is None else out.unionByName(part)
    return out.select("account_id", "table_name", "column_name", "violations", "max_bytes")


def account_activity_summary(exports: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    acc = exports.groupBy("account_id").agg(F.count(F.lit(1)).alias("exports"))
    w = tables["watch_history"].groupBy("account_id").agg(
        F.min("watch_ts").alias("first_watch"), F.max("watch_ts").alias("last_watch"),
        F.count(F.lit(1)).alias("watches"))
    out = acc.join(w, "account_id", "left")
    for name, col in (("search_history", "searches"), ("comments", "comments"),
                      ("subscriptions", "subscriptions"), ("rejects", "rejects")):
        c = tables[name].groupBy("account_id").agg(F.count(F.lit(1)).alias(col))
        out = out.join(c, "account_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("account_id", "exports", "first_watch", "last_watch",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("watches", "searches", "comments", "subscriptions", "rejects")])


def habit_features(watch: DataFrame, search: DataFrame, subs: DataFrame,
                   cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per account: hour-of-day and weekday shares of watches, the change of
    watches per active day across the cutoff, the share of watches on
    subscribed channels and searches per watch."""
    total = watch.groupBy("account_id").agg(F.count(F.lit(1)).alias("total"))
    by_hour = watch.groupBy("account_id", F.hour("watch_ts").alias("h")).agg(F.count(F.lit(1)).alias("n"))
    hour_vec = by_hour.groupBy("account_id").agg(F.map_from_entries(F.collect_list(F.struct("h", "n"))).alias("hm"))
    by_wd = watch.groupBy("account_id", F.weekday(calendar_day("watch_ts")).alias("d")) \
        .agg(F.count(F.lit(1)).alias("n"))
    wd_vec = by_wd.groupBy("account_id").agg(F.map_from_entries(F.collect_list(F.struct("d", "n"))).alias("dm"))
    shift = habit_shift(watch, search, cutoff)
    before = shift.where("period = 'before'").select("account_id", F.col("watches_per_day").alias("b"))
    after = shift.where("period = 'after'").select("account_id", F.col("watches_per_day").alias("a"))
    share = subscribed_watch_share(watch, subs).groupBy("account_id").agg(
        (F.sum("subscribed_watches") / F.sum("watches")).alias("sub_share"))
    searches = search.groupBy("account_id").agg(F.count(F.lit(1)).alias("searches"))
    f = (total.join(hour_vec, "account_id").join(wd_vec, "account_id")
         .join(before, "account_id", "left").join(after, "account_id", "left")
         .join(share, "account_id", "left").join(searches, "account_id", "left"))
    cols = [(F.coalesce(F.col("hm")[h], F.lit(0)) / F.col("total")).alias(f"hour_{h:02d}") for h in range(24)]
    cols += [(F.coalesce(F.col("dm")[d], F.lit(0)) / F.col("total")).alias(f"weekday_{d + 1}") for d in range(7)]
    cols += [F.coalesce(F.log1p("a") - F.log1p("b"), F.lit(0.0)).alias("shift"),
             F.coalesce("sub_share", F.lit(0.0)).alias("subscribed_share"),
             (F.coalesce("searches", F.lit(0)) / F.col("total")).alias("searches_per_watch")]
    return f.select("account_id", *cols)


def account_habit_clusters(watch: DataFrame, search: DataFrame, subs: DataFrame,
                           k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of accounts by habit features (Spark ML, scaled)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = habit_features(watch, search, subs)
    names = [c for c in feats.columns if c != "account_id"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select("account_id", "cluster", "shift", "subscribed_share",
                                         "searches_per_watch")


# Added analyses -------------------------------------------------------------

def channel_churn(watch: DataFrame) -> DataFrame:
    """Per account and month with a channel watch: channels watched for the
    last time that month (lost_channels) and channels watched that month.
    Channels last seen in an account's final month count as lost there,
    since later months are not observed."""
    per = (watch.where(F.col("channel_url").isNotNull())
           .groupBy("account_id", month_label("watch_ts").alias("month"), "channel_url")
           .agg(F.lit(1).alias("_one")))
    last = per.groupBy("account_id", "channel_url").agg(F.max("month").alias("month")) \
        .groupBy("account_id", "month").agg(F.count(F.lit(1)).alias("lost_channels"))
    channels = per.groupBy("account_id", "month").agg(F.count(F.lit(1)).alias("channels"))
    return channels.join(last, ["account_id", "month"], "left").select(
        "account_id", "month", F.coalesce("lost_channels", F.lit(0)).cast("long").alias("lost_channels"),
        "channels")


def habit_shift_significance(watch: DataFrame, cutoff=DEFAULT_CUTOFF, critical: float = 1.96) -> DataFrame:
    """Per account, whether daily watching changed across the cutoff by more
    than day-to-day noise: Welch's t-test on the zero-filled daily counts of
    the days before the cutoff's day against the days from it on.

    Columns: account_id, days_before, days_after, mean_before, mean_after,
    t_stat, welch_df, significant (|t| > ``critical``; NULL when a side has
    fewer than two days). Moments come from plain aggregates, so an
    account's days are never gathered in one place.
    """
    daily = watch.groupBy("account_id", calendar_day("watch_ts").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"))
    s = series.daily_series(daily)
    cut_day = ntz(cutoff).cast("date")
    side = F.when(F.col("day") < cut_day, F.lit("b")).otherwise(F.lit("a"))
    m = s.groupBy("account_id").agg(*[
        agg for p in ("b", "a") for agg in (
            F.count_if(side == p).alias(f"n_{p}"),
            F.avg(F.when(side == p, F.col("n"))).alias(f"mean_{p}"),
            F.var_samp(F.when(side == p, F.col("n"))).alias(f"var_{p}"))])
    se2_b = F.col("var_b") / F.col("n_b")
    se2_a = F.col("var_a") / F.col("n_a")
    enough = (F.col("n_b") >= 2) & (F.col("n_a") >= 2)
    se = F.sqrt(se2_b + se2_a)
    t = F.when(enough & (se > 0), (F.col("mean_a") - F.col("mean_b")) / se)
    dof = F.when(enough & (se > 0), (se2_b + se2_a) ** 2 / (
        se2_b ** 2 / (F.col("n_b") - 1) + se2_a ** 2 / (F.col("n_a") - 1)))
    return m.select(
        "account_id", F.col("n_b").alias("days_before"), F.col("n_a").alias("days_after"),
        F.col("mean_b").alias("mean_before"), F.col("mean_a").alias("mean_after"),
        t.alias("t_stat"), dof.alias("welch_df"),
        F.when(enough, F.coalesce(F.abs(t) > critical, F.lit(False))).alias("significant"))


def session_channel_mix(watch: DataFrame) -> DataFrame:
    """Per watch session (thirty-minute gaps, as in watch_sessions): watches,
    distinct channels (non-null channel_url) and the share of the session's
    watches on its most-watched channel (NULL channels count as their own
    group), showing whether a session stayed on one channel or wandered."""
    s = sessions.assign_sessions(watch)
    per = s.groupBy("account_id", "session_start", "channel_url").agg(F.count(F.lit(1)).alias("n"))
    return (per.groupBy("account_id", "session_start")
            .agg(F.sum("n").cast("long").alias("watches"),
                 F.count("channel_url").alias("channels"),
                 (F.max("n") / F.sum("n")).alias("top_channel_share")))


def screen_time(watch: DataFrame) -> DataFrame:
    """Per account and day with a watch, the seconds really spent watching.

    A watch lasts its video's length, but at most until the account's next later
    watch; unknown and negative lengths are 0. Watches of one moment count as one,
    the longest. Time after midnight stays with the day on which it began.
    """
    moments = (watch.groupBy("account_id", "watch_ts").agg(F.max("length_s").alias("length_s"))
               .withColumn("watch_day", calendar_day("watch_ts")))
    later_in_day = F.lead("watch_ts").over(Window.partitionBy("account_id", "watch_day").orderBy("watch_ts"))
    next_day = F.lead("first").over(Window.partitionBy("account_id").orderBy("watch_day"))
    days = (moments.groupBy("account_id", "watch_day").agg(F.min("watch_ts").alias("first"))
            .select("account_id", "watch_day", next_day.alias("next_day")))
    # Decimals add up to the same sum in any order.
    until_next = F.timestamp_diff("MICROSECOND", "watch_ts", F.coalesce("later", "next_day")).cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(6,6)")
    length = F.greatest(F.coalesce("length_s", F.lit(0)), F.lit(0)).cast("decimal(20,0)")
    return (moments.withColumn("later", later_in_day).join(days, ["account_id", "watch_day"])
            .groupBy("account_id", "watch_day")
            .agg(F.sum(F.least(length, until_next)).cast("double").alias("seconds_watched")))


def channel_retention(watch: DataFrame) -> DataFrame:
    """Per month in which accounts found channels, and number of months since: how
    many finds can be observed that long, and how many are watched in that month.

    A find is an account's first watch of a channel. It is observed up to the
    month of the account's last watch of anything.
    """
    day = calendar_day("watch_ts")
    month = F.year(day) * 12 + F.month(day) - 1
    last = watch.groupBy("account_id").agg(F.max(month).alias("last"))
    finds = (watch.where("channel_url IS NOT NULL").groupBy("account_id", "channel_url")
             .agg(F.min(month).alias("found"), F.collect_set(month).alias("months")))  # one entry a month at most
    observed = (finds.groupBy("account_id", "found").agg(F.count("*").alias("n")).join(last, "account_id")
                .groupBy("found", "last").agg(F.sum("n").alias("n"))
                .select("found", "n", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("found"))).alias("months_since"))
                .groupBy("found", "months_since").agg(F.sum("n").alias("finds")))
    watched = (finds.select("found", F.explode("months").alias("month"))
               .groupBy("found", (F.col("month") - F.col("found")).alias("months_since")).agg(F.count("*").alias("still")))
    still = F.coalesce("still", F.lit(0)).cast("long")
    return (observed.join(watched, ["found", "months_since"], "left")
            .select(F.format_string("%04d-%02d", F.floor(F.col("found") / 12), F.col("found") % 12 + 1).alias("found_month"),
                    "months_since", "finds", still.alias("still_watched"), (still / F.col("finds")).alias("retention")))
