"""What people look for and turn to: refined searches, completed watches, words
of titles, the weeks around a cutoff, and channels to suggest.

As elsewhere, nothing puts a whole account or a popular video into one task:
time-ordered work runs by account and day, with one carried row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.functions.text import normal_query
from viewtrail.functions.times import calendar_day
from viewtrail.operators.history import parse_search_elements
from viewtrail.operators.recommend import unseen_items
from viewtrail.plans.reports import DEFAULT_CUTOFF, ntz


def synced_searches(records: DataFrame) -> DataFrame:
    """Valid searches among the elements synced from mobile devices."""
    elements = records.select(F.col("sync_id").alias("export_id"), "account_id", "pos", "record")
    return (parse_search_elements(elements).where(F.col("reason").isNull() & ~F.col("filtered"))
            .select(*schemas.SEARCH_HISTORY_COLUMNS))


def search_refinement_chains(searches: DataFrame, gap_s: int = 300) -> DataFrame:
    """Runs of searches that extend one another and end longer than they began.

    A search continues the run of the one directly before it if at most
    ``gap_s`` seconds lie between and its query, case and spacing aside, begins
    with that one's. Copies of a search count once. Returns account_id,
    chain_start, first_search_url, chain_end, searches and queries (equal
    neighbours once).
    """
    rows = (searches.withColumn("form", normal_query("search_query")).where("form != ''")
            .groupBy("account_id", "search_ts", "search_url").agg(F.min("form").alias("form"))
            .select("account_id", calendar_day("search_ts").alias("day"), F.struct("search_ts", "search_url", "form").alias("s")))
    in_day = Window.partitionBy("account_id", "day").orderBy("s")
    days_before = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def carried(df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the largest ``value`` of all earlier days of the account."""
        per_day = df.groupBy("account_id", "day").agg(F.max(value).alias("latest"))
        per_day = per_day.select("account_id", "day", F.max("latest").over(days_before).alias(name))
        return df.join(per_day, ["account_id", "day"])

    rows = carried(rows, F.col("s"), "earlier").withColumn("before", F.coalesce(F.lag("s").over(in_day), "earlier")).drop("earlier")
    near = F.col("s.search_ts") <= F.col("before.search_ts") + F.make_dt_interval(secs=F.lit(gap_s))
    continues = F.coalesce(near & F.col("s.form").startswith(F.col("before.form")), F.lit(False))
    rows = rows.withColumn("start", F.when(~continues, F.col("s")))
    rows = carried(rows, F.col("start"), "earlier")
    start = F.coalesce(F.max("start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)), "earlier")
    new_form = F.when(F.col("start").isNotNull() | (F.col("s.form") != F.col("before.form")), F.col("s"))
    chains = (rows.select("account_id", "s", start.alias("chain"), new_form.alias("new_form"))
              .groupBy("account_id", "chain")
              .agg(F.max("s").alias("last"), F.count("*").alias("searches"), F.array_sort(F.collect_list("new_form")).alias("forms")))
    return (chains.where(F.char_length("last.form") > F.char_length("chain.form"))
            .select("account_id", F.col("chain.search_ts").alias("chain_start"), F.col("chain.search_url").alias("first_search_url"),
                    F.col("last.search_ts").alias("chain_end"), "searches", F.col("forms.form").alias("queries")))


def completed_watch_history(watch: DataFrame) -> DataFrame:
    """Every watch, with a missing title or channel taken from what other
    watches of the video say most often (ties: the smallest in binary order).

    What watches say is counted once per video before it meets them, and only
    incomplete watches are joined.
    """
    watch = watch.select(*schemas.WATCH_HISTORY_COLUMNS)
    complete = F.col("title").isNotNull() & (F.col("channel_url").isNotNull() | F.col("channel_name").isNotNull())
    titles = (watch.where("title IS NOT NULL").groupBy("video_url", "title").agg(F.count("*").alias("n"))
              .groupBy("video_url").agg(F.min(F.struct(-F.col("n"), "title")).getField("title").alias("usual_title")))
    named = F.struct(-F.col("n"), "channel_url", F.col("channel_name").isNull(), "channel_name")
    channels = (watch.where("channel_url IS NOT NULL").groupBy("video_url", "channel_url", "channel_name").agg(F.count("*").alias("n"))
                .groupBy("video_url").agg(F.min(named).alias("usual")))
    lacks_channel = F.col("channel_url").isNull() & F.col("channel_name").isNull()
    filled = (watch.where(~complete).join(titles, "video_url", "left").join(channels, "video_url", "left")
              .select("account_id", F.coalesce("title", "usual_title").alias("title"), "video_url",
                      F.when(lacks_channel, F.col("usual.channel_name")).otherwise(F.col("channel_name")).alias("channel_name"),
                      F.when(lacks_channel, F.col("usual.channel_url")).otherwise(F.col("channel_url")).alias("channel_url"),
                      "watch_ts", "length_s"))
    return watch.where(complete).unionByName(filled)


def title_word_shift(watch: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per word of watched titles, in how many watches it occurs until the
    cutoff and after it, as numbers, shares and the shares' ratio (lift).

    A word is a run of letters, combining marks and decimal digits of any
    script; case doesn't matter.
    """
    titles = (watch.where("title IS NOT NULL").groupBy("title")
              .agg(F.count_if(F.col("watch_ts") <= ntz(cutoff)).alias("before"), F.count_if(F.col("watch_ts") > ntz(cutoff)).alias("after")))
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1)), F.lower))
    total = titles.agg(F.sum("before").alias("before"), F.sum("after").alias("after")).first()
    share = {period: F.try_divide(F.col(f"watches_{period}"), F.lit(float(total[period] or 0))) for period in ("before", "after")}
    return (titles.select(F.explode(words).alias("word"), "before", "after")
            .groupBy("word").agg(F.sum("before").alias("watches_before"), F.sum("after").alias("watches_after"))
            .withColumns({f"share_{period}": column for period, column in share.items()})
            .withColumn("lift", F.try_divide("share_after", "share_before")))


def cutoff_event_study(watch: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per week around the cutoff, how many accounts are observed and the mean of
    their watches, each as a share of the account's own mean week before.

    Week k ends 7(k+1) days after the cutoff, that moment included. An account is
    observed in the full weeks between its first and last watch; weeks without a
    watch count as 0. Accounts without watches in observed weeks before the cutoff
    are left out.
    """
    moment = ntz(cutoff)
    day = F.datediff(F.col("watch_ts").cast("date"), moment.cast("date"))
    time_of_day = F.col("watch_ts") - F.col("watch_ts").cast("date").cast("timestamp_ntz")
    cut_time = moment - moment.cast("date").cast("timestamp_ntz")
    week = F.floor((day - F.when(time_of_day <= cut_time, 1).otherwise(0)) / 7).cast("int")
    on_edge = (time_of_day == cut_time) & (day % 7 == 0)
    weeks = (watch.select("account_id", week.alias("week"), on_edge.alias("on_edge"))
             .groupBy("account_id", "week").agg(F.count("*").alias("n"), F.max("on_edge").alias("on_edge")))
    span = weeks.groupBy("account_id").agg(
        (F.min("week") + 1).alias("first"), F.max(F.when(F.col("on_edge"), F.col("week")).otherwise(F.col("week") - 1)).alias("last"))
    seen = weeks.join(span, "account_id").where("week BETWEEN first AND last")
    accounts = (seen.groupBy("account_id", "first", "last").agg(F.sum(F.when(F.col("week") < 0, F.col("n"))).alias("earlier"))
                .where("first < 0 AND earlier > 0")
                .withColumn("baseline", F.col("earlier") / (F.least("last", F.lit(-1)) - F.col("first") + 1)))
    observed = (accounts.select(F.explode(F.sequence("first", "last")).alias("week"))
                .groupBy("week").agg(F.count("*").alias("accounts")))
    moved = (seen.join(accounts.select("account_id", "baseline"), "account_id")
             .groupBy("week").agg(F.sum(F.col("n") / F.col("baseline")).alias("total")))
    return (observed.join(moved, "week", "left")
            .select("week", "accounts", (F.coalesce("total", F.lit(0.0)) / F.col("accounts")).alias("mean_index")))


def channel_recommendations(watch: DataFrame, subscriptions: DataFrame, k: int = 10) -> DataFrame:
    """Per account, up to ``k`` channels it neither watches nor subscribes to that
    accounts with similar viewing watch: account_id, rank, channel_url, score."""
    seen = (watch.select("account_id", F.col("channel_url").alias("item"))
            .unionByName(subscriptions.select("account_id", F.col("channel_url").alias("item")))
            .where("item IS NOT NULL AND account_id IS NOT NULL").distinct())
    return unseen_items(seen, k).withColumnRenamed("item", "channel_url")
