"""Jobs over a folder of raw export tables: each takes (spark, raw_dir)
and returns a DataFrame.

Loading jobs build and write the tables (and rejects) below the session's
shared folder; report and analytics jobs read the stored tables. Those they
need are ingested first when the raw files have not been ingested yet.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from viewtrail import schemas
from viewtrail.plans import analytics, exports, interests, release, reports, sketches, topics
from viewtrail.plans.current_reports import CurrentReports
from viewtrail.plans.ingest import video_length_lookup
from viewtrail.plans import store
from viewtrail.plans.store import default_root, ingest_and_store, stored_folder, stored_tables
from viewtrail.session import shared_dir, state_dir
from viewtrail.sources import returned
from viewtrail.sources.raw import newest_export_per_account, read_raw_exports, table_path
from viewtrail.sources.tables import table_columns, watches_between


def tables(spark: SparkSession, raw_dir: str, *names: str) -> dict[str, DataFrame]:
    """The stored tables ``names``, by default all."""
    return stored_tables(spark, raw_dir, names=names or store.STORED)


# Loading -------------------------------------------------------------------

def ingest_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild every table from all exports; per account and table, items
    read, kept, rejected and filtered."""
    return ingest_and_store(spark, raw_dir)["ingest_summary"]


def load_watch_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return table_columns(tables(spark, raw_dir, "watch_history")["watch_history"], "watch_history")


def load_search_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return table_columns(tables(spark, raw_dir, "search_history")["search_history"], "search_history")


def load_comments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return table_columns(tables(spark, raw_dir, "comments")["comments"], "comments")


def load_subscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return table_columns(tables(spark, raw_dir, "subscriptions")["subscriptions"], "subscriptions")


def ingest_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tables(spark, raw_dir)["rejects"]


def video_lengths(spark: SparkSession, raw_dir: str) -> DataFrame:
    return video_length_lookup(read_raw_exports(spark, raw_dir).video_lengths)


def latest_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    return newest_export_per_account(read_raw_exports(spark, raw_dir).exports)


# Reports -------------------------------------------------------------------

def top_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_titles(tables(spark, raw_dir, "watch_history")["watch_history"])


def subscribed_channel_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "watch_history", "subscriptions")
    return reports.subscribed_channel_views(t["watch_history"], t["subscriptions"])


def busiest_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.busiest_day(tables(spark, raw_dir, "watch_history")["watch_history"])


def avg_watches_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.avg_watches_per_day(tables(spark, raw_dir, "watch_history")["watch_history"])


def recent_searches(spark: SparkSession, raw_dir: str, as_of=reports.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return reports.recent_searches(tables(spark, raw_dir, "search_history")["search_history"], as_of, months)


def top_unsubscribed_channels(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "watch_history", "subscriptions")
    return reports.top_unsubscribed_channels(t["watch_history"], t["subscriptions"])


def avg_searches_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.avg_searches_per_day(tables(spark, raw_dir, "search_history")["search_history"])


def watches_after_search(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "search_history", "watch_history")
    return reports.watches_after_search(t["search_history"], t["watch_history"])


def top_watch_time_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_watch_time_days(tables(spark, raw_dir, "watch_history")["watch_history"])


def top_videos_before(spark: SparkSession, raw_dir: str, cutoff=reports.DEFAULT_CUTOFF) -> DataFrame:
    return reports.top_videos_before(tables(spark, raw_dir, "watch_history")["watch_history"], cutoff)


def top_videos_after(spark: SparkSession, raw_dir: str, cutoff=reports.DEFAULT_CUTOFF) -> DataFrame:
    return reports.top_videos_after(tables(spark, raw_dir, "watch_history")["watch_history"], cutoff)


# Analytics over the loaded tables -------------------------------------------

def _w(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tables(spark, raw_dir, "watch_history")["watch_history"]


def global_top_videos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.global_top_videos(_w(spark, raw_dir))


def global_top_queries(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.global_top_queries(tables(spark, raw_dir, "search_history")["search_history"])


def daily_active_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.daily_active_accounts(_w(spark, raw_dir))


def channel_audience(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "watch_history", "subscriptions")
    return analytics.channel_audience(t["watch_history"], t["subscriptions"])


def title_shift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.title_shift(_w(spark, raw_dir))


def top_commented_videos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_commented_videos(tables(spark, raw_dir, "comments")["comments"])


def search_channel_follow(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "search_history", "watch_history")
    return analytics.search_channel_follow(t["search_history"], t["watch_history"])


def subscribed_never_watched(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "subscriptions", "watch_history")
    return analytics.subscribed_never_watched(t["subscriptions"], t["watch_history"])


def new_channels_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.new_channels_monthly(_w(spark, raw_dir))


def habit_shift(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "watch_history", "search_history")
    return analytics.habit_shift(t["watch_history"], t["search_history"])


def monthly_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "watch_history", "search_history", "comments")
    return analytics.monthly_activity(t["watch_history"], t["search_history"], t["comments"])


def subscribed_watch_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "watch_history", "subscriptions")
    return analytics.subscribed_watch_share(t["watch_history"], t["subscriptions"])


def rewatched_videos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.rewatched_videos(_w(spark, raw_dir))


def hourly_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.hourly_profile(_w(spark, raw_dir))


def weekday_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.weekday_profile(_w(spark, raw_dir))


def top_channels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_channels(_w(spark, raw_dir))


def watch_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.watch_sessions(_w(spark, raw_dir))


def next_watch_after_search(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "search_history", "watch_history")
    return analytics.next_watch_after_search(t["search_history"], t["watch_history"])


def longest_watch_streak(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.longest_watch_streak(_w(spark, raw_dir))


def watches_in_range(spark: SparkSession, raw_dir: str, start: str = analytics.DEFAULT_RANGE[0],
                     end: str = analytics.DEFAULT_RANGE[1]) -> DataFrame:
    """Stored watches of all accounts in a range (start inclusive, end
    exclusive), read from the stored table with year-folder pruning."""
    return watches_between(spark, stored_folder(spark, raw_dir), start, end)


# Which channels each account comments on: comments paired with the watches
# of the same video, counted once each.
COMMENTED_CHANNELS = """
WITH paired AS (
  SELECT c.account_id, w.channel_url, count(DISTINCT c.comment_url) AS comments, max(c.comment_ts) AS last_comment
  FROM comments c
  JOIN (SELECT DISTINCT account_id, video_url, channel_url FROM watch_history WHERE channel_url IS NOT NULL) w
    ON c.account_id = w.account_id AND c.video_url = w.video_url
  GROUP BY c.account_id, w.channel_url)
SELECT p.*, s.channel_url IS NOT NULL AS subscribed
FROM paired p
LEFT JOIN (SELECT DISTINCT account_id, channel_url FROM subscriptions) s
  ON p.account_id = s.account_id AND p.channel_url = s.channel_url
"""


def sql_on_tables(spark: SparkSession, raw_dir: str, statement: str = COMMENTED_CHANNELS) -> DataFrame:
    """Answer any SELECT over the stored tables by name."""
    return store.sql_on_tables(spark, raw_dir, statement)


def unknown_length_videos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.unknown_length_videos(_w(spark, raw_dir))


def channel_name_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "watch_history", "subscriptions")
    return analytics.channel_name_variants(t["watch_history"], t["subscriptions"])


def comments_on_watched_videos(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "comments", "watch_history")
    return analytics.comments_on_watched_videos(t["comments"], t["watch_history"])


def search_query_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.search_query_variants(tables(spark, raw_dir, "search_history")["search_history"])


def reject_reasons_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.reject_reasons_summary(tables(spark, raw_dir)["rejects"])


def width_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.width_violations(tables(spark, raw_dir))


def account_activity_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.account_activity_summary(read_raw_exports(spark, raw_dir).exports,
                                              tables(spark, raw_dir))


def channel_transition_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.channel_transition_rank(_w(spark, raw_dir))


def channel_cowatch_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.channel_cowatch_components(_w(spark, raw_dir))


def watch_change_point(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.watch_change_point(_w(spark, raw_dir))


def daily_watch_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.daily_watch_forecast(_w(spark, raw_dir), read_raw_exports(spark, raw_dir).exports)


def account_habit_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "watch_history", "search_history", "subscriptions")
    return analytics.account_habit_clusters(t["watch_history"], t["search_history"], t["subscriptions"])


# Sketches -------------------------------------------------------------------

def approx_distinct_videos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_distinct_videos(_w(spark, raw_dir))


def approx_heavy_videos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.heavy_videos(_w(spark, raw_dir))


def approx_daily_seconds_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_daily_seconds_quantiles(_w(spark, raw_dir))


def approx_channel_watchers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_channel_watchers(_w(spark, raw_dir))


# Raw exports ----------------------------------------------------------------

def export_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return exports.export_inventory(read_raw_exports(spark, raw_dir))


def subscription_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return exports.subscription_changes(read_raw_exports(spark, raw_dir))


def export_diff(spark: SparkSession, raw_dir: str) -> DataFrame:
    return exports.export_diff(read_raw_exports(spark, raw_dir))


def duplicate_elements(spark: SparkSession, raw_dir: str) -> DataFrame:
    return exports.duplicate_elements(read_raw_exports(spark, raw_dir))


def sampled_watch_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return exports.sampled_watch_history(read_raw_exports(spark, raw_dir))


def latest_export_watch_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Watch history of each account's newest export, kept as its own table, in
    which only accounts with a newer export (or all, if the video lengths
    changed) are replaced."""
    raw = read_raw_exports(spark, raw_dir)
    return exports.refresh_latest_watch_history(raw, f"{state_dir(spark, raw_dir)}/latest_watch_history")


def incremental_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Process all exports in four batches (resuming after any stop); one
    row per processed export with its raw item count."""
    from viewtrail.plans.incremental import IncrementalIngest

    root = f"{state_dir(spark, raw_dir)}/incremental"
    return IncrementalIngest(spark, read_raw_exports(spark, raw_dir), root).run(batches=4)


def compact_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bring the incremental tables up to date, then store their live rows once
    and drop superseded copies."""
    from viewtrail.plans.incremental import IncrementalIngest

    tables = IncrementalIngest(spark, read_raw_exports(spark, raw_dir), f"{state_dir(spark, raw_dir)}/incremental")
    tables.run(batches=4)
    return tables.compact()


def erase_accounts(spark: SparkSession, raw_dir: str, accounts: list[str]) -> DataFrame:
    """Remove every stored row of ``accounts`` from the tables of ``raw_dir``.
    Their raw files are the caller's to delete: a rebuild would read them."""
    return store.erase_accounts(spark, stored_folder(spark, raw_dir).rsplit("/", 1)[0], accounts)


def return_account_data(spark: SparkSession, raw_dir: str, accounts: list[str] | None = None,
                        root: str | None = None) -> DataFrame:
    """Give ``accounts`` (by default all) their stored rows back as export files
    below ``root``, by default a new folder in the shared one."""
    chosen = read_raw_exports(spark, raw_dir).exports.select("account_id")
    if accounts is not None:
        asked = spark.createDataFrame([(a,) for a in set(accounts)], "account_id string")
        chosen = chosen.join(asked, "account_id", "left_semi")
    return returned.return_account_data(tables(spark, raw_dir), chosen,
                                        root or f"{shared_dir(spark)}/viewtrail/returned-{uuid.uuid4().hex}")


def research_release(spark: SparkSession, raw_dir: str, k: int = 5, secret: str | None = None,
                     root: str | None = None) -> DataFrame:
    """Write all watches without account ids, times of day and values of fewer
    than ``k`` accounts to ``root``, by default a new folder in the shared one."""
    path = root or f"{shared_dir(spark)}/viewtrail/release-{uuid.uuid4().hex}"
    release.research_release(_w(spark, raw_dir), k, secret).write.parquet(path)
    return spark.read.parquet(path)


def report_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the eleven reports for every account from the stored tables
    and write each as its own table; returns report name and row count."""
    t = tables(spark, raw_dir)
    root = f"{default_root(spark, raw_dir)}/reports"
    out = None
    for name, df in reports.all_reports(t).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        counted = spark.read.parquet(f"{root}/{name}").groupBy().count() \
            .selectExpr(f"'{name}' AS report_name", "count AS rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def refresh_reports(spark: SparkSession, raw_dir: str, cutoff=reports.DEFAULT_CUTOFF,
                    as_of=reports.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Take in new exports year by year and bring the stored reports up to date
    after each batch; per batch, report and account, the rows that changed.
    Reports with other parameters are stored apart."""
    chosen = hashlib.sha1(f"{cutoff}|{as_of}|{months}".encode()).hexdigest()[:12]
    return CurrentReports(spark, read_raw_exports(spark, raw_dir), f"{state_dir(spark, raw_dir)}/reports-{chosen}",
                          cutoff=cutoff, as_of=as_of, months=months).run()


def channel_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.channel_churn(_w(spark, raw_dir))


def habit_shift_significance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.habit_shift_significance(_w(spark, raw_dir))


def session_channel_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.session_channel_mix(_w(spark, raw_dir))


def screen_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.screen_time(_w(spark, raw_dir))


def channel_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.channel_retention(_w(spark, raw_dir))


# Interests -------------------------------------------------------------------

def search_refinement_chains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refined searches, of the exports and of those synced from mobile devices."""
    synced = spark.read.schema(schemas.SEARCH_SYNC_RECORDS).parquet(table_path(raw_dir, "search_sync_records"))
    return interests.search_refinement_chains(
        load_search_history(spark, raw_dir).unionByName(interests.synced_searches(synced)))


def completed_watch_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return interests.completed_watch_history(_w(spark, raw_dir))


def title_word_shift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return interests.title_word_shift(_w(spark, raw_dir))


def cutoff_event_study(spark: SparkSession, raw_dir: str) -> DataFrame:
    return interests.cutoff_event_study(_w(spark, raw_dir))


def channel_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = tables(spark, raw_dir, "watch_history", "subscriptions")
    return interests.channel_recommendations(t["watch_history"], t["subscriptions"])


def title_topics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return topics.title_topics(_w(spark, raw_dir))
