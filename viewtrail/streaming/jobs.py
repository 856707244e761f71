"""Stream jobs over a folder of raw export tables.

The watch stream maintains the watch_history table, its rejects, daily
watch counts and day fragments of sessions; the search stream maintains the
search_history table, its rejects and per-day query counts. Progress is
checkpointed below the session's shared folder, so running a job again
resumes where it stopped and, with no new input, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtrail.session import state_dir
from viewtrail.sources.raw import read_raw_exports
from viewtrail.streaming import aggregates
from viewtrail.streaming.history import SEARCH, WATCH, history_stream, run_history_stream


def watch_stream(spark: SparkSession, raw_dir: str, root: str | None = None,
                 max_files_per_trigger: int | None = None):
    raw = read_raw_exports(spark, raw_dir)
    root = root or f"{state_dir(spark, raw_dir)}/stream_watch"
    return run_history_stream(
        spark, WATCH, history_stream(spark, raw_dir, "watch_records", max_files_per_trigger),
        raw.exports, raw.video_lengths, root,
        derived=[("daily_counts", aggregates.DAILY_COUNTS_SCHEMA, aggregates.daily_watch_counts),
                 ("session_fragments", aggregates.FRAGMENTS_SCHEMA, aggregates.session_fragments)])


def search_stream(spark: SparkSession, raw_dir: str, root: str | None = None,
                  max_files_per_trigger: int | None = None):
    raw = read_raw_exports(spark, raw_dir)
    root = root or f"{state_dir(spark, raw_dir)}/stream_search"
    return run_history_stream(
        spark, SEARCH, history_stream(spark, raw_dir, "search_records", max_files_per_trigger),
        raw.exports, None, root,
        derived=[("day_counts", aggregates.SEARCH_DAY_COUNTS_SCHEMA, aggregates.search_day_counts)])


def stream_ingest_watch_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables, _ = watch_stream(spark, raw_dir)
    return tables.read_table()


def stream_ingest_search_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables, _ = search_stream(spark, raw_dir)
    return tables.read_table()


def stream_daily_watch_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables, _ = watch_stream(spark, raw_dir)
    return tables.derived["daily_counts"][0].read().drop("bucket")


def stream_watch_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables, _ = watch_stream(spark, raw_dir)
    return aggregates.sessions_from_fragments(tables.derived["session_fragments"][0].read())


def stream_search_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables, _ = search_stream(spark, raw_dir)
    return aggregates.search_counts(tables.derived["day_counts"][0].read())
