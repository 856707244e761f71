"""Stream ingest equals the batch ingest whatever the arrival order and
micro-batch split, and a restart neither loses nor duplicates rows."""

import datetime
import random

from pyspark.sql import functions as F

from viewtrail.operators.sessions import watch_sessions
from viewtrail.plans.ingest import ingest
from viewtrail.sources.raw import read_raw_exports
from viewtrail.streaming import aggregates
from viewtrail.streaming.history import SEARCH, WATCH, _item_schema, history_stream, merge_items, run_history_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stage(spark, scratch, table, source, parts, seed):
    """Copy ``source`` rows into ``parts`` files named like the raw table."""
    rows = source.collect()
    random.Random(seed).shuffle(rows)
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], source.schema).coalesce(1).write.parquet(f"{scratch}/stage{i}")
    return [f"{scratch}/stage{i}" for i in range(parts)]


def _publish(spark, src_dir, dest_dir, table):
    """Land one staged chunk as new part files of the incoming table folder."""
    spark.read.parquet(src_dir).coalesce(1).write.mode("append").parquet(f"{dest_dir}/{table}.parquet")


def test_watch_stream_matches_batch_with_restart(spark, data_dir, scratch):
    raw_dir = f"{data_dir}/sf0.001"
    raw = read_raw_exports(spark, raw_dir)
    batch = ingest(raw, persist=False)
    stages = _stage(spark, scratch, "watch_records", raw.watch_records, 4, seed=1)
    incoming = f"{scratch}/incoming"
    root = f"{scratch}/state"
    derived = [("daily_counts", aggregates.DAILY_COUNTS_SCHEMA, aggregates.daily_watch_counts),
               ("session_fragments", aggregates.FRAGMENTS_SCHEMA, aggregates.session_fragments)]
    for i in (0, 1):
        _publish(spark, stages[i], incoming, "watch_records")
    tables, _ = run_history_stream(spark, WATCH, history_stream(spark, incoming, "watch_records", 1),
                                   raw.exports, raw.video_lengths, root, buckets=8, derived=derived)
    # A new run over the same checkpoint resumes: later files only.
    for i in (2, 3):
        _publish(spark, stages[i], incoming, "watch_records")
    tables, _ = run_history_stream(spark, WATCH, history_stream(spark, incoming, "watch_records", 1),
                                   raw.exports, raw.video_lengths, root, buckets=8, derived=derived)
    tables, _ = run_history_stream(spark, WATCH, history_stream(spark, incoming, "watch_records", 1),
                                   raw.exports, raw.video_lengths, root, buckets=8, derived=derived)
    assert _same(tables.read_table(), batch.watch_history)
    wanted_rejects = batch.rejects.where("table_name = 'watch_history'")
    assert _same(tables.read_rejects().select(*wanted_rejects.columns), wanted_rejects)
    counts = batch.watch_history.groupBy("account_id", F.col("watch_ts").cast("date").alias("watch_day")) \
        .agg(F.count(F.lit(1)).alias("watches"))
    assert _same(tables.derived["daily_counts"][0].read().drop("bucket"), counts)
    sessions = aggregates.sessions_from_fragments(tables.derived["session_fragments"][0].read())
    assert _same(sessions.select(*watch_sessions(batch.watch_history).columns), watch_sessions(batch.watch_history))


def test_replayed_batch_changes_nothing(spark, data_dir, scratch):
    from viewtrail.streaming.history import HistoryStreamTables, make_batch_handler

    raw = read_raw_exports(spark, f"{data_dir}/sf0.001")
    tables = HistoryStreamTables(spark, SEARCH, f"{scratch}/s")
    handle = make_batch_handler(tables, raw.exports, None, 8)
    part = raw.search_records.where("pos % 2 = 0")
    rest = raw.search_records.where("pos % 2 = 1")
    handle(part, 0)
    handle(rest, 1)
    first = tables.read_table().cache()
    first.count()
    handle(rest, 1)
    handle(part, 0)
    batch = ingest(raw, persist=False)
    assert _same(tables.read_table(), batch.search_history)
    assert _same(first, tables.read_table())


def test_a_merge_moves_the_items_once(spark):
    schema = _item_schema(WATCH)
    at = datetime.datetime(2024, 1, 1)

    def item(export_id, pos, url, reason=None):
        return ("a", export_id, pos, at, url, at, "t", "c", "u", reason, 1)

    old = spark.createDataFrame([item(1, 0, "x"), item(1, 1, None, "null:video_url")], schema)
    new = spark.createDataFrame([item(1, 0, "x"), item(2, 0, "x"), item(2, 1, "y"), item(2, 2, None, "null:video_url")], schema)
    merged = merge_items(WATCH, old, new)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted((r.export_id, r.pos, r.reason) for r in merged.collect()) == [
        (1, 0, "duplicate_key"), (1, 1, "null:video_url"), (2, 0, None), (2, 1, None), (2, 2, "null:video_url")]
