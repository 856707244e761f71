"""Jobs over the raw exports themselves: inventory, changes between an
account's exports, repeated elements, and loads restricted to a sample or to
each account's newest export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.operators import comments as comment_ops
from viewtrail.operators import history
from viewtrail.operators import subscriptions as subscription_ops
from viewtrail.plans.by_account import AccountTables
from viewtrail.plans.ingest import watch_outcomes, watch_table
from viewtrail.sources.raw import RawExports, newest_export_per_account


def export_inventory(raw: RawExports) -> DataFrame:
    """Per export: raw items of each file and the listed files that arrived empty."""
    def per_export(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("export_id").agg(F.count(F.lit(1)).alias(name))

    items = comment_ops.explode_list_items(raw.comment_pages, raw.exports)
    out = (raw.exports
           .join(per_export(raw.watch_records, "watch_elements"), "export_id", "left")
           .join(per_export(raw.search_records, "search_elements"), "export_id", "left")
           .join(per_export(items, "comment_items"), "export_id", "left")
           .join(subscription_ops.record_count(raw.subscription_files)
                 .groupBy("export_id").agg(F.sum("subscription_records").alias("subscription_records")),
                 "export_id", "left"))
    zero = F.lit(0).cast("long")
    counts = {c: F.coalesce(c, zero) for c in
              ("watch_elements", "search_elements", "comment_items", "subscription_records")}
    by_file = {
        "history/watch-history.json": counts["watch_elements"],
        "history/search-history.json": counts["search_elements"],
        "my-comments/my-comments.html": counts["comment_items"],
        "subscriptions/subscriptions.csv": counts["subscription_records"],
    }
    empty = F.sort_array(F.filter(F.col("files"), lambda f: F.coalesce(
        _count_for(f, by_file), F.lit(1)) == 0))
    return out.select("export_id", "account_id", "exported_at",
                      *[counts[c].alias(c) for c in counts], empty.alias("empty_files"))


def _count_for(f, by_file):
    expr = F.lit(None).cast("long")
    for name, c in by_file.items():
        expr = F.when(f == name, c).otherwise(expr)
    return expr


def _previous_export(exports: DataFrame) -> DataFrame:
    """Per export after an account's first: the export before it (order
    exported_at, export_id). One row per export per account; the window is
    over exports, a few per account."""
    w = Window.partitionBy("account_id").orderBy("exported_at", "export_id")
    return (exports.select("account_id", "export_id", "exported_at",
                           F.lag("export_id").over(w).alias("previous_export_id"),
                           F.lag("exported_at").over(w).alias("previous_exported_at"))
            .where(F.col("previous_export_id").isNotNull()))


def subscription_changes(raw: RawExports) -> DataFrame:
    """Channels added and removed between consecutive subscription snapshots."""
    files = raw.subscription_files.select("export_id", "account_id", "csv_text")
    with_order = files.select("export_id", "account_id").join(
        raw.exports.select("export_id", "exported_at"), "export_id", "left")
    pairs = _previous_export(with_order).select("account_id", "export_id", "previous_export_id")
    ids = (subscription_ops.csv_records(files).where(F.col("channel_id").isNotNull())
           .groupBy("export_id", "channel_id").agg(F.lit(True).alias("_in")))
    cur = pairs.join(ids, "export_id").select("account_id", "export_id", "previous_export_id",
                                              "channel_id", F.lit(True).alias("in_cur"))
    prev = pairs.join(ids.withColumnRenamed("export_id", "previous_export_id"), "previous_export_id") \
        .select("account_id", "export_id", "previous_export_id", "channel_id", F.lit(True).alias("in_prev"))
    both = cur.join(prev, ["account_id", "export_id", "previous_export_id", "channel_id"], "full")
    return (both.where(F.col("in_cur").isNull() | F.col("in_prev").isNull())
            .select("account_id", "export_id", "previous_export_id", "channel_id",
                    F.when(F.col("in_cur").isNotNull(), F.lit("added")).otherwise(F.lit("removed"))
                    .alias("change")))


def export_diff(raw: RawExports) -> DataFrame:
    """Per export after an account's first: watch keys added, removed, and
    added late (watch_ts at or before the previous export's time).

    One scan and JSON decode of the watch elements: a small roles table
    (two rows per compared pair of exports, joined by broadcast when small)
    tags each valid element as belonging to the later and/or the earlier
    export of a comparison; one aggregation per (comparison, key), combined
    map side, then says on which side(s) each key is.
    """
    valid = (history.parse_watch_elements(raw.watch_records).where(F.col("reason").isNull())
             .select("export_id", "video_url", "watch_ts"))
    pairs = _previous_export(raw.exports)
    roles = (pairs.select("export_id", F.col("export_id").alias("pair"), F.lit(1).alias("cur"),
                          F.lit(0).alias("prev"))
             .unionByName(pairs.select(F.col("previous_export_id").alias("export_id"),
                                       F.col("export_id").alias("pair"), F.lit(0).alias("cur"),
                                       F.lit(1).alias("prev"))))
    sides = (valid.join(roles, "export_id")
             .groupBy("pair", "video_url", "watch_ts")
             .agg(F.max("cur").alias("in_cur"), F.max("prev").alias("in_prev")))
    late_at = pairs.select(F.col("export_id").alias("pair"), "previous_exported_at")
    added = (F.col("in_cur") == 1) & (F.col("in_prev") == 0)
    counts = (sides.join(late_at, "pair")
              .groupBy("pair")
              .agg(F.count_if(added).alias("added"),
                   F.count_if((F.col("in_cur") == 0) & (F.col("in_prev") == 1)).alias("removed"),
                   F.count_if(added & (F.col("watch_ts") <= F.col("previous_exported_at"))).alias("late"))
              .withColumnRenamed("pair", "export_id"))
    zero = F.lit(0).cast("long")
    return pairs.join(counts, "export_id", "left").select(
        "account_id", "export_id", "previous_export_id",
        *[F.coalesce(c, zero).alias(c) for c in ("added", "removed", "late")])


def duplicate_elements(raw: RawExports) -> DataFrame:
    """Within each history file, element texts occurring more than once.

    A first pass groups only (export_id, 64-bit hash of the text), so the
    shuffle carries a few bytes per element instead of the text; the exact
    texts are then grouped for the candidate elements alone, which keeps
    the answer exact under hash collisions.
    """
    def repeats(df: DataFrame, name: str) -> DataFrame:
        hashed = df.withColumn("_h", F.xxhash64("record"))
        candidates = (hashed.groupBy("export_id", "_h").agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") >= 2).select("export_id", "_h"))
        return (hashed.join(candidates, ["export_id", "_h"], "left_semi")
                .groupBy("export_id", "account_id", "record")
                .agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") >= 2)
                .select(F.lit(name).alias("table_name"), "export_id", "account_id", "first_pos",
                        "occurrences"))
    return repeats(raw.watch_records, "watch_records").unionByName(
        repeats(raw.search_records, "search_records"))


def sampled_watch_history(raw: RawExports, target: int = 1000) -> DataFrame:
    """Watch history loaded from a stride sample of every watch file."""
    sample = history.stride_sample(raw.watch_records, target)
    return watch_table(watch_outcomes(sample, raw.exports), raw.video_lengths)


def latest_export_watch_history(raw: RawExports) -> DataFrame:
    """Watch history as each account's newest export shows it."""
    newest = (raw.exports.groupBy("account_id")
              .agg(F.max(F.struct("exported_at", "export_id")).alias("n"))
              .select(F.col("n.export_id").alias("export_id")))
    records = raw.watch_records.join(newest, "export_id", "left_semi")
    return watch_table(watch_outcomes(records, raw.exports), raw.video_lengths)


def refresh_latest_watch_history(raw: RawExports, root: str) -> DataFrame:
    """``latest_export_watch_history`` as a table below ``root``, in which only
    the accounts are replaced whose rows may have changed: those with another
    newest export than before, and all after a change of the video lengths."""
    stored = AccountTables(raw.exports.sparkSession, root)
    lengths = raw.video_lengths.agg(F.sum(F.xxhash64(*raw.video_lengths.columns).cast("decimal(38,0)"))).first()[0]
    newest = newest_export_per_account(raw.exports).select(
        "account_id", "export_id", F.concat_ws("/", "export_id", F.lit(str(lengths))).alias("source"))
    changed = newest.join(stored.newest(), ["account_id", "source"], "left_anti")
    rows = latest_export_watch_history(raw.only_exports(changed)).select(*schemas.WATCH_HISTORY_COLUMNS)
    if not changed.isEmpty():
        version = uuid.uuid4().hex
        stored.write({"watch_history": rows}, version)
        stored.commit(changed, version)
    return stored.table("watch_history", rows.schema)

