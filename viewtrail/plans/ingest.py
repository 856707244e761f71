"""Ingest: raw exports to four validated, key-unique tables and a rejects
table.

Every raw item (JSON element, HTML list item, CSV record) gets exactly one
outcome: kept as a table row, rejected with the first reason that applies,
or (search ads only) filtered. Outcomes of one source are computed by a
single scan, one JSON decode and one hash shuffle on the table key; the
outcome frame is persisted so that the table, the rejects and the summary
are all derived from it without parsing again.

Key ties between copies of one event (the same watch in several exports, or
repeated in one file) go to the newest export, then the earliest position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.operators import comments as comment_ops
from viewtrail.operators import history
from viewtrail.operators import subscriptions as subscription_ops
from viewtrail.operators.quality import check_widths
from viewtrail.operators.keyed import KEY_RANK, newest_export_first, rank_within_key
from viewtrail.sources.raw import RawExports

TABLES = ("watch_history", "search_history", "comments", "subscriptions")


@dataclass
class Outcomes:
    """One row per raw item of one source with its fate.

    ``rows`` has the table's columns plus export_id, pos, ``reason`` (NULL
    when kept) and ``filtered`` (True when silently dropped).
    """

    table_name: str
    rows: DataFrame

    def kept(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNull() & ~F.col("filtered"))

    def rejects(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNotNull()).select(
            "account_id", F.lit(self.table_name).alias("table_name"),
            "export_id", "pos", "reason")

    def summary(self) -> DataFrame:
        return self.rows.groupBy("account_id").agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("reason").isNull() & ~F.col("filtered")).alias("kept"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.count_if(F.col("filtered")).alias("filtered"),
        ).withColumn("table_name", F.lit(self.table_name))


def _dedupe(items: DataFrame, exports: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Mark every valid item that loses its key tie as ``duplicate_key``.

    Invalid items are made singleton groups (their export_id and pos join
    the partition key), so valid and invalid items share one shuffle and no
    NULL key piles up in one task. A raw row delivered twice (same export_id
    and pos) is one item: its copies share the window and sit next to each
    other in its order, so they are dropped there without another shuffle.
    """
    invalid = F.col("reason").isNotNull() | F.col("filtered")
    with_order = items.join(exports.select("export_id", "exported_at"), "export_id", "left")
    grouped = (with_order
               .withColumn("_g_export", F.when(invalid, F.col("export_id")))
               .withColumn("_g_pos", F.when(invalid, F.col("pos"))))
    partition = key + ["_g_export", "_g_pos"]
    ranked = rank_within_key(grouped, partition, order)
    w = Window.partitionBy(*partition).orderBy(*order)
    copy = ((F.lag("export_id").over(w) == F.col("export_id")) & (F.lag("pos").over(w) == F.col("pos")))
    return (ranked.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy"))
            .withColumn("reason", F.when(~invalid & (F.col(KEY_RANK) > 1), F.lit("duplicate_key"))
                        .otherwise(F.col("reason")))
            .drop("_g_export", "_g_pos", "_copy", KEY_RANK, "exported_at"))


def video_length_lookup(video_lengths: DataFrame) -> DataFrame:
    """One length per video URL: the largest non-null length, NULL if none."""
    return video_lengths.groupBy("video_url").agg(F.max("length_s").alias("length_s"))


def _widths(parsed: DataFrame, table: str, enforce: bool) -> DataFrame:
    """With ``enforce``, values wider than the column widths reject the row
    (reason ``too_long:<column>``) before key deduplication."""
    if not enforce:
        return parsed
    return check_widths(parsed, schemas.COLUMN_WIDTHS[table], enforce=True).drop("warnings")


def watch_outcomes(records: DataFrame, exports: DataFrame, enforce_widths: bool = False) -> Outcomes:
    parsed = history.parse_watch_elements(records).withColumn("filtered", F.lit(False))
    parsed = _widths(parsed, "watch_history", enforce_widths)
    rows = _dedupe(parsed, exports, schemas.TABLE_KEYS["watch_history"], newest_export_first())
    return Outcomes("watch_history", rows)


def search_outcomes(records: DataFrame, exports: DataFrame, enforce_widths: bool = False) -> Outcomes:
    parsed = _widths(history.parse_search_elements(records), "search_history", enforce_widths)
    rows = _dedupe(parsed, exports, schemas.TABLE_KEYS["search_history"], newest_export_first())
    return Outcomes("search_history", rows)


def comment_outcomes(pages: DataFrame, exports: DataFrame, enforce_widths: bool = False) -> Outcomes:
    items = comment_ops.explode_list_items(pages, exports)
    parsed = comment_ops.parse_comment_items(items).withColumn("filtered", F.lit(False))
    parsed = _widths(parsed, "comments", enforce_widths)
    rows = _dedupe(parsed, exports, schemas.TABLE_KEYS["comments"], newest_export_first())
    return Outcomes("comments", rows)


def subscription_outcomes(files: DataFrame, exports: DataFrame, enforce_widths: bool = False) -> Outcomes:
    """Only each account's newest subscriptions file counts; within it the
    record smallest by channel_name, then channel_url (NULLs last) wins a
    repeated channel id."""
    current = subscription_ops.newest_subscription_file(files, exports)
    recs = subscription_ops.csv_records(current)
    parsed = (recs.withColumn("reason", F.when(F.col("channel_id").isNull(), F.lit("null:channel_id")))
              .withColumn("filtered", F.lit(False)))
    parsed = _widths(parsed, "subscriptions", enforce_widths)
    order = [F.col("channel_name").asc_nulls_last(), F.col("channel_url").asc_nulls_last(),
             F.col("pos").asc()]
    rows = _dedupe(parsed, exports, schemas.TABLE_KEYS["subscriptions"], order)
    return Outcomes("subscriptions", rows)


def watch_table(outcomes: Outcomes, lengths: DataFrame) -> DataFrame:
    """Kept watches with their video length attached.

    The lookup is reduced to one row per URL first. The join is left outer
    on video_url: broadcast when the lookup is small, otherwise sort-merge,
    where adaptive execution splits the partition of a very popular video.
    """
    return (outcomes.kept()
            .join(video_length_lookup(lengths), "video_url", "left")
            .select(*schemas.WATCH_HISTORY_COLUMNS))


def run_concurrently(actions, max_workers: int = 6) -> list:
    """Run independent Spark actions as concurrent jobs (one thread each);
    small jobs then share the cluster instead of running one after another.
    Raises the first failure."""
    from concurrent.futures import ThreadPoolExecutor

    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


@dataclass
class IngestResult:
    watch_history: DataFrame
    search_history: DataFrame
    comments: DataFrame
    subscriptions: DataFrame
    rejects: DataFrame
    summary: DataFrame
    persisted: list
    outcomes: dict

    def tables(self) -> dict[str, DataFrame]:
        return {"watch_history": self.watch_history, "search_history": self.search_history,
                "comments": self.comments, "subscriptions": self.subscriptions,
                "rejects": self.rejects, "ingest_summary": self.summary}

    def materialize(self) -> None:
        """Compute the persisted outcomes, one concurrent job per source,
        so the outputs derived from them never compute a source twice."""
        run_concurrently([df.count for df in self.persisted])

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()


def ingest(raw: RawExports, watch_records: DataFrame | None = None,
           persist: bool = True, enforce_widths: bool = False) -> IngestResult:
    """Build all four tables, the rejects and the per-account summary.

    ``watch_records`` replaces the raw watch elements (used for the stride
    sample). With ``persist`` the per-source outcomes are kept on executor
    disk so the several outputs do not parse the sources again. With
    ``enforce_widths`` values wider than the column widths are rejected
    (``too_long:<column>``) instead of kept and reported.
    """
    exports = raw.exports
    outs = [
        watch_outcomes(watch_records if watch_records is not None else raw.watch_records, exports,
                       enforce_widths),
        search_outcomes(raw.search_records, exports, enforce_widths),
        comment_outcomes(raw.comment_pages, exports, enforce_widths),
        subscription_outcomes(raw.subscription_files, exports, enforce_widths),
    ]
    persisted = []
    if persist:
        for o in outs:
            o.rows = o.rows.persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(o.rows)
    by_name = {o.table_name: o for o in outs}
    rejects = outs[0].rejects()
    for o in outs[1:]:
        rejects = rejects.unionByName(o.rejects())
    summary = outs[0].summary()
    for o in outs[1:]:
        summary = summary.unionByName(o.summary())
    summary = summary.select("account_id", "table_name", "items", "kept", "rejected", "filtered")
    return IngestResult(
        watch_history=watch_table(by_name["watch_history"], raw.video_lengths),
        search_history=by_name["search_history"].kept().select(*schemas.SEARCH_HISTORY_COLUMNS),
        comments=by_name["comments"].kept().select(*schemas.COMMENTS_COLUMNS),
        subscriptions=by_name["subscriptions"].kept().select(*schemas.SUBSCRIPTIONS_COLUMNS),
        rejects=rejects,
        summary=summary,
        persisted=persisted,
        outcomes=by_name,
    )
