"""Streaming ingest of watch and search elements.

Each micro-batch is merged into an *items* table holding every element
considered so far with its outcome: the key winner (reason NULL), a key
loser (``duplicate_key``) or a rejected element (its reason). Valid items
are bucketed by hash of (account, calendar day of the event), so all copies
of a key share a bucket and a very active account spreads over its days;
invalid items are bucketed by (export_id, pos). Per batch only the touched
buckets are read, merged and rewritten:

    merged = outcome(existing items of touched buckets  ∪  batch items)

The merge is idempotent (items are deduplicated by export_id and pos and the
winner rule is a total order), so a batch replayed after a failure leaves
the tables as they were: the stream is exactly-once end to end. After the
items, the same buckets of the loaded table, the rejects and the per-day
aggregates are rewritten from the merged items.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail import schemas
from viewtrail.functions.times import calendar_day
from viewtrail.operators import history
from viewtrail.operators.keyed import KEY_RANK, newest_export_first, rank_within_key
from viewtrail.plans.ingest import run_concurrently, video_length_lookup
from viewtrail.sources.raw import table_path
from viewtrail.streaming.buckets import BUCKET, BucketedTable, bucket_of

DEFAULT_BUCKETS = 64


@dataclass(frozen=True)
class HistoryKind:
    table_name: str
    ts_col: str
    key: tuple[str, ...]
    payload: tuple[str, ...]


WATCH = HistoryKind("watch_history", "watch_ts", ("account_id", "video_url", "watch_ts"),
                    ("title", "channel_name", "channel_url"))
SEARCH = HistoryKind("search_history", "search_ts", ("account_id", "search_url", "search_ts"),
                     ("search_query",))


def _item_schema(kind: HistoryKind) -> T.StructType:
    cols = ["account_id", "export_id", "pos", "exported_at", *kind.key[1:], *kind.payload, "reason", BUCKET]
    types = {"export_id": T.LongType(), "pos": T.LongType(), "exported_at": T.TimestampNTZType(),
             kind.ts_col: T.TimestampNTZType(), BUCKET: T.IntegerType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in cols])


def parse_batch(kind: HistoryKind, records: DataFrame, exports: DataFrame, buckets: int) -> DataFrame:
    """Batch elements as items: outcome before key ties, bucket, export time."""
    if kind is WATCH:
        parsed = history.parse_watch_elements(records)
    else:
        parsed = history.parse_search_elements(records).where(~F.col("filtered")).drop("filtered")
    parsed = parsed.join(exports.select("export_id", "exported_at"), "export_id", "left")
    valid = F.col("reason").isNull()
    bucket = F.when(valid, bucket_of(F.col("account_id"), calendar_day(kind.ts_col), buckets=buckets)) \
        .otherwise(bucket_of(F.col("export_id"), F.col("pos"), buckets=buckets))
    return parsed.withColumn(BUCKET, bucket).select(*[f.name for f in _item_schema(kind).fields])


def merge_items(kind: HistoryKind, existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Outcome of every item of the touched buckets after adding ``batch``."""
    # One shuffle, by bucket: copies of an item and of a key share theirs.
    both = existing.unionByName(batch).repartition(BUCKET).dropDuplicates([BUCKET, "export_id", "pos"])
    invalid = F.col("reason").isNotNull() & (F.col("reason") != "duplicate_key")
    # Invalid items are groups of their own in the window.
    both = both.withColumns({"_export": F.when(invalid, F.col("export_id")), "_pos": F.when(invalid, F.col("pos"))})
    ranked = rank_within_key(both, [BUCKET, *kind.key, "_export", "_pos"], newest_export_first())
    return (ranked.withColumn("reason", F.when(invalid, F.col("reason"))
                              .when(F.col(KEY_RANK) > 1, F.lit("duplicate_key")))
            .drop(KEY_RANK, "_export", "_pos"))


class HistoryStreamTables:
    """The tables one history stream maintains below ``root``."""

    def __init__(self, spark: SparkSession, kind: HistoryKind, root: str):
        self.spark = spark
        self.kind = kind
        self.root = root.rstrip("/")
        self.items = BucketedTable(spark, f"{self.root}/items", _item_schema(kind))
        table_cols = (schemas.WATCH_HISTORY_COLUMNS if kind is WATCH else schemas.SEARCH_HISTORY_COLUMNS)
        types = {"watch_ts": T.TimestampNTZType(), "search_ts": T.TimestampNTZType(),
                 "length_s": T.LongType()}
        self.table = BucketedTable(spark, f"{self.root}/{kind.table_name}", T.StructType(
            [T.StructField(c, types.get(c, T.StringType())) for c in table_cols] +
            [T.StructField(BUCKET, T.IntegerType())]))
        self.rejects = BucketedTable(spark, f"{self.root}/rejects", T.StructType(
            [T.StructField("account_id", T.StringType()), T.StructField("table_name", T.StringType()),
             T.StructField("export_id", T.LongType()), T.StructField("pos", T.LongType()),
             T.StructField("reason", T.StringType()), T.StructField(BUCKET, T.IntegerType())]))
        self.derived: dict[str, tuple[BucketedTable, object]] = {}

    def add_derived(self, name: str, schema: T.StructType, fn) -> BucketedTable:
        """Register a per-bucket aggregate: ``fn(winners)`` must group by
        columns that include (account_id, calendar day), so that a bucket's
        winners determine its rows completely."""
        table = BucketedTable(self.spark, f"{self.root}/{name}", schema)
        self.derived[name] = (table, fn)
        return table

    def read_table(self) -> DataFrame:
        return self.table.read().drop(BUCKET)

    def read_rejects(self) -> DataFrame:
        return self.rejects.read().drop(BUCKET)


def make_batch_handler(tables: HistoryStreamTables, exports: DataFrame, video_lengths: DataFrame | None,
                       buckets: int):
    kind = tables.kind
    lookup = video_length_lookup(video_lengths) if video_lengths is not None else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        items = parse_batch(kind, batch, exports, buckets).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = sorted(r[0] for r in items.select(BUCKET).distinct().collect())
            if not touched:
                return
            tables.items.replace_buckets(merge_items(kind, tables.items.read(touched), items), touched, clustered=True)
        finally:
            items.unpersist()
        # The stored items are what the other tables are made from, and the
        # loaded table, with its video lengths, what the aggregates are.
        merged = tables.items.read(touched)
        winners = merged.where(F.col("reason").isNull())
        if lookup is not None:
            winners = winners.join(lookup, "video_url", "left")
        rejects = merged.where(F.col("reason").isNotNull()).withColumn("table_name", F.lit(kind.table_name))
        run_concurrently(
            [lambda: tables.table.replace_buckets(winners, touched, clustered=True),
             lambda: tables.rejects.replace_buckets(rejects, touched, clustered=True)])
        loaded = tables.table.read(touched).repartition(BUCKET)
        run_concurrently([(lambda t=table, f=fn: t.replace_buckets(f(loaded), touched, clustered=True))
                          for table, fn in tables.derived.values()])

    return handle


def history_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """The raw history table ``<source_dir>/<table>.parquet`` read as a stream
    (declared schema). The table may be one file or a folder that new part
    files land in; files already present form the first micro-batches."""
    path = table_path(source_dir, table)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.schema(schemas.HISTORY_RECORDS).parquet(path).inputFiles()
    single_file = any(f.rstrip("/").endswith("/" + name) for f in files)
    reader = spark.readStream.schema(schemas.HISTORY_RECORDS)
    if single_file:
        reader = reader.option("pathGlobFilter", name)
        location = source_dir
    else:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        location = path
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def run_history_stream(spark: SparkSession, kind: HistoryKind, stream: DataFrame, exports: DataFrame,
                       video_lengths: DataFrame | None, root: str, buckets: int = DEFAULT_BUCKETS,
                       derived=(), available_now: bool = True):
    """Start (and with ``available_now`` run to the end of the input) the
    stream keeping the tables below ``root`` current. ``derived`` lists
    (name, schema, fn) per-bucket aggregates. Returns (tables, query)."""
    tables = HistoryStreamTables(spark, kind, root)
    for name, schema, fn in derived:
        tables.add_derived(name, schema, fn)
    writer = (stream.writeStream.foreachBatch(make_batch_handler(tables, exports, video_lengths, buckets))
              .option("checkpointLocation", f"{tables.root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return tables, query
