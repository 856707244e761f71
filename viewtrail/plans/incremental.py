"""Incremental ingest: exports processed batch by batch, resumable.

Every rule of the ingest is per account (keys and joins include
account_id; the subscriptions snapshot is per account), so the tables of an
account are a function of that account's exports alone. A batch therefore
recomputes only the accounts it touches, from all of their processed
exports, and replaces those accounts' rows.

Each batch writes its accounts' rows to a folder of its own and enters the
log last. A table's rows for an account are those of the account's newest
logged batch. So a batch touches no other account, an account whose rows
vanish is empty afterwards, and a run that stops half-way leaves files that
no log line names: nothing is lost, duplicated or overwritten.

Rows replaced by later batches stay on disk until ``compact`` writes all live
rows once, to the spare one of two copies of the tables, makes that current and
empties the other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.operators import comments as comment_ops
from viewtrail.operators import subscriptions as subscription_ops
from viewtrail.plans.ingest import ingest, run_concurrently
from viewtrail.session import path_exists
from viewtrail.sources.copies import COPIES, TableCopies
from viewtrail.sources.raw import RawExports
from viewtrail.sources.tables import TABLE_COLUMNS, table_schema

TABLES = ("watch_history", "search_history", "comments", "subscriptions", "rejects")
LOG = "_processed_exports"
LOG_SCHEMA = T.StructType([T.StructField("export_id", T.LongType()),
                           T.StructField("account_id", T.StringType()),
                           T.StructField("items", T.LongType()),
                           T.StructField("batch", T.IntegerType()),
                           T.StructField("version", T.StringType()),
                           T.StructField("step", T.LongType())])


def export_items(raw: RawExports, comment_items: DataFrame | None = None) -> DataFrame:
    """Per export: watch elements + search elements + comment <li> items +
    CSV data records of its subscriptions file.

    ``comment_items`` (export_id, one row per item) saves walking the pages
    again when an ingest has already expanded them.
    """
    def per(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("export_id").agg(F.count(F.lit(1)).alias(name))

    li = comment_items if comment_items is not None else \
        comment_ops.explode_list_items(raw.comment_pages, raw.exports)
    recs = subscription_ops.record_count(raw.subscription_files).groupBy("export_id") \
        .agg(F.sum("subscription_records").alias("s"))
    out = (raw.exports.select("export_id", "account_id")
           .join(per(raw.watch_records, "w"), "export_id", "left")
           .join(per(raw.search_records, "q"), "export_id", "left")
           .join(per(li, "c"), "export_id", "left")
           .join(recs, "export_id", "left"))
    total = sum((F.coalesce(c, F.lit(0)) for c in ("w", "q", "c", "s")), F.lit(0))
    return out.select("export_id", "account_id", total.cast("long").alias("items"))


class IncrementalIngest:
    def __init__(self, spark: SparkSession, raw: RawExports, root: str):
        self.spark = spark
        self.raw = raw
        self.copies = TableCopies(spark, root)

    def folder(self) -> str:
        """Folder of the current tables and their log."""
        return self.copies.current() or f"{self.copies.root}/{COPIES[1]}"  # the first is spare until then

    def processed(self) -> DataFrame:
        log = f"{self.folder()}/{LOG}"
        if not path_exists(self.spark, log):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(log)

    def table(self, name: str, version: str | None = None) -> DataFrame:
        """Every account's rows as its newest batch left them; with ``version``,
        only the accounts whose newest batch wrote that version."""
        path = f"{self.folder()}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], table_schema(name)).select(*TABLE_COLUMNS[name])
        newest = self.processed().groupBy("account_id").agg(F.max_by("version", "step").alias("version"))
        rows = self.spark.read.schema(f"{table_schema(name)}, version string").parquet(path)
        if version is not None:
            rows = rows.where(F.col("version") == version)
        return (rows.join(newest, ["account_id", "version"], "left_semi").select(*TABLE_COLUMNS[name]))

    def process(self, batch_exports: DataFrame, batch_number: int) -> None:
        """Ingest the exports listed in ``batch_exports`` (an export_id
        column); exports already processed are skipped."""
        done = self.processed()
        new = (self.raw.exports.join(batch_exports.select("export_id"), "export_id", "left_semi")
               .join(done.select("export_id"), "export_id", "left_anti").select("export_id", "account_id"))
        if new.isEmpty():
            return
        step = (done.agg(F.max("step")).first()[0] or 0) + 1
        version, folder = uuid.uuid4().hex, self.folder()
        scope = (self.raw.exports.join(new.select("account_id").distinct(), "account_id", "left_semi")
                 .join(done.select("export_id").unionByName(new.select("export_id")), "export_id", "left_semi")
                 .select("export_id"))
        result = ingest(self.raw.only_exports(scope))
        try:
            result.materialize()
            outputs = {name: getattr(result, name) for name in TABLES}
            run_concurrently([(lambda name=name, df=df: df.write.parquet(f"{folder}/{name}/version={version}"))
                              for name, df in outputs.items()])
            items = export_items(self.raw.only_exports(new.select("export_id")),
                                 result.outcomes["comments"].rows.select("export_id"))
            (items.withColumn("batch", F.lit(batch_number)).withColumn("version", F.lit(version))
             .withColumn("step", F.lit(step).cast("long")).select(*LOG_SCHEMA.fieldNames())
             .coalesce(1).write.mode("append").parquet(f"{folder}/{LOG}"))
        finally:
            result.release()

    def run(self, batches: int) -> DataFrame:
        """Process all exports in ``batches`` hash-chosen batches; returns the log."""
        for b in range(batches):
            chosen = self.raw.exports.where(
                F.pmod(F.xxhash64("export_id", F.lit("batch")), F.lit(batches)) == b)
            self.process(chosen, b)
        return self.processed().select("export_id", "account_id", "items")

    def data_files(self) -> DataFrame:
        """Number and size of all data files per table, in both copies."""
        folders = [f"{self.copies.root}/{c}" for c in COPIES if path_exists(self.spark, f"{self.copies.root}/{c}")]
        listed = self.spark.createDataFrame([(name,) for name in TABLES], "table_name string")
        if not folders:
            return listed.selectExpr("table_name", "0L AS files", "0L AS bytes")
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(folders)
                 .select(F.regexp_extract("path", f"/(?:{'|'.join(COPIES)})/([^/]+)/", 1).alias("table_name"), "length")
                 .groupBy("table_name").agg(F.count("*").alias("files"), F.sum("length").alias("bytes")))
        return listed.join(files, "table_name", "left").select(
            "table_name", F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("bytes", F.lit(0)).alias("bytes"))

    def compact(self) -> DataFrame:
        """Write every live row once, into few files, and drop all other copies.

        A stop midway loses nothing, and a new call completes the work. Returns
        per table its rows, and the number and size of all data files before and
        after.
        """
        before = {r.table_name: r for r in self.data_files().collect()}
        spare, version = self.copies.spare(), uuid.uuid4().hex

        def rewrite(name: str) -> int:
            rows = self.table(name).hint("rebalance").sortWithinPartitions("account_id")
            path = f"{spare}/{name}"
            (rows.withColumn("version", F.lit(version)).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("version").parquet(path))
            return self.spark.read.schema(f"{table_schema(name)}, version string").parquet(path).count()

        rows = run_concurrently([(lambda name=name: rewrite(name)) for name in TABLES])
        (self.processed().withColumn("version", F.lit(version)).coalesce(1).write.mode("overwrite")
         .parquet(f"{spare}/{LOG}"))
        self.copies.switch()
        self.copies.empty_spare([*TABLES, LOG])
        after = {r.table_name: r for r in self.data_files().collect()}
        return self.spark.createDataFrame(
            [(name, n, before[name].files, after[name].files, before[name].bytes, after[name].bytes)
             for name, n in zip(TABLES, rows)],
            "table_name string, row_count long, files_before long, files_after long, bytes_before long, bytes_after long")
