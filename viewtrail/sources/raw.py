"""Raw export tables, read with declared schemas.

An export delivers up to four files. They arrive as tables: JSON history
arrays one row per element (``watch_records``, ``search_records``), comment
pages and subscription CSV files one row per file, plus the export list and
the shared video length lookup.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail import schemas


@dataclass(frozen=True)
class RawExports:
    """The six raw inputs of one ingest run."""

    exports: DataFrame
    watch_records: DataFrame
    search_records: DataFrame
    comment_pages: DataFrame
    subscription_files: DataFrame
    video_lengths: DataFrame

    def only_exports(self, export_ids: DataFrame) -> "RawExports":
        """Restrict every per-export input to the exports in ``export_ids``.

        ``export_ids`` is a DataFrame with an ``export_id`` column; the
        restriction is a semi join, so it never collects ids to the driver.
        """
        ids = export_ids.select("export_id").distinct()

        def keep(df: DataFrame) -> DataFrame:
            return df.join(ids, "export_id", "left_semi")

        return replace(
            self,
            exports=keep(self.exports),
            watch_records=keep(self.watch_records),
            search_records=keep(self.search_records),
            comment_pages=keep(self.comment_pages),
            subscription_files=keep(self.subscription_files),
        )


def table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(raw_dir, name))


def read_raw_exports(spark: SparkSession, raw_dir: str) -> RawExports:
    """Read the six raw export tables found in ``raw_dir``."""
    return RawExports(**{name: read_raw_table(spark, raw_dir, name) for name in schemas.RAW_TABLES})


def export_order(exports: DataFrame) -> DataFrame:
    """Per export, the ordering columns used to pick winners between exports.

    Newer exports win: later ``exported_at``, then larger ``export_id``.
    """
    return exports.select("export_id", "exported_at")


def newest_export_per_account(exports: DataFrame) -> DataFrame:
    """One row per account: its newest export and how many exports it has.

    A plain aggregation (max of a struct) with map-side combining, so an
    account with many exports never needs a sort of its own.
    """
    return (exports
            .groupBy("account_id")
            .agg(F.max(F.struct("exported_at", "export_id")).alias("newest"),
                 F.count(F.lit(1)).alias("export_count"))
            .select("account_id",
                    F.col("newest.export_id").alias("export_id"),
                    F.col("newest.exported_at").alias("exported_at"),
                    "export_count"))
