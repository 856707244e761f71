"""Stored tables: the loaded watch, search, comment and subscription tables
and the rejects table, written as Parquet and read back for reports.

Activity tables are partitioned by calendar year of their event time, so
time-range queries skip whole folders, and each file is sorted by event
time, so the row-group statistics of the time column skip most of a year
too. Year folders keep the number of files per writing task small (a
handful instead of one per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail import schemas

# Event-time column per activity table; its month is the partition column.
TIME_COLUMNS = {
    "watch_history": "watch_ts",
    "search_history": "search_ts",
    "comments": "comment_ts",
}
PARTITION_COLUMN = "event_year"

TABLE_KEYS = {**schemas.TABLE_KEYS,
              "rejects": ["table_name", "export_id", "pos"],
              "ingest_summary": ["account_id", "table_name"]}

TABLE_COLUMNS = {
    "watch_history": schemas.WATCH_HISTORY_COLUMNS,
    "search_history": schemas.SEARCH_HISTORY_COLUMNS,
    "comments": schemas.COMMENTS_COLUMNS,
    "subscriptions": schemas.SUBSCRIPTIONS_COLUMNS,
    "rejects": schemas.REJECTS_COLUMNS,
    "ingest_summary": ["account_id", "table_name", "items", "kept", "rejected", "filtered"],
}


_TYPES = {"watch_ts": "timestamp_ntz", "search_ts": "timestamp_ntz", "comment_ts": "timestamp_ntz",
          **dict.fromkeys(["length_s", "export_id", "pos", "items", "kept", "rejected", "filtered"], "bigint")}


def table_schema(name: str) -> str:
    """Declared schema of a stored table, so that one without rows reads too."""
    columns = [*TABLE_COLUMNS[name], *([PARTITION_COLUMN] if name in TIME_COLUMNS else [])]
    return ", ".join(f"{c} {'int' if c == PARTITION_COLUMN else _TYPES.get(c, 'string')}" for c in columns)


def year_of(ts):
    """Calendar year of an NTZ timestamp (no zone shift)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.year(col.cast("date"))


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Replace the table ``name`` at ``path`` with ``df`` (never appends)."""
    columns = TABLE_COLUMNS.get(name, df.columns)
    out = df.select(*columns)
    ts = TIME_COLUMNS.get(name)
    writer_df = out
    if ts:
        # A total order (time, then the table key) makes a rerun write the
        # same rows in the same order.
        writer_df = (out.withColumn(PARTITION_COLUMN, year_of(ts))
                     .sortWithinPartitions(PARTITION_COLUMN, ts, *TABLE_KEYS[name]))
        (writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(PARTITION_COLUMN).parquet(path))
    else:
        (writer_df.sortWithinPartitions(*TABLE_KEYS.get(name, columns)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(path))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored table with its columns; activity tables keep the year
    partition column, which lets time filters skip folders (see
    ``prune_years``)."""
    return spark.read.schema(table_schema(name)).parquet(path)


def table_columns(df: DataFrame, name: str) -> DataFrame:
    """Only the table's own columns (drops the partition column)."""
    return df.select(*TABLE_COLUMNS[name])


def prune_years(df: DataFrame, lo=None, hi=None) -> DataFrame:
    """Add year-folder predicates implied by a time range [lo, hi] on the
    event time of a stored activity table; a no-op for other frames. The
    exact time test stays with the caller."""
    if PARTITION_COLUMN not in df.columns:
        return df
    if lo is not None:
        df = df.where(F.col(PARTITION_COLUMN) >= year_of(lo))
    if hi is not None:
        df = df.where(F.col(PARTITION_COLUMN) <= year_of(hi))
    return df


def read_tables(spark: SparkSession, root: str, start=None, end=None) -> dict[str, DataFrame]:
    """Read every stored table below ``root`` (one folder per table).

    With ``start`` and/or ``end`` (timestamps without zone, start inclusive,
    end exclusive) the activity tables keep only events in that range; the
    implied year-folder predicate lets Spark skip whole partitions.
    """
    tables = {name: read_table(spark, f"{root.rstrip('/')}/{name}", name) for name in TABLE_COLUMNS}
    if start is None and end is None:
        return tables
    lo = F.lit(str(start)).cast("timestamp_ntz") if start is not None else None
    hi = F.lit(str(end)).cast("timestamp_ntz") if end is not None else None
    for name, ts in TIME_COLUMNS.items():
        df = prune_years(tables[name], lo=lo, hi=hi)
        if lo is not None:
            df = df.where(F.col(ts) >= lo)
        if hi is not None:
            df = df.where(F.col(ts) < hi)
        tables[name] = df
    return tables


def watches_between(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Stored watches with ``start <= watch_ts < end``, pruned by year folder.

    The exact test is on ``watch_ts`` (pushed to the Parquet reader, where
    row-group statistics skip data); the looser test on the year folder lets
    Spark skip whole partitions without listing their files.
    """
    path = f"{root.rstrip('/')}/watch_history"
    df = read_table(spark, path, "watch_history")
    start_col = F.lit(start).cast("timestamp_ntz")
    end_col = F.lit(end).cast("timestamp_ntz")
    return (prune_years(df, lo=start_col, hi=end_col)
            .where((F.col("watch_ts") >= start_col) & (F.col("watch_ts") < end_col))
            .select(*schemas.WATCH_HISTORY_COLUMNS))
