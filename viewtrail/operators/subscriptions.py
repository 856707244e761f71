"""Subscription CSV files to typed, validated subscription rows.

A file is small and arrives whole, so a worker reads it with a CSV reader:
any number of columns in any order, quoted commas, quotes and line breaks.
Columns are found by header name; empty cells are NULL and ``NA`` stays text.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header names of the subscription CSV columns.
CHANNEL_ID_HEADER = "Channel Id"
CHANNEL_URL_HEADER = "Channel Url"
CHANNEL_TITLE_HEADER = "Channel Title"

COLUMNS = (CHANNEL_ID_HEADER, CHANNEL_TITLE_HEADER, CHANNEL_URL_HEADER)


def _parse(csv_text: str | None) -> list[tuple[str | None, ...]]:
    """The named columns of every data record; empty cells are None. A quote
    that is never closed makes one long cell of the rest of the file."""
    csv.field_size_limit(max(csv.field_size_limit(), len(csv_text or "")))
    rows = [r for r in csv.reader(io.StringIO((csv_text or "").removeprefix("\ufeff"), newline="")) if r]
    if not rows:
        return []
    places = [rows[0].index(c) if c in rows[0] else None for c in COLUMNS]
    return [tuple((r[p] or None) if p is not None and p < len(r) else None for p in places) for r in rows[1:]]


def csv_records(files: DataFrame) -> DataFrame:
    """One row per CSV data record: export_id, account_id, pos (0-based
    record number after the header), channel_id, channel_name, channel_url."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, pos, *cells) for i, text in enumerate(batch.column("csv_text").to_pylist())
                     for pos, cells in enumerate(_parse(text))]
            rows = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("export_id").take(rows), batch.column("account_id").take(rows),
                 pa.array([f[1] for f in found], pa.int64()),
                 *(pa.array([f[c] for f in found], pa.string()) for c in (2, 3, 4))],
                ["export_id", "account_id", "pos", "channel_id", "channel_name", "channel_url"])

    return files.select("export_id", "account_id", "csv_text").mapInArrow(
        read, "export_id long, account_id string, pos long, channel_id string, channel_name string, channel_url string")


def record_count(files: DataFrame) -> DataFrame:
    """Per subscriptions file, its number of CSV data records."""
    counts = csv_records(files).groupBy("export_id").agg(F.count("*").alias("n"))
    return (files.select("export_id").distinct().join(counts, "export_id", "left")
            .select("export_id", F.coalesce("n", F.lit(0)).cast("long").alias("subscription_records")))


def newest_subscription_file(files: DataFrame, exports: DataFrame) -> DataFrame:
    """Per account, the subscriptions file of its newest export that has one.

    A max-of-struct aggregation picks the export; the semi join keeps only
    that file. Both sides are one row per file, so nothing here is large.
    """
    ordered = files.select("export_id", "account_id").join(
        exports.select("export_id", "exported_at"), "export_id", "left")
    newest = (ordered.groupBy("account_id")
              .agg(F.max(F.struct("exported_at", "export_id")).alias("n"))
              .select(F.col("n.export_id").alias("export_id")))
    return files.join(newest, "export_id", "left_semi")
