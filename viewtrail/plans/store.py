"""Stored tables of an ingest, written once and reused by the reports.

``ingest_and_store`` always rebuilds (a rerun replaces every table, never
appends). ``stored_tables`` reuses the tables if the last complete ingest was
of the same raw files, recognised by a fingerprint of the file listing
(paths, sizes, modification times), and ingests otherwise. An ingest writes
the spare one of two copies of the tables and makes it current at its end, so
a run that stopped half-way is never read and never harms earlier tables.

A job that needs only some of the tables doesn't wait for an ingest of all: each
of these is then built from its own source and stored apart, in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.plans.ingest import TABLES, ingest, run_concurrently
from viewtrail.session import state_dir
from viewtrail.sources.copies import TableCopies
from viewtrail.sources.folders import read_export_folders
from viewtrail.sources.raw import RawExports, read_raw_exports, table_path
from viewtrail.sources.tables import read_table, table_columns, write_table

STORED = ("watch_history", "search_history", "comments", "subscriptions", "rejects",
          "ingest_summary")


def code_digest() -> str:
    """Digest of this library's source, so tables built by other code are
    never reused."""
    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql") and path.is_file():
            h.update(str(path.relative_to(root)).encode())
            h.update(path.read_bytes())
    return h.hexdigest()


def raw_fingerprint(spark: SparkSession, raw_dir: str) -> str:
    """Hash of the raw tables' file listing and of this library's code. Taken
    anew by every job, so new files are seen; the listing is reduced to one
    row inside Spark."""
    paths = [table_path(raw_dir, name) for name in schemas.RAW_TABLES]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
             .agg(F.count("*"), F.sum("h")).first())
    return hashlib.sha1(f"{raw_dir.rstrip('/')}|{code_digest()}|{files[0]}|{files[1]}".encode()).hexdigest()[:16]


def default_root(spark: SparkSession, raw_dir: str) -> str:
    return f"{state_dir(spark, raw_dir)}/tables"


def _read_stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, f"{folder}/{name}", name) for name in STORED}


def store_ingest(raw: RawExports, root: str, watch_records: DataFrame | None = None,
                 bad_files: DataFrame | None = None, source: str | None = None) -> dict[str, DataFrame]:
    """Ingest ``raw`` and write the tables below ``root``, in place of those
    before the last ones. ``bad_files`` are added to the rejects; ``source``
    tells later jobs what the tables were made from.

    Returns the stored tables, read back from Parquet.
    """
    spark = raw.exports.sparkSession
    copies = TableCopies(spark, root)
    folder = copies.spare()
    result = ingest(raw, watch_records=watch_records)
    tables = result.tables()
    if bad_files is not None:
        tables["rejects"] = tables["rejects"].unionByName(bad_files)
    try:
        result.materialize()
        run_concurrently([
            (lambda name=name, df=df: write_table(df, f"{folder}/{name}", name))
            for name, df in tables.items()])
    finally:
        result.release()
    copies.switch(source)
    return _read_stored(spark, folder)


def ingest_and_store(spark: SparkSession, raw_dir: str, root: str | None = None,
                     sample_target: int | None = None) -> dict[str, DataFrame]:
    """Ingest every export in ``raw_dir`` and store the tables below ``root``."""
    from viewtrail.operators.history import stride_sample

    source = raw_fingerprint(spark, raw_dir)
    raw = read_raw_exports(spark, raw_dir)
    watch_records = stride_sample(raw.watch_records, sample_target) if sample_target else None
    return store_ingest(raw, root or default_root(spark, raw_dir), watch_records, source=source)


def ingest_folders(spark: SparkSession, folders: str, exports: DataFrame, video_lengths: DataFrame,
                   root: str) -> DataFrame:
    """Ingest the exports delivered as files below ``folders``, one folder per
    export id, and store the tables below ``root``.

    Broken history files are set aside: they give one reject each and stop
    nothing. Returns per account and table the items read, kept, rejected and
    filtered, and the number of bad files.
    """
    raw, bad_files = read_export_folders(spark, folders, exports, video_lengths)
    stored = store_ingest(raw, root, bad_files=bad_files)
    bad = (stored["rejects"].where("reason = 'bad_file'").groupBy("account_id", "table_name")
           .agg(F.count("*").alias("bad_files")))
    counts = ["items", "kept", "rejected", "filtered", "bad_files"]
    return (stored["ingest_summary"].join(bad, ["account_id", "table_name"], "full")
            .select("account_id", "table_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts)))


def erase_accounts(spark: SparkSession, root: str, accounts: list[str]) -> DataFrame:
    """Remove every stored row of ``accounts`` from the tables below ``root``.

    The rows of all others are written to the spare copy, which then becomes
    current; last, the copy with the erased rows is emptied. A stop midway
    leaves the tables readable, and a new call completes the removal. Returns
    per table the number of rows before, erased and after.
    """
    copies = TableCopies(spark, root)
    folder = copies.current()
    if folder is None:
        raise ValueError(f"no stored tables below {root}")
    gone = spark.createDataFrame([(a,) for a in set(accounts)], "account_id string")
    stored, spare = _read_stored(spark, folder), copies.spare()
    rewritten = {name: df.join(gone, "account_id", "left_anti") for name, df in stored.items()}
    run_concurrently([(lambda name=name, df=df: write_table(df, f"{spare}/{name}", name))
                      for name, df in rewritten.items()])
    names = [name for name in STORED if name != "ingest_summary"]
    counts = run_concurrently([df.count for name in names for df in (stored[name], read_table(spark, f"{spare}/{name}", name))])
    copies.switch(copies.source())
    copies.empty_spare(STORED)
    for name in TABLES:
        _erase_apart(TableCopies(spark, _apart(root, name)), name, gone)
    return spark.createDataFrame(
        [(name, before, before - after, after) for name, before, after in zip(names, counts[::2], counts[1::2])],
        "table_name string, rows_before long, erased long, rows_after long")


def _erase_apart(copies: TableCopies, name: str, gone: DataFrame) -> None:
    """Remove the accounts ``gone`` from a table stored apart, if there is one."""
    folder = copies.current()
    if folder is not None:
        left = read_table(copies.spark, f"{folder}/{name}", name).join(gone, "account_id", "left_anti")
        write_table(left, f"{copies.spare()}/{name}", name)
        copies.switch(copies.source())
        copies.empty_spare([name])


def stored_folder(spark: SparkSession, raw_dir: str, root: str | None = None) -> str:
    """Folder of the stored tables for ``raw_dir``, ingesting first when none
    are complete or the raw files have changed."""
    copies = TableCopies(spark, root or default_root(spark, raw_dir))
    folder = copies.current(raw_fingerprint(spark, raw_dir))
    if folder is None:
        ingest_and_store(spark, raw_dir, copies.root)
    return folder or copies.current()


def stored_tables(spark: SparkSession, raw_dir: str, root: str | None = None,
                  names: Iterable[str] = STORED) -> dict[str, DataFrame]:
    """The stored tables ``names`` for ``raw_dir``, ingesting first when they
    don't exist."""
    if not set(names) < set(TABLES):
        return _read_stored(spark, stored_folder(spark, raw_dir, root))
    root, source = root or default_root(spark, raw_dir), raw_fingerprint(spark, raw_dir)
    folder = TableCopies(spark, root).current(source)
    if folder is not None:
        return {name: read_table(spark, f"{folder}/{name}", name) for name in names}
    return dict(zip(names, run_concurrently([
        (lambda name=name: _table_apart(spark, raw_dir, root, name, source)) for name in names])))


def _table_apart(spark: SparkSession, raw_dir: str, root: str, name: str, source: str) -> DataFrame:
    """One of the four tables, built without the others unless it is stored."""
    copies = TableCopies(spark, _apart(root, name))
    if copies.current(source) is None:
        table = ingest(read_raw_exports(spark, raw_dir), persist=False).tables()[name]
        write_table(table, f"{copies.spare()}/{name}", name)
        copies.switch(source)
    return read_table(spark, f"{copies.current()}/{name}", name)


def _apart(root: str, name: str) -> str:
    return f"{root}/apart/{name}"


def sql_on_tables(spark: SparkSession, raw_dir: str, statement: str) -> DataFrame:
    """Answer a SELECT over the stored tables, named watch_history,
    search_history, comments and subscriptions."""
    stored = stored_tables(spark, raw_dir)
    for name in ("watch_history", "search_history", "comments", "subscriptions"):
        table_columns(stored[name], name).createOrReplaceTempView(name)
    return spark.sql(statement)
