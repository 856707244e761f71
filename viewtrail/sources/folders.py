"""Exports read from the files as they are delivered, one folder per export.

A folder is named by its export's id and holds up to four files (see
``schemas.EXPORT_FILES``). Whole files are the unit of work: Spark packs small
ones into tasks by size, and a file must fit into one task's memory. A history
file that isn't one valid JSON array as a whole gives no elements but a row in
``bad_files``; all other files are read as usual. Spark lists no files of zero
bytes, so those count as not delivered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail import schemas
from viewtrail.sources.raw import RawExports

_SPACE = re.compile(r"[ \t\n\r]*")
#: The table that each history file fills.
HISTORY_TABLES = {"watch_records": "watch_history", "search_records": "search_history"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")


def array_elements(text: str) -> list[str] | None:
    """The text of each element of a JSON array; None if the text isn't exactly
    one valid array."""
    element = json.JSONDecoder(parse_constant=_refuse).raw_decode
    at = _SPACE.match(text).end()
    if text[at:at + 1] != "[":
        return None
    found, at = [], _SPACE.match(text, at + 1).end()
    if text[at:at + 1] != "]":
        while True:
            try:
                _, end = element(text, at)
            except (ValueError, RecursionError):
                return None
            found.append(text[at:end])
            at = _SPACE.match(text, end).end()
            if text[at:at + 1] != ",":
                break
            at = _SPACE.match(text, at + 1).end()
    whole = text[at:at + 1] == "]" and _SPACE.match(text, at + 1).end() == len(text)
    return found if whole else None


def _files(spark: SparkSession, root: str, file: str, exports: DataFrame) -> DataFrame:
    """export_id, account_id, path (in the export) and content of one kind of
    file. Files in folders that ``exports`` doesn't list are left out."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", file.rsplit("/", 1)[1]).load(root))
    folder = F.regexp_extract("path", f"([^/]+)/{re.escape(file)}$", 1)
    listed = exports.select("export_id", "account_id", F.col("export_id").cast("string").alias("folder"))
    return (found.select(folder.alias("folder"), "content").join(listed, "folder")
            .select("export_id", "account_id", F.lit(file).alias("path"), "content"))


def _elements(files: DataFrame) -> DataFrame:
    """One row per element, or one without ``pos`` for a broken file."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                try:
                    texts = array_elements(batch.column("content")[i].as_py().decode("utf-8-sig"))
                except UnicodeDecodeError:
                    texts = None
                n = 1 if texts is None else len(texts)
                rows = pa.array([i] * n, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("export_id").take(rows), batch.column("account_id").take(rows),
                     pa.array([None] if texts is None else range(n), pa.int64()), pa.array(texts or [None] * n, pa.string())],
                    ["export_id", "account_id", "pos", "record"])

    return files.select("export_id", "account_id", "content").mapInArrow(split, schemas.HISTORY_RECORDS)


def read_export_folders(spark: SparkSession, root: str, exports: DataFrame,
                        video_lengths: DataFrame) -> tuple[RawExports, DataFrame]:
    """The exports below ``root`` as raw tables, and their broken history files
    as rejects (without a position).

    ``exports`` lists the exports with account, time and encoding. Elements are
    checkpointed, so that no file is read twice.
    """
    names = {table: file for file, table in schemas.EXPORT_FILES.items()}
    history = {table: _elements(_files(spark, root, names[table], exports)).checkpoint() for table in HISTORY_TABLES}
    bad = [df.where("pos IS NULL").select("account_id", F.lit(HISTORY_TABLES[table]).alias("table_name"), "export_id", "pos",
                                          F.lit("bad_file").alias("reason")) for table, df in history.items()]
    text = F.make_valid_utf8(F.col("content").cast("string"))
    raw = RawExports(
        exports=exports, video_lengths=video_lengths,
        comment_pages=_files(spark, root, names["comment_pages"], exports).withColumnRenamed("content", "html"),
        subscription_files=(_files(spark, root, names["subscription_files"], exports)
                            .withColumn("csv_text", text).drop("content")),
        **{table: df.where("pos IS NOT NULL") for table, df in history.items()})
    return raw, bad[0].unionByName(bad[1])
