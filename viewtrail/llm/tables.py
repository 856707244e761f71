"""Reading the corpus tables, and helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.session import shared_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
ROWS_AT_ONCE = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table below the shared folder and return what reads
    it, so that later steps neither recompute it nor depend on an executor."""
    path = f"{shared_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.step = path
    return table


def drop(*tables: DataFrame) -> None:
    """Delete tables that ``cut`` has written in this run, once no later step
    reads them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table.step)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def send_few_rows(spark: SparkSession) -> None:
    """Let Spark hand at most ``ROWS_AT_ONCE`` rows at a time to Python, for this
    session. Both sides hold such a batch whole, and texts are long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    if not 0 < now <= ROWS_AT_ONCE:
        spark.conf.set(name, ROWS_AT_ONCE)


def id_and_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns the text operators read, under fixed names. Selecting
    them first keeps other columns of the input from clashing."""
    return df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller pieces, which bounds the Python objects that a
    worker holds at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def string_column(batch: pa.RecordBatch, name: str) -> list[str]:
    """A text column of an Arrow batch as Python strings, null as empty."""
    return [t or "" for t in batch.column(name).to_pylist()]
