"""Parquet tables updated one bucket at a time.

An update writes the new rows of its buckets to a new folder and then adds a
line to the table's log that names the folder as current for these buckets.
Readers follow the log. No step changes or deletes files in use, so a stop at
any point leaves the last complete state, and a repeated update replaces it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.session import path_exists

BUCKET = "bucket"


def bucket_of(*cols, buckets: int) -> Column:
    """Stable bucket number of a tuple of columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


class BucketedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _log(self) -> DataFrame | None:
        if not path_exists(self.spark, f"{self.path}/log"):
            return None
        return self.spark.read.schema("bucket int, version string, step long").json(f"{self.path}/log")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Rows of the given buckets (all buckets when None); empty when
        nothing was written yet."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        if buckets is not None:
            log = log.where(F.col(BUCKET).isin(buckets))
        current = log.groupBy(BUCKET).agg(F.max_by("version", "step").alias("version")).collect()
        place = F.concat_ws("/", "version", BUCKET)
        return (self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("version", T.StringType())]))
                .parquet(f"{self.path}/data").where(place.isin([f"{r.version}/{r.bucket}" for r in current]))
                .select(*self.schema.fieldNames()))

    def replace_buckets(self, df: DataFrame, touched: list[int], clustered: bool = False) -> None:
        """Replace the ``touched`` buckets by the rows of ``df``.

        Callers merge the old rows of a bucket into ``df`` first. Unless
        ``df`` is already clustered by bucket, it is shuffled so that each
        bucket is written by one task.
        """
        out = df.select(*self.schema.fieldNames())
        if not clustered:
            out = out.repartition(BUCKET)
        version, log = uuid.uuid4().hex, self._log()
        step = 1 if log is None else log.agg(F.max("step")).first()[0] + 1
        out.write.partitionBy(BUCKET).parquet(f"{self.path}/data/version={version}")
        (self.spark.createDataFrame([(b, version, step) for b in touched], "bucket int, version string, step long")
         .coalesce(1).write.mode("append").json(f"{self.path}/log"))
