"""Two copies of a set of tables, of which a manifest names the current one.

A new state of the tables is always written to the spare copy and becomes
current by one line added to the manifest. So readers find complete tables at
every moment, a stop midway leaves the earlier state in use, and old states
don't pile up: each new one replaces the one before the last.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from viewtrail.session import path_exists

MANIFEST = "_manifest"
COPIES = ("first", "second")


class TableCopies:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self, source: str | None = None) -> str | None:
        """Folder of the current tables; None before the first complete state,
        and if they were made from another ``source`` than the one given."""
        if not path_exists(self.spark, f"{self.root}/{MANIFEST}"):
            return None
        newest = (self.spark.read.schema("copy string, source string, finished long").json(f"{self.root}/{MANIFEST}")
                  .orderBy(F.desc("finished")).first())
        if newest is None or source not in (None, newest.source):
            return None
        return f"{self.root}/{newest.copy}"

    def source(self) -> str | None:
        """What the current tables were made from."""
        return (self.spark.read.schema("source string, finished long").json(f"{self.root}/{MANIFEST}")
                .agg(F.max_by("source", "finished")).first()[0])

    def spare(self) -> str:
        """Folder to write the next state to."""
        first, second = (f"{self.root}/{name}" for name in COPIES)
        return second if self.current() == first else first

    def switch(self, source: str | None = None) -> None:
        """Make the spare copy, made from ``source``, the current one."""
        copy = self.spare().rsplit("/", 1)[1]
        (self.spark.createDataFrame([(copy, source, time.time_ns())], "copy string, source string, finished long")
         .coalesce(1).write.mode("append").json(f"{self.root}/{MANIFEST}"))

    def empty_spare(self, tables: Iterable[str]) -> None:
        """Overwrite the spare copy's tables with no rows, which leaves no data
        file. Readers that still use that copy fail, so this is only for
        states that must not be kept."""
        nothing = self.spark.createDataFrame([], "row int, part int")
        for name in tables:
            if path_exists(self.spark, f"{self.spare()}/{name}"):
                (nothing.write.mode("overwrite").option("partitionOverwriteMode", "static")
                 .partitionBy("part").parquet(f"{self.spare()}/{name}"))
