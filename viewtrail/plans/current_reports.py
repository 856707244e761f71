"""The eleven reports, kept current while exports arrive in batches.

A report's rows for an account depend on that account's exports alone. So a
batch loads its accounts anew, computes the reports of these accounts only, and
replaces their rows in the stored reports.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.plans.by_account import AccountTables
from viewtrail.plans.incremental import IncrementalIngest
from viewtrail.plans.reports import all_reports
from viewtrail.sources.raw import RawExports

CHANGES = "changes"
CHANGES_SCHEMA = T.StructType([T.StructField("batch", T.IntegerType()), T.StructField("report", T.StringType()),
                               T.StructField("account_id", T.StringType()), T.StructField("rows_added", T.LongType()),
                               T.StructField("rows_removed", T.LongType())])


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per account whose rows differ: rows found only after and only before,
    repeated rows as often as they occur."""
    both = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    return (both.groupBy(*after.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
            .groupBy("account_id").agg(F.sum(F.greatest("_n", F.lit(0))).alias("rows_added"),
                                       F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("rows_removed")))


class CurrentReports:
    """Stored reports below ``root``. ``parameters`` are those of ``all_reports``;
    use another root for other parameters."""

    def __init__(self, spark: SparkSession, raw: RawExports, root: str, **parameters):
        self.raw = replace(raw, comment_pages=raw.comment_pages.where(F.lit(False)))  # no report reads comments
        self.loaded = IncrementalIngest(spark, self.raw, f"{root}/tables")
        self.stored = AccountTables(spark, f"{root}/reports")
        self.parameters = parameters

    def _computed(self, version: str | None) -> dict[str, DataFrame]:
        names = ("watch_history", "search_history", "subscriptions")
        return all_reports({name: self.loaded.table(name, version) for name in names}, **self.parameters)

    @cached_property
    def schemas(self) -> dict[str, T.StructType]:
        return {name: df.schema for name, df in self._computed(None).items()}

    def report(self, name: str) -> DataFrame:
        """A report's rows over all exports received so far."""
        return self.stored.table(name, self.schemas[name])

    def changes(self) -> DataFrame:
        """Per batch, report and account whose rows changed: rows added and removed."""
        return self.stored.history(CHANGES, CHANGES_SCHEMA)

    def _refresh(self, batch: int) -> None:
        """Compute the reports of a loaded batch's accounts again."""
        received = self.loaded.processed().where(F.col("batch") == batch)
        accounts = received.select("account_id", F.col("batch").alias("source")).distinct()
        reports, version = self._computed(received.first().version), uuid.uuid4().hex
        self.stored.write(reports, version)
        earlier = self.stored.newest().join(accounts, "account_id", "left_semi").persist()
        changes = []
        for name, df in reports.items():
            after = self.stored.written(name, df.schema).where(F.col("version") == version).drop("version")
            before = self.stored.written(name, df.schema).join(earlier, ["account_id", "version"], "left_semi").drop("version")
            changes.append(changed_rows(before, after).select(
                F.lit(batch).alias("batch"), F.lit(name).alias("report"), "account_id", "rows_added", "rows_removed"))
        self.stored.write({CHANGES: reduce(DataFrame.unionByName, changes).coalesce(1)}, version)
        earlier.unpersist()
        self.stored.commit(accounts, version)

    def receive(self, exports: DataFrame) -> None:
        """Take in a batch of exports (an export_id column); known ones are skipped.

        A batch whose reports were not finished, because a run stopped, is
        finished first.
        """
        newest = self._finish()
        self.loaded.process(exports, newest + 1)
        self._finish()

    def _finish(self) -> int:
        """Refresh the reports of the last loaded batch unless that is done; its number."""
        newest = self.loaded.processed().agg(F.max("batch")).first()[0] or 0
        done = self.stored.log().agg(F.max(F.col("source").cast("int"))).first()[0] or 0
        if newest > done:
            self._refresh(newest)
        return newest

    def run(self) -> DataFrame:
        """Take in all exports that are new, one batch per calendar year of
        ``exported_at``, earliest first; returns ``changes``."""
        year = F.year(F.col("exported_at").cast("date"))
        self._finish()
        new = self.raw.exports.join(self.loaded.processed(), "export_id", "left_anti")
        for row in new.select(year.alias("year")).distinct().orderBy("year").collect():  # at most one row a year
            self.receive(self.raw.exports.where(year.eqNullSafe(F.lit(row.year))))
        return self.changes()
