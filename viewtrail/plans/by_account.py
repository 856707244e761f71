"""Tables that are replaced account by account.

New rows are written as a version of their own, which then enters the log with
its accounts. An account's rows are those of its newest logged version. So no
other account is touched, readers always find whole accounts, and a stop midway
leaves only files that no log line names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtrail.plans.ingest import run_concurrently
from viewtrail.session import path_exists

LOG = "_accounts"
LOG_SCHEMA = "account_id string, source string, version string, step long"


class AccountTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        """Every replacement: account_id, what it was made from (source), version, step."""
        path = f"{self.root}/{LOG}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def newest(self) -> DataFrame:
        """The log's last line for each account."""
        last = self.log().groupBy("account_id").agg(F.max_by(F.struct("source", "version"), "step").alias("last"))
        return last.select("account_id", "last.*")

    def written(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of all versions, logged or not, with their version."""
        path = f"{self.root}/{name}"
        versioned = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], versioned)
        return self.spark.read.schema(versioned).parquet(path)

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        """Current rows of all accounts."""
        rows = self.written(name, schema).join(self.newest(), ["account_id", "version"], "left_semi")
        return rows.select(*schema.fieldNames())

    def history(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of all logged versions, for tables that only grow."""
        rows = self.written(name, schema).join(self.log(), "version", "left_semi")
        return rows.select(*schema.fieldNames())

    def write(self, tables: dict[str, DataFrame], version: str) -> None:
        """Write rows that count once ``version`` is logged."""
        run_concurrently([(lambda name=name, df=df: df.write.parquet(f"{self.root}/{name}/version={version}"))
                          for name, df in tables.items()])

    def commit(self, accounts: DataFrame, version: str) -> None:
        """Make ``version`` the newest of ``accounts`` (account_id, source). One
        that has no rows in it is empty from then on."""
        step = (self.log().agg(F.max("step")).first()[0] or 0) + 1
        (accounts.select("account_id", F.col("source").cast("string"), F.lit(version).alias("version"),
                         F.lit(step).cast("long").alias("step"))
         .write.mode("append").parquet(f"{self.root}/{LOG}"))
