"""Session settings and the shared working folder.

Jobs that write tables or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder unless the caller configured one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from
# runtime sizes (broadcast only below the threshold, sort-merge beyond it)
# and splits skewed shuffle partitions; NTZ timestamps make calendar days
# independent of the session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "viewtrail",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of RECOMMENDED_CONF to a session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints of this session.

    Uses ``spark.checkpoint.dir`` when the cluster names one, else the
    checkpoint folder set on the SparkContext. Raises when neither is set:
    the caller must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # Spark adds a folder of its own for each session; what lies above it
        # is the folder that was named, and stays the same.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir or SparkContext.setCheckpointDir")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other trouble raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def state_dir(spark: SparkSession, raw_dir: str) -> str:
    """Folder for the progress of jobs that resume: it depends on the raw
    folder's path alone, so new files and new sessions find it again."""
    name = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/viewtrail/state-{name}"
