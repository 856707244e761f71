"""Key deduplication and per-group top-k.

Both are window operations whose partitioning is the group itself, so the
only exchange is the hash shuffle on the key. Key groups of the loaded tables
are tiny (one event seen in a few exports), so no task ever holds a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_RANK = "key_rank"


def newest_export_first() -> list[Column]:
    """Winner order between copies of one key: the latest export wins
    (``exported_at``, then ``export_id``), then the earliest position."""
    return [F.col("exported_at").desc_nulls_last(), F.col("export_id").desc_nulls_last(),
            F.col("pos").asc_nulls_last()]


def rank_within_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``key_rank``: 1 for the row that wins its key, 2.. for the others."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(KEY_RANK, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows per group in ``order`` (no ties: row_number).

    Spark plans ``row_number() <= k`` with a partial per-group limit before
    the shuffle, so each map task ships at most ``k`` rows per group.
    With no group columns this is a global ordered limit.
    """
    if not group:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= k)
            .drop("_rank"))
