"""Watch history for researchers outside, without what could name a person."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.times import calendar_day

#: Columns whose values are released only if enough accounts share them.
SHARED = ("video_url", "title", "channel_url", "channel_name")


def research_release(watch: DataFrame, k: int = 5, secret: str | None = None) -> DataFrame:
    """Every watch with a code for its account, its day, and those values that
    watches of at least ``k`` accounts have; all others are NULL.

    The code is a keyed hash. Its key is drawn anew for each call and kept
    nowhere, unless the caller gives a ``secret`` to get the same codes again.
    The length is NULL where the video is. Rows come in an order that doesn't
    tell the time of day.

    Which values are shared is decided on the distinct combinations of values,
    so the watches themselves are joined only once.
    """
    secret = secret or secrets.token_hex(32)
    combinations = watch.select(*SHARED).distinct()
    for name in SHARED:
        accounts = watch.where(F.col(name).isNotNull()).select(name, "account_id").distinct().groupBy(name).agg(F.count("*").alias("n"))
        shared = accounts.where(F.col("n") >= k).select(name, F.col(name).alias(f"kept_{name}"))
        combinations = combinations.join(shared, name, "left")
    combinations = combinations.withColumnsRenamed({name: f"own_{name}" for name in SHARED})
    same = [F.col(name).eqNullSafe(F.col(f"own_{name}")) for name in SHARED]
    person = F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), "account_id"), 256)), 256)
    released = watch.join(combinations, same).select(
        person.alias("person"), calendar_day("watch_ts").alias("watch_day"),
        *(F.col(f"kept_{name}").alias(name) for name in SHARED),
        F.when(F.col("kept_video_url").isNotNull(), F.col("length_s")).alias("length_s"))
    return released.sortWithinPartitions(*released.columns)
