"""Telling rows without a match apart before a join.

To join a table of long texts with a few keys, Spark sends every text to the
task of its key. Most texts match none. So the keys are first marked in a map of
``PLACES`` bits, which every task gets: a row whose bit isn't set has no match
and stays where it is. Only the others, the matches and a few more, need the
join. The map has the same size for any number of keys; with very many of them
fewer rows are told apart, but none wrongly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB of bits. With 5 million keys 7 % of the rows without a match go on.
PLACES = 1 << 26


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PLACES)) + 1


def split_by_match(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that surely have no equal ``key`` in ``keys``, and the
    rest. Both have the columns of ``df``. ``key`` is never null."""
    place = _place(key)
    # Dealt by part first: partial maps of every task would be larger than the keys.
    bits = (keys.select(F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place).alias("_at"))
            .repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_at").alias("_bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    told = df.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_part", "left")
    return told.where(~marked).select(*df.columns), told.where(marked).select(*df.columns)


def may_match(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` with an equal ``key`` in ``keys``, and a few more."""
    return split_by_match(df, keys, key)[1]
