"""Grouping of similar items from shared buckets, without forming all pairs.

Items that may be similar share a bucket (a band of a signature, a substring).
Comparing every pair in a bucket would grow with the square of a group of
near-copies. But to find the groups, one link into each is enough:

1. The item that meets most others over all its buckets leads a bucket. Every
   item is first compared with the strongest leader it meets. That links most
   of a large group with one comparison each.
2. Then it is compared with its other leaders, where the two aren't in one
   connected component yet.
3. Members outside their leader's component may still be similar to the
   bucket's members of other components. These can be many that are alike in
   one part and differ elsewhere, so each operator says how it finds the
   similar ones among them.

Every similar pair that shares a bucket is thus compared, or already in one
group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.tables import cut, drop
from viewtrail.operators.graph import connected_components


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, item) of buckets that hold several items, with
    the bucket's size."""
    members = members.repartition("bucket")  # once, for both the count and the join
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def group_similar(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                  candidates: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Groups of similar items, as a written table: item, group (its smallest
    item).

    ``members`` has bucket, item and size, each pair once. ``verify`` takes
    pairs (a, b) and returns those that are similar. Items without a similar
    one are their own group.

    ``candidates`` finds the pairs of step 3. It gets the members in question
    (bucket, item, own: the item's component so far, outside: whether it missed
    the leader's component) and the leaders (bucket, leader). It returns pairs
    (a, b), among them all similar ones that share a bucket, are in different
    components and of which one is outside.
    """
    reach = members.groupBy("item").agg(F.sum("size").alias("reach"))
    leaders = (members.join(reach, "item").groupBy("bucket")
               .agg(F.max(F.struct("reach", "item")).alias("leader")))
    led = cut(members.select("bucket", "item").join(leaders, "bucket"))
    items = led.select(F.col("item").alias("v")).distinct()

    def ordered(pairs: DataFrame, x: str, y: str) -> DataFrame:
        return pairs.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()

    def merge(found: DataFrame | None, pairs: DataFrame) -> DataFrame:
        links = cut(verify(pairs).select("a", "b"))
        if found is not None:
            if links.isEmpty():
                drop(links)
                return found
            both = links.union(found.where("v != component").select("v", "component"))
            new = cut(connected_components(both, items))
            drop(links, found)
            return new
        new = cut(connected_components(links, items))
        drop(links)
        return new

    strongest = led.groupBy("item").agg(F.max("leader").getField("item").alias("leader")).where("item != leader")
    found = merge(None, ordered(strongest, "item", "leader"))

    def placed() -> DataFrame:
        """Every item in every bucket, with its own and its leader's component."""
        return (led.select("bucket", "item", F.col("leader.item").alias("leader")).where("item != leader")
                .join(found.select(F.col("v").alias("item"), F.col("component").alias("own")), "item")
                .join(found.select(F.col("v").alias("leader"), F.col("component").alias("main")), "leader"))

    found = merge(found, ordered(placed().where("own != main"), "item", "leader")
                  .join(ordered(strongest, "item", "leader"), ["a", "b"], "left_anti"))

    others = cut(placed().select("bucket", "item", "own", (F.col("own") != F.col("main")).alias("outside")))
    open_buckets = others.where("outside").select("bucket").distinct()
    unsure = others.join(open_buckets, "bucket", "left_semi")
    rest = candidates(unsure, led.select("bucket", F.col("leader.item").alias("leader")).distinct())
    found = merge(found, rest)
    groups = cut(found.select(F.col("v").alias("item"), F.col("component").alias("group")))
    drop(found, others, led)
    return groups
