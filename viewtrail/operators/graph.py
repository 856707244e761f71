"""Graph algorithms as iterated DataFrame joins.

Each iteration is a join of the edge list with the current node values and
an aggregation by node; lineage is cut every few iterations with
``checkpoint()`` into the session's checkpoint folder, so a lost executor
recomputes at most a few iterations. Only one number per iteration (the
convergence measure) travels to the Spark driver.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 5


def _cut(df: DataFrame, i: int) -> DataFrame:
    if i % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``edges`` has src, dst, weight. Each step a node passes ``damping`` of
    its score along out-edges in proportion to weight; nodes without
    out-edges spread theirs evenly over all nodes; ``1 - damping`` is spread
    evenly. Iterates until the largest relative change of a step is below
    ``tol``, which bounds the relative distance to the fixed point by about
    ``tol * damping / (1 - damping)``. Returns node, rank (summing to 1).
    One aggregate per step yields both the change and the next dangling mass.
    """
    spark = edges.sparkSession
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    e = e.checkpoint(eager=True)
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
             .distinct())
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "node", "left") \
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    ranks = ranks.checkpoint(eager=True)
    n = ranks.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = ranks.withColumn("rank", F.lit(1.0 / n))
    dangling = ranks.where(~F.col("has_out")).count() / n
    previous = None
    for i in count(1):
        base = (1.0 - damping) / n + damping * dangling / n
        flow = (e.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (ranks.join(flow.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "has_out", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        new = _cut(new, i)
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("change"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling")).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] < tol:
            break
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Smallest vertex of each vertex's connected component.

    ``edges`` has a, b (undirected); ``vertices`` has v. Edges are rewired in
    two alternating steps until every component is a star around its smallest
    vertex: first each vertex ties its larger neighbours to the smallest one
    it knows, then each vertex ties itself and its smaller neighbours to the
    smallest of them. Both are a minimum by vertex and a join, so a vertex
    with very many edges is reduced before the shuffle and its join can be
    split. The number of steps grows with the logarithm of the longest
    chain, and the loop only ends when nothing changes. Returns v, component.
    """
    links = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        links = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct()).checkpoint(eager=True)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (vertices.select("v").distinct()
            .join(links.select(F.col("u").alias("v"), F.col("v").alias("component")), "v", "left")
            .select("v", F.coalesce("component", "v").alias("component")))
