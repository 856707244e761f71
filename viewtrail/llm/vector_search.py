"""Exact top-k search by inner product, as a Voronoi join.

Vectors are turned into integers and lifted by one dimension so that the
largest inner product becomes the smallest distance. Pivots cut the space
into cells. Every query and every data vector goes to its nearest pivot, and
each cell is summarised: its size, how far its vectors lie from the pivot,
and the k smallest of these distances. From the summaries follows, for each
group of queries, a distance within which k vectors are certain. Cells
are joined to groups of many queries. A data vector is sent once to each group
that it could serve by the triangle inequality, and each group is solved by
itself.

Large cells are split into blocks of rows; each block returns its best k for
each query and the final ranking merges those. So neither many equal vectors
nor a crowded cell meets in one task.

Defined cases: a vector that is null, or has a null or non-finite component
or another length than most, takes no part; ties go to the smaller vec_id;
repeated rows count as vectors of their own, but none with the query's id; a
score beyond 64 bits raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.products import inner_products
from viewtrail.llm.tables import cut, slices

SCALE = 64
#: Rows of data that are compared with a group of queries at once.
BLOCK_ROWS = 20_000
#: Queries to a group of cells; fewer groups mean fewer copies of the data.
GROUP_QUERIES = 2_000
#: Stands for the score of a query's own vector.
NO_SCORE = np.iinfo(np.int64).min


def integer_vectors(df: DataFrame) -> DataFrame:
    """vec_id and ``v``, each component x as floor(64 x), of vectors whose
    components are all finite."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
            .select("vec_id", F.transform(values, lambda x: F.floor(x * SCALE)).alias("v")))


def integers(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def matrix(column: pa.ListArray) -> np.ndarray:
    return integers(column).astype(np.float64)


def lift(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Add the coordinate that gives every data vector the same length."""
    squares = (vectors ** 2).sum(axis=1)
    extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest - squares, 0))
    return np.concatenate([vectors, extra[:, None]], axis=1)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    square = (x ** 2).sum(axis=1)[:, None] + (y ** 2).sum(axis=1)[None] - 2 * (x @ y.T)
    return np.sqrt(np.maximum(square, 0))


def certain_distance(radius: np.ndarray, between: np.ndarray, nearest: list[np.ndarray], k: int) -> np.ndarray:
    """For each group of queries, a distance within which k data vectors lie:
    the way over both pivots bounds the distance to each summarised vector."""
    out = np.full(len(radius), np.inf)
    for g in range(len(radius)):
        ways = np.sort(np.concatenate([radius[g] + between[g, c] + near for c, near in enumerate(nearest)]))
        if len(ways) >= k:
            out[g] = ways[k - 1]
    return out


def top_k(queries: DataFrame, data: DataFrame, k: int = 20, n_pivots: int = 64) -> DataFrame:
    """The k data vectors of the highest inner product with each query.

    Both tables have vec_id and v (integers). Returns query_id, rank, vec_id
    and score. At most ``n_pivots`` vectors and the cells' summaries reach
    the Spark driver.
    """
    spark = data.sparkSession
    out_schema = "query_id long, vec_id long, score long"
    usual = data.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    data, queries = (df.where(F.size("v") == usual.n) for df in (data, queries))
    longest = float(data.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0])
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("v").collect()
    pivots = lift(np.array([r.v for r in sample], float), longest, query=False)

    def to_cell(query: bool):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                if batch.num_rows:
                    away = distances(lift(matrix(batch.column("v")), longest, query), pivots)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(away.argmin(axis=1).astype(np.int32)), pa.array(away.min(axis=1))],
                        ["vec_id", "v", "cell", "away"])
        return assign

    schema = "vec_id long, v array<long>, cell int, away double"
    placed = cut(data.select("vec_id", "v").mapInArrow(to_cell(False), schema))
    asked = cut(queries.select("vec_id", "v").mapInArrow(to_cell(True), schema))

    # One more than k, because a query's own vector may be among them.
    near = (placed.select("cell", "away")
            .withColumn("n", F.row_number().over(Window.partitionBy("cell").orderBy("away")))
            .where(F.col("n") <= k + 1).groupBy("cell").agg(F.collect_list("away").alias("near")).collect())
    nearest = [np.zeros(0)] * len(pivots)
    for r in near:
        nearest[r.cell] = np.array(r.near)
    radius = np.full(len(pivots), -np.inf)
    for r in asked.groupBy("cell").agg(F.max("away").alias("radius")).collect():
        radius[r.cell] = r.radius
    between = distances(pivots, pivots)
    reach = certain_distance(radius, between, nearest, k + 1) + 1e-3 + 1e-6 * np.sqrt(longest)  # room for rounding

    # Neighbouring cells share a group: each pivot joins the nearest of the first ones.
    groups = min(len(pivots), int(asked.count() // GROUP_QUERIES) + 1)
    group_of = between[:, :groups].argmin(axis=1)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            cell, away = (batch.column(c).to_numpy() for c in ("cell", "away"))
            # A vector at distance d from its pivot is at least |pivots' distance - d| - radius from the queries.
            apart = np.abs(between[:, cell] - away) - radius[:, None]
            wanted = (apart <= reach[:, None]) & (radius >= 0)[:, None]
            group, row = np.nonzero(np.stack([wanted[group_of == g].any(axis=0) for g in range(groups)]))
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group.astype(np.int32)), batch.column("vec_id").take(rows), batch.column("v").take(rows)],
                ["cell", "vec_id", "v"])

    sent = placed.mapInArrow(replicate, "cell int, vec_id long, v array<long>")
    blocks = int(placed.count() // BLOCK_ROWS) + 1
    sent = sent.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    # Both sides need keys of one type, or equal keys go to different tasks.
    # Queries too go in blocks, each of which meets every block of the data.
    query_blocks = int(asked.count() // BLOCK_ROWS) + 1
    group_column = F.element_at(F.array(*map(F.lit, group_of.tolist())), F.col("cell") + 1)
    asked = (asked.withColumn("cell", group_column.cast("int")).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, points = right.column("vec_id").to_numpy(), right.column("v").combine_chunks()
        asking, wanted = left.column("vec_id").to_numpy(), left.column("v").combine_chunks()
        out = []
        if len(ids) and len(asking):
            order = np.argsort(ids, kind="stable")
            ids, vectors, wanted = ids[order], integers(points)[order], integers(wanted)
            for at in range(0, len(asking), 256):
                scores = inner_products(wanted[at:at + 256], vectors)
                scores[asking[at:at + 256][:, None] == ids[None]] = NO_SCORE
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for q, own, low in zip(asking[at:at + 256].tolist(), scores, least):
                    best = np.flatnonzero((own >= low) & (own > NO_SCORE))
                    best = best[np.argsort(-own[best], kind="stable")][:k]  # ties stay in the order of ids
                    out.append((np.full(len(best), q), ids[best], own[best]))
        columns = [np.concatenate([o[c] for o in out]) if out else np.zeros(0, np.int64) for c in range(3)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(pa.array, columns))))

    found = (asked.select("cell", "block", "part", "vec_id", "v").groupBy("cell", "block", "part")
             .cogroup(sent.groupBy("cell", "block", "part")).applyInArrow(solve, out_schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
