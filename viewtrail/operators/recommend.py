"""Recommendations from what similar accounts watch.

The table of who watches what is approximated by a few factors for each account
and item, found by orthogonal iteration: item factors are summed over each
account's items, account factors over each item's accounts, again and again. Both
are plain sums by key, combined before the shuffle, so an item that nearly
everybody watches needs no task of its own, and no pair of accounts or of items is
ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Items whose factors are sent to the tasks at once (8 bytes a factor).
PART_ITEMS = 100_000


def _sums(rows: DataFrame, key: str, factors: list[str]) -> DataFrame:
    return rows.groupBy(key).agg(*(F.sum(F.col(f) * F.col("weight")).alias(f) for f in factors))


def _orthonormal(df: DataFrame, key: str, factors: list[str]) -> DataFrame:
    """The factors as combinations that are at right angles and of length 1.
    Only their inner products travel to the driver."""
    n = len(factors)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    products = df.agg(*(F.sum(F.col(factors[i]) * F.col(factors[j])) for i, j in pairs)).first()
    gram = np.zeros((n, n))
    for (i, j), value in zip(pairs, products):
        gram[i, j] = gram[j, i] = value or 0.0
    lengths, directions = np.linalg.eigh(gram)
    turn = directions / np.sqrt(np.where(lengths > 1e-9 * max(lengths.max(), 1e-300), lengths, np.inf))

    def combined(k: int) -> Column:
        return sum((F.col(f) * float(turn[i, k]) for i, f in enumerate(factors)), F.lit(0.0)).alias(factors[k])

    return df.select(key, *map(combined, range(n)))


def unseen_items(seen: DataFrame, k: int = 10, n_factors: int = 12, rounds: int = 4) -> DataFrame:
    """For each account, the ``k`` items it hasn't seen that fit best.

    ``seen`` has account_id and item, each pair once. Returns account_id, rank,
    item and score; ties go to the smaller item. Accounts and items are weighted
    down by the root of how much they have, so that neither the most active nor
    the most popular ones decide everything. Accounts for which nothing unseen
    scores above 0 have fewer rows.
    """
    factors = [f"f{i}" for i in range(n_factors)]
    of_item = seen.groupBy("item").agg(F.count("*").alias("accounts"))
    of_account = seen.groupBy("account_id").agg(F.count("*").alias("items"))
    weight = 1 / F.sqrt(F.col("accounts") * F.col("items").cast("double"))
    links = (seen.join(of_item, "item").join(of_account, "account_id")
             .select("account_id", "item", weight.alias("weight")).checkpoint())
    # Random signs to begin with, the same in every run.
    items = of_item.select("item", *(F.when(F.xxhash64("item", F.lit(i)) % 2 == 0, 1.0).otherwise(-1.0).alias(f)
                                     for i, f in enumerate(factors)))
    for _ in range(rounds):
        accounts = _sums(links.join(items, "item"), "account_id", factors)
        items = _orthonormal(_sums(links.join(accounts, "account_id"), "item", factors).checkpoint(), "item", factors)
    accounts = _sums(links.join(items, "item"), "account_id", factors)

    # Undo the items' weights: popular ones are likelier to be liked, all else equal.
    items = (items.join(of_item, "item")
             .select("item", F.array(*(F.col(f) * F.sqrt("accounts") for f in factors)).alias("v")).checkpoint())
    asking = (accounts.select("account_id", F.array(*factors).alias("v"))
              .join(seen.groupBy("account_id").agg(F.collect_set("item").alias("known")), "account_id").checkpoint())
    schema = "account_id string, item string, score double"
    found = None
    parts = items.count() // PART_ITEMS + 1
    for part in range(parts):  # every part is of bounded size
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).orderBy("item").collect()
        if not rows:
            continue
        names, vectors = [r["item"] for r in rows], np.array([r["v"] for r in rows])
        sent = seen.sparkSession.sparkContext.broadcast((names, vectors))

        def score(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, vectors = sent.value
            place = {name: i for i, name in enumerate(names)}
            for batch in batches:
                for at in range(0, batch.num_rows, 100):
                    own = batch.slice(at, 100).to_pylist()
                    scores = np.array([r["v"] for r in own]) @ vectors.T
                    out = []
                    for r, s in zip(own, scores.round(9)):
                        s[[place[i] for i in r["known"] if i in place]] = 0
                        best = np.flatnonzero(s > 0)
                        if len(best) > k:
                            best = best[s[best] >= np.partition(s[best], -k)[-k]]
                        best = best[np.argsort(-s[best], kind="stable")][:k]  # ties stay in the order of names
                        out += [(r["account_id"], names[i], float(s[i])) for i in best]
                    columns = list(zip(*out)) or [[], [], []]
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                                      pa.array(columns[2], pa.float64())], ["account_id", "item", "score"])

        part_found = asking.mapInArrow(score, schema)
        found = part_found if found is None else found.unionByName(part_found)
    if found is None:
        found = seen.sparkSession.createDataFrame([], schema)
    best = Window.partitionBy("account_id").orderBy(F.desc("score"), "item")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("account_id", "rank", "item", "score"))
