"""Groups of customers with similar buying habits, by k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.session import materialize

SEGMENTS = 5
# Starts of the search for means, and customers or cells of similar ones that it works on, at most.
STARTS, CELLS = 30, 20_000
FEATURES = ("often", "much", "idle")


def best_means(points: np.ndarray, weights: np.ndarray, count: int, starts: int = STARTS, seed: int = 1) -> np.ndarray:
    """The means of `count` groups of weighted points with the least squared distances, of several
    starts. Each start picks points far from those it has, likelier the farther they are."""
    random, best = np.random.default_rng(seed), (np.inf, points[:count])
    count = min(count, len(np.unique(points, axis=0)))
    for _ in range(starts):
        means = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(means) < count:
            far = weights * ((points[:, None] - means) ** 2).sum(axis=2).min(axis=1)
            means = np.vstack([means, points[random.choice(len(points), p=far / far.sum())]])
        for _ in range(200):
            near = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
            size = np.bincount(near, weights, count)
            sums = np.column_stack([np.bincount(near, weights * p, count) for p in points.T])
            moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-12)[:, None], means)
            done, means = np.allclose(moved, means, atol=1e-9), moved
            if done:
                break
        cost = (weights * ((points[:, None] - means) ** 2).sum(axis=2).min(axis=1)).sum()
        if cost < best[0]:
            best = cost, means
    return best[1]


def _nearest(means: np.ndarray) -> Column:
    distance = lambda mean: sum((F.col(c) - float(m)) * (F.col(c) - float(m)) for c, m in zip(FEATURES, mean))
    return F.array_min(F.array(*(F.struct(distance(m).alias("distance"), F.lit(i).alias("segment")) for i, m in enumerate(means))))["segment"]


def customer_segments(store_orders: DataFrame, count: int = SEGMENTS, rounds: int = 20) -> DataFrame:
    """Each customer's orders, their sum, the whole days since the last one, and a segment from 1
    to `count`, the one that spends most first.

    Good means are sought among cells of similar customers, no more than CELLS at any size of the
    table. They then move to the means of all their customers, until few change their segment.
    """
    latest = store_orders.agg(F.max("created_at").cast("string")).first()[0]
    habits = store_orders.groupBy("customer").agg(F.count("*").alias("orders"), F.sum("price").cast("decimal(38,2)").alias("spent"), F.max("created_at").alias("last"))
    idle = F.timestamp_diff("SECOND", F.col("last"), F.lit(latest).cast("timestamp_ntz")) / 86400
    habits = habits.select("customer", "orders", "spent", F.floor(idle).cast("bigint").alias("idle_days"))
    raw = {"often": F.col("orders"), "much": F.greatest(F.coalesce("spent", F.lit(0)), F.lit(0)).cast("double"), "idle": F.coalesce("idle_days", F.lit(0))}
    habits = materialize(habits.select("*", *(F.log1p(c).alias(n) for n, c in raw.items())))
    found = habits.agg(*(f(n).alias(f"{n}_{k}") for n in FEATURES for k, f in (("mean", F.mean), ("sd", F.stddev_pop)))).first()
    if found["often_mean"] is None:
        return habits.select("customer", "orders", "spent", "idle_days", F.lit(1).alias("segment"))
    scaled = {n: (F.col(n) - found[f"{n}_mean"]) / found[f"{n}_sd"] if found[f"{n}_sd"] > 1e-12 else F.lit(0.0) for n in FEATURES}
    customers = materialize(habits.select("customer", "orders", "spent", "idle_days", *(c.alias(n) for n, c in scaled.items())))

    width, rows = 0.0, None
    while rows is None or len(rows) > CELLS:
        cell = [F.round(F.col(n) / width) if width else F.col(n) for n in FEATURES]
        cells = customers.groupBy(*(c.alias(f"cell_{n}") for n, c in zip(FEATURES, cell))).agg(F.count("*").alias("weight"), *(F.mean(n).alias(n) for n in FEATURES))
        rows = cells.select(*FEATURES, "weight").limit(CELLS + 1).toPandas()
        width = 2 * width or 0.02
    means = best_means(rows[list(FEATURES)].to_numpy(), rows.weight.to_numpy(float), count)
    for _ in range(rounds):
        groups = customers.groupBy(_nearest(means).alias("segment")).agg(*(F.mean(n).alias(n) for n in FEATURES)).collect()
        moved = means.copy()
        for group in groups:
            moved[group.segment] = [group[n] for n in FEATURES]
        done, means = np.abs(moved - means).max() < 1e-4, moved
        if done:
            break
    placed = materialize(customers.withColumn("segment", _nearest(means)))
    spent = placed.groupBy("segment").agg(F.mean("spent").alias("spent")).orderBy(F.desc("spent"), "segment").collect()
    number = F.create_map(*(F.lit(x) for i, row in enumerate(spent) for x in (row.segment, i + 1)))
    return placed.select("customer", "orders", "spent", "idle_days", number[F.col("segment")].alias("segment"))
