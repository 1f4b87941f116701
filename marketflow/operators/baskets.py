"""Products that are ordered together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUGGESTIONS = 10
# Products of an order that travel together, and orders of a best-seller for each task that counts
# a part of its partners.
PIECE, ORDERS_A_PART = 256, 250_000
_NAMES = ("product_id", "part", "holders", "other_id", "other_holders", "orders")


def _counted(rows: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The rows with equal product, part and other product as one, with the sum of their orders, and
    which product and part each belongs to. Rows of a product and part stand together."""
    group = np.cumsum(np.append(False, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])))
    order = np.lexsort((rows[3], group))
    group, other = group[order], rows[3][order]
    first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (other[1:] != other[:-1])))
    return [*(r[order[first]] for r in rows[:-1]), np.add.reduceat(rows[-1][order], first)], group[first]


def _best(rows: list[np.ndarray], group: np.ndarray, top: int) -> pa.RecordBatch:
    product, _, holders, other, other_holders, orders = rows
    share = orders / (holders + other_holders - orders)
    order = np.lexsort((other, -orders, -share, group))
    place = np.arange(len(group)) - np.searchsorted(group, group)
    kept = order[place < top]
    return pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (product, other, orders, share)], ["product_id", "other_id", "orders", "share"])


def _best_partners(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """The `top` best partners of each product and part, whose baskets follow one another."""
    open_ = [np.zeros(0, np.int64) for _ in _NAMES]
    for batch in batches:
        sizes = batch.column("other_id").value_lengths().to_numpy()
        rows = [np.repeat(batch.column(c).to_numpy(), sizes) for c in _NAMES[:3]]
        rows += [batch.column(c).flatten().to_numpy() for c in _NAMES[3:5]]
        others = rows[0] != rows[3]
        rows = [np.concatenate([o, r[others]]) for o, r in zip(open_, [*rows, np.ones(len(others), np.int64)])]
        if len(rows[0]):
            rows, group = _counted(rows)
            # More baskets of the last product may follow.
            last = np.searchsorted(group, group[-1])
            open_ = [r[last:] for r in rows]
            yield _best([r[:last] for r in rows], group[:last], top)
    yield _best(open_, np.zeros(len(open_[0]), np.int64), top)


def bought_together(order_lines: DataFrame, store_orders: DataFrame, products: DataFrame, top: int = SUGGESTIONS) -> DataFrame:
    """For each product, the `top` others that share the largest part of the orders holding either.

    An order counts a product once, however many lines name it. Each product gets the baskets of its
    orders as lists, so a pair of products is never a row of its own before it is counted, and only
    the best pairs are moved again. The partners of a best-seller are dealt to several tasks.
    """
    held = (
        order_lines.select("order_id", "product_id")
        .join(store_orders.select("order_id"), "order_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
        .distinct()
    )
    holders = held.groupBy("product_id").agg(F.count("*").alias("holders"))
    orders = held.join(holders, "product_id").groupBy("order_id").agg(F.collect_list(F.struct("product_id", "holders")).alias("items")).where(F.size("items") > 1)
    pieces = F.transform(F.sequence(F.lit(1), F.size("items"), F.lit(PIECE)), lambda start: F.slice("items", start, PIECE))
    parts = F.floor(F.col("item.holders") / ORDERS_A_PART) + 1
    baskets = (
        orders.select("items", F.explode(pieces).alias("piece"))
        .select("piece", F.explode("items").alias("item"))
        .select("piece", "item", parts.alias("parts"))
        .select("piece", "item", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        .withColumn("piece", F.when(F.col("parts") == 1, F.col("piece")).otherwise(F.filter("piece", lambda x: F.pmod(x.product_id, F.col("parts")) == F.col("part"))))
        .where(F.size("piece") > 0)
        .select("item.product_id", "part", "item.holders", F.col("piece.product_id").alias("other_id"), F.col("piece.holders").alias("other_holders"))
    )
    together = baskets.repartition("product_id", "part").sortWithinPartitions("product_id", "part")
    best = together.mapInArrow(lambda x: _best_partners(x, top), "product_id long, other_id long, orders long, share double")
    named = best.join(products.select(F.col("product_id").alias("other_id"), F.col("name").alias("other_name")), "other_id")
    best_first = Window.partitionBy("product_id").orderBy(F.desc("share"), F.desc("orders"), "other_id")
    ranked = named.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("product_id", "rank", "other_id", "other_name", "orders", "share")


BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT l.order_id, l.product_id FROM order_lines l
  WHERE l.order_id IN (SELECT order_id FROM store_orders) AND l.product_id IN (SELECT product_id FROM products)
), holders AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS other_id, COUNT(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
), shares AS (
  SELECT p.*, CAST(p.orders AS DOUBLE) / (a.n + b.n - p.orders) AS share
  FROM pairs p JOIN holders a ON a.product_id = p.product_id JOIN holders b ON b.product_id = p.other_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY share DESC, orders DESC, other_id) AS rank FROM shares
)
SELECT r.product_id, CAST(r.rank AS INTEGER) AS rank, r.other_id, o.name AS other_name, r.orders, r.share
FROM ranked r JOIN products o ON o.product_id = r.other_id WHERE r.rank <= 10
"""
