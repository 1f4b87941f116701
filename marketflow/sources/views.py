"""SQL over the store's tables: register them as temporary views and run a
query text against them, for reports that are easier to state in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.tables import Store, STATE_TABLES

# Category ranking written in SQL over the store's views: units sold in
# COMPLETE orders per category name, every name listed, best first.
CATEGORY_RANKING_SQL = """
WITH sold AS (
  SELECT l.product_id, SUM(l.quantity) AS sold
  FROM order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE o.status = 'COMPLETE'
  GROUP BY l.product_id
), per_category AS (
  SELECT pc.category_id, SUM(s.sold) AS sold
  FROM product_categories pc
  JOIN sold s ON s.product_id = pc.product_id
  LEFT SEMI JOIN products p ON p.product_id = pc.product_id
  GROUP BY pc.category_id
)
SELECT c.name, CAST(COALESCE(SUM(k.sold), 0) AS BIGINT) AS sold
FROM categories c LEFT JOIN per_category k ON k.category_id = c.category_id
GROUP BY c.name
"""

# Products that no complete order holds, with the units that wait in others.
UNSOLD_PRODUCTS_SQL = """
WITH ordered AS (
  SELECT l.product_id, SUM(CASE WHEN o.status = 'COMPLETE' THEN 1 ELSE 0 END) AS sales, SUM(l.quantity) AS waiting
  FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id
  GROUP BY l.product_id
), linked AS (
  SELECT k.product_id, COUNT(DISTINCT k.category_id) AS categories
  FROM product_categories k JOIN categories c ON c.category_id = k.category_id
  GROUP BY k.product_id
)
SELECT p.product_id, p.name, p.price, CAST(COALESCE(o.waiting, 0) AS BIGINT) AS waiting, COALESCE(k.categories, 0) AS categories
FROM products p LEFT JOIN ordered o ON o.product_id = p.product_id LEFT JOIN linked k ON k.product_id = p.product_id
WHERE COALESCE(o.sales, 0) = 0
"""


def sql_over_views(spark: SparkSession, store: Store, text: str, prefix: str = "") -> DataFrame:
    """Register the store's tables as temporary views (optionally prefixed)
    and run `text`; Catalyst plans it exactly like the DataFrame form."""
    for name in STATE_TABLES:
        getattr(store, name).createOrReplaceTempView(prefix + name)
    return spark.sql(text)
