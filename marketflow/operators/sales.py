"""Sales over time, what comes back, what brings the revenue, and odd quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.ranking import keyed_running_sums, medians, number_rows

PERIODS = ("day", "month", "year", "all")


def sales_calendar(store_orders: DataFrame) -> DataFrame:
    """Complete orders, their revenue and their customers per day, month and year and in all, over
    all periods from the earliest to the latest stored order, with zeros where nothing was sold.

    Orders are added up per day and customer first; those sums then count for all four periods
    at once, where each customer counts once.
    """
    span = store_orders.agg(F.to_date(F.min("created_at")).alias("first"), F.to_date(F.max("created_at")).alias("last")).where("first is not null")
    start = {p: F.trunc("day", p) for p in ("month", "year")} | {"day": F.col("day"), "all": F.col("first")}
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), start[p].alias("start")) for p in PERIODS))).alias("p")
    days = span.select("first", F.explode(F.sequence("first", "last")).alias("day"))
    every = days.select(periods).select("p.*").distinct()

    sold = store_orders.where(F.col("status") == "COMPLETE").groupBy(F.to_date("created_at").alias("day"), "customer")
    sold = sold.agg(F.count("*").alias("orders"), F.sum("price").alias("revenue"))
    dated = sold.join(F.broadcast(days), "day").select(periods, "customer", "orders", "revenue")
    by_customer = dated.groupBy("p", "customer").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    totals = by_customer.groupBy("p").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.count("customer").alias("customers"))
    found = every.join(totals.select("p.*", "orders", "revenue", "customers"), ["period", "start"], "left")
    or_none = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return found.select("period", "start", or_none("orders", "bigint"), or_none("revenue", "decimal(38,2)"), or_none("customers", "bigint"))


SALES_CALENDAR_SQL = """
WITH days AS (
  SELECT UNNEST(generate_series(CAST(MIN(created_at) AS DATE), CAST(MAX(created_at) AS DATE), INTERVAL 1 DAY)) AS day,
         CAST(MIN(created_at) AS DATE) AS first FROM store_orders
), starts AS (
  SELECT day, 'day' AS period, CAST(day AS DATE) AS start FROM days
  UNION ALL SELECT day, 'month', CAST(date_trunc('month', day) AS DATE) FROM days
  UNION ALL SELECT day, 'year', CAST(date_trunc('year', day) AS DATE) FROM days
  UNION ALL SELECT day, 'all', first FROM days
)
SELECT s.period, s.start, COUNT(o.order_id) AS orders,
       CAST(COALESCE(SUM(o.price), 0) AS DECIMAL(38,2)) AS revenue, COUNT(DISTINCT o.customer) AS customers
FROM starts s LEFT JOIN store_orders o ON CAST(o.created_at AS DATE) = s.day AND o.status = 'COMPLETE'
GROUP BY s.period, s.start
"""


def product_return_rates(returns: DataFrame, order_lines: DataFrame, store_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold in complete orders and units of those lines sent back, per stored product.
    Returns are added up per line first, so a line that came back in parts is counted once."""
    back = returns.groupBy("line_id").agg(F.sum("quantity").alias("back"))
    complete = store_orders.where(F.col("status") == "COMPLETE").select("order_id")
    lines = order_lines.select("line_id", "order_id", "product_id", "quantity").join(complete, "order_id", "left_semi").join(back, "line_id", "left")
    sums = lines.groupBy("product_id").agg(F.sum("quantity").alias("sold"), F.coalesce(F.sum("back"), F.lit(0)).alias("returned"))
    rate = F.when(F.col("sold") != 0, F.col("returned") / F.col("sold")).alias("rate")
    return sums.join(products.select("product_id", "name"), "product_id").select("product_id", "name", "sold", "returned", rate)


PRODUCT_RETURN_RATES_SQL = """
WITH back AS (SELECT line_id, SUM(quantity) AS back FROM returns GROUP BY line_id)
SELECT p.product_id, p.name, CAST(SUM(l.quantity) AS BIGINT) AS sold, CAST(COALESCE(SUM(b.back), 0) AS BIGINT) AS returned,
       CASE WHEN SUM(l.quantity) <> 0 THEN CAST(COALESCE(SUM(b.back), 0) AS DOUBLE) / SUM(l.quantity) END AS rate
FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
JOIN products p ON p.product_id = l.product_id LEFT JOIN back b ON b.line_id = l.line_id
GROUP BY p.product_id, p.name
"""


def product_classes(products: DataFrame, order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """All products by revenue, best first: class A until 80% of the revenue is reached, B until 95%,
    then C. Ranks and running sums are made in ranges of the order, not in one task."""
    complete = store_orders.where(F.col("status") == "COMPLETE").select("order_id")
    sold = order_lines.join(complete, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    revenue = F.coalesce(F.col("price") * F.col("sold").cast("decimal(19,0)"), F.lit(0)).cast("decimal(38,2)")
    earned = products.join(sold, "product_id", "left").select("product_id", "name", revenue.alias("revenue"))
    ranked = number_rows(earned, [F.desc("revenue"), F.asc("product_id")], "rank")
    summed = keyed_running_sums(ranked.withColumn("_all", F.lit(0)), "_all", [F.col("rank").asc()], {"upto": F.col("revenue")})
    total = F.lit(ranked.agg(F.sum("revenue")).first()[0]).cast("decimal(35,2)")
    before = (F.col("upto") - F.col("revenue")).cast("decimal(35,2)")
    under = lambda percent: before * F.lit(100).cast("decimal(3,0)") < total * F.lit(percent).cast("decimal(3,0)")
    return summed.select("product_id", "name", "revenue", "rank", F.when(under(80), "A").when(under(95), "B").otherwise("C").alias("class"))


PRODUCT_CLASSES_SQL = """
WITH sold AS (
  SELECT l.product_id, SUM(l.quantity) AS sold FROM order_lines l
  WHERE l.order_id IN (SELECT order_id FROM store_orders WHERE status = 'COMPLETE') GROUP BY l.product_id
), earned AS (
  SELECT p.product_id, p.name, CAST(COALESCE(p.price * CAST(s.sold AS DECIMAL(18,0)), 0) AS DECIMAL(38,2)) AS revenue
  FROM products p LEFT JOIN sold s ON s.product_id = p.product_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER w AS rank, SUM(revenue) OVER w - revenue AS before, SUM(revenue) OVER () AS total
  FROM earned WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, name, revenue, rank,
       CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM ranked
"""


def unusual_quantities(order_lines: DataFrame, store_orders: DataFrame, times: int = 10) -> DataFrame:
    """Lines of stored orders with more than `times` the median quantity of their product."""
    orders = store_orders.select("order_id", "customer", "status")
    lines = order_lines.select("line_id", "order_id", "product_id", "quantity")
    usual = medians(lines.join(orders, "order_id", "left_semi"), "product_id", "quantity").withColumnRenamed("median", "usual")
    odd = lines.join(usual, "product_id").where(F.col("quantity") > times * F.col("usual"))
    return odd.join(orders, "order_id").select("line_id", "order_id", "customer", "status", "product_id", "quantity", "usual")


UNUSUAL_QUANTITIES_SQL = """
WITH l AS (SELECT l.*, o.customer, o.status FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id),
m AS (SELECT product_id, CAST(MEDIAN(quantity) AS DOUBLE) AS usual FROM l GROUP BY product_id)
SELECT line_id, order_id, customer, status, l.product_id, quantity, usual
FROM l JOIN m ON m.product_id = l.product_id WHERE quantity > 10 * usual
"""


def courier_delivery_summary(deliveries: DataFrame) -> DataFrame:
    """Orders delivered and the median hours from pick-up to delivery for each `courier` of
    `deliveries` (courier, hours). Null is a courier of its own."""
    # A key without nulls: other names get a mark in front.
    keyed = deliveries.select(F.coalesce(F.concat(F.lit("="), "courier"), F.lit("")).alias("key"), "courier", "hours")
    counts = keyed.groupBy("key", "courier").agg(F.count("*").alias("deliveries"))
    return counts.join(medians(keyed, "key", "hours"), "key").select("courier", "deliveries", F.col("median").alias("median_hours"))
