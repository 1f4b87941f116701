"""Order lookups and order-level reports: courier and customer views,
spending, the lifecycle funnel, escrow settlement and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.ranking import keyed_running_sums
from marketflow.functions.text import escrow_amount

COMPLETE = "COMPLETE"


def orders_to_deliver(store_orders: DataFrame) -> DataFrame:
    """Orders a courier may pick up: every CREATED order, paid or not."""
    return store_orders.where(F.col("status") == F.lit("CREATED")).select(
        "order_id", F.col("customer").alias("email")
    )


ORDERS_TO_DELIVER_SQL = "SELECT order_id, customer AS email FROM store_orders WHERE status = 'CREATED'"


def customer_orders(store_orders: DataFrame, email: str) -> DataFrame:
    """One customer's orders in any status; the email compares exactly."""
    return store_orders.where(F.col("customer") == F.lit(email)).select(
        "order_id", "price", "status", "created_at"
    )


def customer_spend(store_orders: DataFrame) -> DataFrame:
    """Per customer: order count, complete count, total and complete spend,
    first and last order time."""
    complete = F.col("status") == F.lit(COMPLETE)
    zero = F.lit(0).cast("decimal(38,2)")
    return store_orders.groupBy("customer").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count(F.when(complete, F.lit(1))).cast("bigint").alias("complete"),
        F.coalesce(F.sum("price"), zero).cast("decimal(38,2)").alias("spent"),
        F.coalesce(F.sum(F.when(complete, F.col("price"))), zero).cast("decimal(38,2)").alias("complete_spent"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )


CUSTOMER_SPEND_SQL = """
SELECT customer,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE status = 'COMPLETE') AS BIGINT) AS complete,
       CAST(COALESCE(SUM(price), 0) AS DECIMAL(38,2)) AS spent,
       CAST(COALESCE(SUM(price) FILTER (WHERE status = 'COMPLETE'), 0) AS DECIMAL(38,2)) AS complete_spent,
       MIN(created_at) AS first_order,
       MAX(created_at) AS last_order
FROM store_orders GROUP BY customer
"""


def lifecycle_funnel(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders and their value per (status, paid), paid false without escrow."""
    joined = store_orders.select("order_id", "status", "price").join(
        escrows.select("order_id", "paid"), "order_id", "left"
    )
    return (
        joined.withColumn("paid", F.coalesce(F.col("paid"), F.lit(False)))
        .groupBy("status", "paid")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("value"),
        )
    )


LIFECYCLE_FUNNEL_SQL = """
SELECT o.status, COALESCE(e.paid, false) AS paid,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(o.price), 0) AS DECIMAL(38,2)) AS value
FROM store_orders o LEFT JOIN escrows e ON e.order_id = o.order_id
GROUP BY o.status, COALESCE(e.paid, false)
"""


def settle_escrows(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Payouts of completed orders' escrows: 80% to the owner, 20% to the
    courier, each rounded down; the remainder stays in the contract."""
    done = store_orders.where(F.col("status") == F.lit(COMPLETE)).select("order_id")
    e = escrows.join(done, "order_id", "left_semi")
    owner = F.expr("(amount * 80) div 100")
    courier = F.expr("(amount * 20) div 100")
    return e.select(
        "order_id",
        "owner_address",
        owner.cast("bigint").alias("owner_amount"),
        "courier_address",
        courier.cast("bigint").alias("courier_amount"),
        (F.col("amount") - owner - courier).cast("bigint").alias("remainder"),
    )


SETTLE_ESCROWS_SQL = """
SELECT e.order_id, e.owner_address,
       CAST((e.amount * 80) // 100 AS BIGINT) AS owner_amount,
       e.courier_address,
       CAST((e.amount * 20) // 100 AS BIGINT) AS courier_amount,
       CAST(e.amount - (e.amount * 80) // 100 - (e.amount * 20) // 100 AS BIGINT) AS remainder
FROM escrows e JOIN store_orders o ON o.order_id = e.order_id
WHERE o.status = 'COMPLETE'
"""


def courier_payouts(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """What each courier address earned from completed orders (null address
    is one group)."""
    settled = settle_escrows(store_orders, escrows)
    return settled.groupBy("courier_address").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.coalesce(F.sum("courier_amount"), F.lit(0)).cast("bigint").alias("earned"),
    )


COURIER_PAYOUTS_SQL = """
SELECT e.courier_address, CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(COALESCE(SUM((e.amount * 20) // 100), 0) AS BIGINT) AS earned
FROM escrows e JOIN store_orders o ON o.order_id = e.order_id
WHERE o.status = 'COMPLETE'
GROUP BY e.courier_address
"""


def escrow_amount_audit(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders with no escrow, or whose escrow amount is not the order price
    rounded down."""
    joined = store_orders.select("order_id", escrow_amount(F.col("price")).alias("expected_amount")).join(
        escrows.select("order_id", F.col("amount").alias("escrow_amount"), F.lit(True).alias("_has")),
        "order_id",
        "left",
    )
    bad = F.col("_has").isNull() | ~F.col("escrow_amount").eqNullSafe(F.col("expected_amount"))
    return joined.where(bad).select("order_id", "expected_amount", "escrow_amount")


ESCROW_AMOUNT_AUDIT_SQL = """
SELECT o.order_id, CAST(FLOOR(o.price) AS BIGINT) AS expected_amount, e.amount AS escrow_amount
FROM store_orders o LEFT JOIN escrows e ON e.order_id = o.order_id
WHERE e.order_id IS NULL OR e.amount IS DISTINCT FROM CAST(FLOOR(o.price) AS BIGINT)
"""


def answer_status_requests(status_requests: DataFrame, store_orders: DataFrame) -> DataFrame:
    """For each status request, the caller's orders created at or before the
    request time: how many, how many per status and their total price.

    This is an as-of join per customer. Orders and requests are merged into
    one event stream per customer ordered by time (orders first at equal
    times), and running counts are taken with skew-safe keyed running sums,
    so a bulk customer's orders are never paired with each of its requests.
    """
    zero = F.lit(0).cast("bigint")
    # Only the orders of customers who asked take part in the running sums.
    askers = status_requests.where(F.col("actor").isNotNull()).select(F.col("actor").alias("customer")).distinct()
    orders = (
        store_orders.where(F.col("customer").isNotNull() & F.col("created_at").isNotNull())
        .join(askers, "customer", "left_semi")
    ).select(
        F.col("customer").alias("who"),
        F.col("created_at").alias("t"),
        F.lit(0).alias("kind_order"),
        F.col("order_id").alias("tie"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(1).cast("bigint").alias("n"),
        F.when(F.col("status") == F.lit("CREATED"), 1).otherwise(0).cast("bigint").alias("n_created"),
        F.when(F.col("status") == F.lit("PENDING"), 1).otherwise(0).cast("bigint").alias("n_pending"),
        F.when(F.col("status") == F.lit(COMPLETE), 1).otherwise(0).cast("bigint").alias("n_complete"),
        F.coalesce(F.col("price"), F.lit(0).cast("decimal(18,2)")).cast("decimal(38,2)").alias("amount"),
    )
    asks = status_requests.where(F.col("actor").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("actor").alias("who"),
        F.col("ts").alias("t"),
        F.lit(1).alias("kind_order"),
        F.col("seq").alias("tie"),
        F.col("seq"),
        zero.alias("n"),
        zero.alias("n_created"),
        zero.alias("n_pending"),
        zero.alias("n_complete"),
        F.lit(0).cast("decimal(38,2)").alias("amount"),
    )
    events = orders.unionByName(asks)
    values = {f"run_{c}": F.col(c) for c in ("n", "n_created", "n_pending", "n_complete", "amount")}
    running = keyed_running_sums(
        events, "who", [F.col("t").asc(), F.col("kind_order").asc(), F.col("tie").asc()], values
    )
    answered = running.where(F.col("kind_order") == F.lit(1)).select(
        "seq",
        F.col("run_n").cast("bigint").alias("orders"),
        F.col("run_n_created").cast("bigint").alias("created"),
        F.col("run_n_pending").cast("bigint").alias("pending"),
        F.col("run_n_complete").cast("bigint").alias("complete"),
        F.col("run_amount").cast("decimal(38,2)").alias("total"),
    )
    # Requests whose time is null still get a row, with nothing counted.
    unanswerable = status_requests.where(F.col("actor").isNotNull() & F.col("ts").isNull()).select(
        "seq", zero.alias("orders"), zero.alias("created"), zero.alias("pending"), zero.alias("complete"),
        F.lit(0).cast("decimal(38,2)").alias("total"),
    )
    return answered.unionByName(unanswerable)


ANSWER_STATUS_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, actor FROM request_log WHERE kind = 'status' AND actor IS NOT NULL)
SELECT r.seq,
       CAST(COUNT(o.order_id) AS BIGINT) AS orders,
       CAST(COUNT(o.order_id) FILTER (WHERE o.status = 'CREATED') AS BIGINT) AS created,
       CAST(COUNT(o.order_id) FILTER (WHERE o.status = 'PENDING') AS BIGINT) AS pending,
       CAST(COUNT(o.order_id) FILTER (WHERE o.status = 'COMPLETE') AS BIGINT) AS complete,
       CAST(COALESCE(SUM(o.price), 0) AS DECIMAL(38,2)) AS total
FROM r LEFT JOIN store_orders o ON o.customer = r.actor AND o.created_at <= r.ts
GROUP BY r.seq
"""


def order_price_audit(store_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose stored total differs from their lines priced at today's
    catalog (catalog price times quantity, summed); orders without lines at
    existing products count 0. Lines are summed per order before the join,
    so a large order is one row by the time it meets its header."""
    priced = order_lines.select("order_id", "product_id", "quantity").join(
        products.select("product_id", "price"), "product_id"
    )
    totals = priced.groupBy("order_id").agg(
        F.sum(F.col("price") * F.col("quantity").cast("decimal(20,0)")).cast("decimal(38,2)").alias("lines_total")
    )
    joined = store_orders.select("order_id", F.col("price").cast("decimal(38,2)").alias("stored_price")).join(
        totals, "order_id", "left"
    )
    lines_total = F.coalesce(F.col("lines_total"), F.lit(0).cast("decimal(38,2)"))
    return joined.where(~F.col("stored_price").eqNullSafe(lines_total)).select(
        "order_id", "stored_price", lines_total.alias("lines_total")
    )


ORDER_PRICE_AUDIT_SQL = """
WITH t AS (
  SELECT l.order_id, SUM(p.price * l.quantity) AS lines_total
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  GROUP BY l.order_id
)
SELECT o.order_id, CAST(o.price AS DECIMAL(38,2)) AS stored_price,
       CAST(COALESCE(t.lines_total, 0) AS DECIMAL(38,2)) AS lines_total
FROM store_orders o LEFT JOIN t ON t.order_id = o.order_id
WHERE CAST(o.price AS DECIMAL(38,2)) IS DISTINCT FROM CAST(COALESCE(t.lines_total, 0) AS DECIMAL(38,2))
"""


def monthly_repeat_customers(store_orders: DataFrame) -> DataFrame:
    """Per calendar month of order time: customers with two or more COMPLETE
    orders that month, and how many orders they placed. Counts per
    (customer, month) combine map-side, so a bulk customer is one row early."""
    done = store_orders.where((F.col("status") == F.lit(COMPLETE)) & F.col("created_at").isNotNull())
    per_customer = done.groupBy("customer", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_customer.where(F.col("n") >= F.lit(2))
        .groupBy("month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum("n").cast("bigint").alias("orders"))
    )


MONTHLY_REPEAT_CUSTOMERS_SQL = """
SELECT month, CAST(COUNT(*) AS BIGINT) AS customers, CAST(SUM(n) AS BIGINT) AS orders
FROM (
  SELECT customer, CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS n
  FROM store_orders WHERE status = 'COMPLETE' AND created_at IS NOT NULL
  GROUP BY customer, CAST(date_trunc('month', created_at) AS DATE)
) c WHERE n >= 2 GROUP BY month
"""


# The customer-orders report for the customer of the earliest stored order,
# the job's choice when no email is given.
FIRST_CUSTOMER_ORDERS_SQL = """
SELECT order_id, price, status, created_at FROM store_orders
WHERE customer = (SELECT customer FROM store_orders ORDER BY order_id LIMIT 1)
"""
