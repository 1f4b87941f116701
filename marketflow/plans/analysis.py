"""Jobs on how customers shop, over a store folder: each takes (spark, root) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import baskets, lifecycle, sales, segments, terms, visits
from marketflow.session import materialize
from marketflow.sources.tables import load_store, read_table
from marketflow.sources.views import UNSOLD_PRODUCTS_SQL, sql_over_views


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return baskets.bought_together(s.order_lines, s.store_orders, s.products)


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    return visits.customer_sessions(read_table(spark, root, "request_log"))


def search_report(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return terms.search_report(read_table(spark, root, "request_log"), s.products, s.product_categories, s.categories)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segments(read_table(spark, root, "store_orders"))


def sales_calendar(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_calendar(read_table(spark, root, "store_orders"))


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return sales.product_return_rates(read_table(spark, root, "returns"), s.order_lines, s.store_orders, s.products)


def product_classes(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return sales.product_classes(s.products, s.order_lines, s.store_orders)


def unusual_quantities(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return sales.unusual_quantities(s.order_lines, s.store_orders)


def courier_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and their median duration per courier, by replaying the logged commands. A
    courier is who sent the pick-up, by account."""
    s = load_store(spark, root)
    commands = materialize(lifecycle.parse_commands(read_table(spark, root, "request_log")))
    result = lifecycle.replay(commands, s.store_orders, s.escrows)
    accepted = materialize(commands.join(result["outcomes"].where("error is null").select("seq"), "seq"))
    result["release"]()
    picked = accepted.where("kind = 'pick_up_order'").select("order_id", F.col("actor").alias("courier"), F.col("ts").alias("picked"))
    times = picked.join(accepted.where("kind = 'delivered'").select("order_id", "ts"), "order_id")
    return sales.courier_delivery_summary(times.select("courier", (F.timestamp_diff("MICROSECOND", "picked", "ts") / 3.6e9).alias("hours")))


def store_sql(spark: SparkSession, root: str, statement: str = UNSOLD_PRODUCTS_SQL) -> DataFrame:
    """The rows of any SQL query over the store's tables; by default, products that never sold."""
    return sql_over_views(spark, load_store(spark, root), statement)
