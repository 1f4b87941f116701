"""Report jobs over a store folder: each takes (spark, root), reads the
store's tables from `root` and returns the report as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import orders_view, search, statistics
from marketflow.session import materialize, new_run_dir, output_root
from marketflow.sources.requests import distinct_requests
from marketflow.sources.tables import load_store, read_table
from marketflow.sources.views import CATEGORY_RANKING_SQL, sql_over_views


def product_statistics(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return statistics.product_statistics(s.products, s.order_lines, s.store_orders)


def order_line_details(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return statistics.order_line_details(s.order_lines, s.store_orders, s.products)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return statistics.category_sales(s.categories, s.product_categories, s.products, s.order_lines, s.store_orders)


def category_sales_by_sql(spark: SparkSession, root: str) -> DataFrame:
    """Category sales stated in SQL over the store's views, as an analyst would write them."""
    return sql_over_views(spark, load_store(spark, root), CATEGORY_RANKING_SQL)


def category_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The category ranking."""
    return statistics.category_statistics(category_sales(spark, root))


def category_order_lines(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return statistics.category_order_lines(
        s.categories, s.product_categories, s.products, s.order_lines, s.store_orders
    )


def top_products_sold(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return statistics.top_products_sold(s.products, s.order_lines, s.store_orders)


def owner_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """Both owner reports in one job; the result is also written as JSON
    lines under the output folder, the form the owner's endpoint returns."""
    s = load_store(spark, root)
    report = statistics.owner_statistics_report(
        s.categories, s.product_categories, s.products, s.order_lines, s.store_orders
    )
    out = new_run_dir(output_root(spark), "owner_statistics_report")
    report.write.json(out)
    return spark.read.schema(report.schema).json(out)


def export_statistics_json(spark: SparkSession, root: str) -> DataFrame:
    """Product statistics as (product_id, doc), each document also written as a
    line of JSON to a new folder."""
    s = load_store(spark, root)
    documents = materialize(statistics.statistics_documents(statistics.product_statistics(s.products, s.order_lines, s.store_orders)))
    documents.select("doc").write.text(new_run_dir(output_root(spark), "product_statistics_json"))
    return documents


def approx_product_buyers(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return statistics.approx_product_buyers(s.order_lines, s.store_orders)


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return statistics.approx_order_total_quantiles(read_table(spark, root, "store_orders"))


def like_filter_products(spark: SparkSession, root: str, term: str = "") -> DataFrame:
    return search.like_filter_products(read_table(spark, root, "products"), term)


def search_categories(spark: SparkSession, root: str, name_term: str = "", category_term: str = "") -> DataFrame:
    s = load_store(spark, root)
    return search.search_categories(s.categories, s.product_categories, s.products, name_term, category_term)


def search_products_in_category(
    spark: SparkSession, root: str, name_term: str = "", category_term: str = ""
) -> DataFrame:
    s = load_store(spark, root)
    return search.search_products_in_category(
        s.categories, s.product_categories, s.products, name_term, category_term
    )


def search_products_any_category(spark: SparkSession, root: str, name_term: str = "") -> DataFrame:
    return search.search_products_any_category(read_table(spark, root, "products"), name_term)


def product_category_lists(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return search.product_category_lists(s.products, s.product_categories, s.categories)


def search_catalog(spark: SparkSession, root: str, name_term: str = "", category_term: str = "") -> DataFrame:
    s = load_store(spark, root)
    return search.search_catalog(s.categories, s.product_categories, s.products, name_term, category_term)


def order_history(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return search.order_history(s.store_orders, s.order_lines, s.products, s.product_categories, s.categories)


def orders_to_deliver(spark: SparkSession, root: str) -> DataFrame:
    return orders_view.orders_to_deliver(read_table(spark, root, "store_orders"))


def customer_orders(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    """One customer's orders. Without an email, the customer of the earliest
    stored order is reported (a lookup Spark resolves with a top-1 scan)."""
    orders = read_table(spark, root, "store_orders")
    if email is not None:
        return orders_view.customer_orders(orders, email)
    first = orders.orderBy("order_id").limit(1).select(F.col("customer").alias("_who"))
    return (
        orders.join(first, orders["customer"] == first["_who"], "left_semi")
        .select("order_id", "price", "status", "created_at")
    )


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return orders_view.customer_spend(read_table(spark, root, "store_orders"))


def lifecycle_funnel(spark: SparkSession, root: str) -> DataFrame:
    return orders_view.lifecycle_funnel(read_table(spark, root, "store_orders"), read_table(spark, root, "escrows"))


def settle_escrows(spark: SparkSession, root: str) -> DataFrame:
    return orders_view.settle_escrows(read_table(spark, root, "store_orders"), read_table(spark, root, "escrows"))


def courier_payouts(spark: SparkSession, root: str) -> DataFrame:
    return orders_view.courier_payouts(read_table(spark, root, "store_orders"), read_table(spark, root, "escrows"))


def escrow_amount_audit(spark: SparkSession, root: str) -> DataFrame:
    return orders_view.escrow_amount_audit(
        read_table(spark, root, "store_orders"), read_table(spark, root, "escrows")
    )


def answer_status_requests(spark: SparkSession, root: str) -> DataFrame:
    asks = distinct_requests(read_table(spark, root, "request_log"), ["status"])
    return orders_view.answer_status_requests(asks, read_table(spark, root, "store_orders"))


def order_price_audit(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return orders_view.order_price_audit(s.store_orders, s.order_lines, s.products)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return statistics.category_revenue(s.categories, s.product_categories, s.products, s.order_lines, s.store_orders)


def monthly_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    return orders_view.monthly_repeat_customers(read_table(spark, root, "store_orders"))


def category_basket_share(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return statistics.category_basket_share(
        s.categories, s.product_categories, s.products, s.order_lines, s.store_orders
    )
