"""Plan checks: batch jobs stay inside the JVM, never pair every row with
every row, and read only the columns and rows they need."""

import contextlib
import io
import re

import pytest

from conftest import rows_of_df, scale_dir
from marketflow.operators import search
from marketflow.plans import catalog, orders, reports


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_order_checks_read_the_log_once(spark):
    plan = orders.validate_order_requests(spark, scale_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [seq") == 1


def test_best_seller_is_split_over_tasks(spark):
    """Half of all lines hold product 1; their join with the catalog must be split."""
    products = spark.range(50).selectExpr("id AS product_id", "concat('p', id) AS name", "CAST(1 AS DECIMAL(18,2)) AS price")
    categories = spark.createDataFrame([(1, "all")], "category_id BIGINT, name STRING")
    links = products.selectExpr("product_id AS link_id", "product_id", "1L AS category_id")
    orders = spark.range(20_000).selectExpr(
        "id AS order_id", "'c' AS customer", "CAST(1 AS DECIMAL(18,2)) AS price", "'COMPLETE' AS status", "TIMESTAMP'2024-01-01' AS created_at"
    )
    lines = spark.range(0, 40_000, 1, 24).selectExpr(
        "id AS line_id", "id % 20000 AS order_id", "IF(id % 2 = 0, 1, id % 50) AS product_id", "1L AS quantity"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        job = search.order_history(orders, lines, products, links, categories)
        assert len(job.collect()) == 20_000
        assert re.search(r"SortMergeJoin\(skew=true\)[^\n]*\nLeft keys \[1\]: \[product_id", plan_text(job))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_sql_over_views_equals_category_sales(spark):
    root = scale_dir("sf0.001")
    assert rows_of_df(reports.category_sales_by_sql(spark, root)) == rows_of_df(reports.category_sales(spark, root))
