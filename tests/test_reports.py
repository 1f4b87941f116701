from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows, rows_of_df, scale_dir
from marketflow.operators import orders_view, search, statistics
from marketflow.plans import reports

SCALES = ["sf0.001", "odd", "sf0.01"]

CASES = [
    (reports.product_statistics, statistics.PRODUCT_STATISTICS_SQL),
    (reports.order_line_details, statistics.ORDER_LINE_DETAILS_SQL),
    (reports.category_sales, statistics.CATEGORY_SALES_SQL),
    (reports.category_statistics, statistics.CATEGORY_STATISTICS_SQL),
    (reports.category_order_lines, statistics.CATEGORY_ORDER_LINES_SQL),
    (reports.top_products_sold, statistics.TOP_PRODUCTS_SOLD_SQL),
    (reports.owner_statistics_report, statistics.OWNER_STATISTICS_REPORT_SQL),
    (reports.product_category_lists, search.PRODUCT_CATEGORY_LISTS_SQL),
    (reports.search_catalog, search.SEARCH_CATALOG_SQL),
    (reports.orders_to_deliver, orders_view.ORDERS_TO_DELIVER_SQL),
    (reports.customer_spend, orders_view.CUSTOMER_SPEND_SQL),
    (reports.lifecycle_funnel, orders_view.LIFECYCLE_FUNNEL_SQL),
    (reports.settle_escrows, orders_view.SETTLE_ESCROWS_SQL),
    (reports.courier_payouts, orders_view.COURIER_PAYOUTS_SQL),
    (reports.escrow_amount_audit, orders_view.ESCROW_AMOUNT_AUDIT_SQL),
    (reports.answer_status_requests, orders_view.ANSWER_STATUS_REQUESTS_SQL),
    (reports.order_price_audit, orders_view.ORDER_PRICE_AUDIT_SQL),
    (reports.category_revenue, statistics.CATEGORY_REVENUE_SQL),
    (reports.monthly_repeat_customers, orders_view.MONTHLY_REPEAT_CUSTOMERS_SQL),
    (reports.category_basket_share, statistics.CATEGORY_BASKET_SHARE_SQL),
    (reports.customer_orders, orders_view.FIRST_CUSTOMER_ORDERS_SQL),
    (reports.order_history, search.ORDER_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql):
    root = scale_dir(scale)
    assert_matches_sql(job(spark, root), root, sql)


def _store(spark):
    # A tiny shop made up for the test: two categories sharing a name, a
    # repeated link, an unsold category and a product without categories.
    categories = rows(spark, "category_id BIGINT, name STRING", [(1, "Tools"), (2, "Tools"), (3, "Garden"), (4, "")])
    products = rows(
        spark,
        "product_id BIGINT, name STRING, price DECIMAL(18,2)",
        [(1, "Hammer", D("10")), (2, "hammer", D("5")), (3, "Rake", D("7")), (4, "Lone", D("1"))],
    )
    links = rows(
        spark,
        "link_id BIGINT, product_id BIGINT, category_id BIGINT",
        [(1, 1, 1), (2, 1, 1), (3, 2, 2), (4, 3, 3), (5, 99, 4)],
    )
    orders = rows(
        spark,
        "order_id BIGINT, price DECIMAL(18,2), status STRING, created_at TIMESTAMP_NTZ, customer STRING, contract_address STRING",
        [
            (1, D("30"), "COMPLETE", None, "a@x.io", "0x"),
            (2, D("5"), "CREATED", None, "a@x.io", "0x"),
            (3, D("7"), "PENDING", None, "b@x.io", "0x"),
        ],
    )
    lines = rows(
        spark,
        "line_id BIGINT, order_id BIGINT, product_id BIGINT, quantity BIGINT",
        [(1, 1, 1, 3), (2, 1, 1, 2), (3, 2, 2, 1), (4, 3, 3, 4), (5, 9, 3, 50), (6, 1, 77, 8)],
    )
    return categories, products, links, orders, lines


def test_statistics_laws_on_small_store(spark):
    categories, products, links, orders, lines = _store(spark)
    stats = {r.product_id: (r.name, r.sold, r.waiting) for r in
             statistics.product_statistics(products, lines, orders).collect()}
    assert stats == {1: ("Hammer", 5, 0), 2: ("hammer", 0, 1), 3: ("Rake", 0, 4)}
    sales = dict(statistics.category_sales(categories, links, products, lines, orders).collect())
    # Hammer is linked twice to a 'Tools' category, so its 5 units count twice.
    assert sales == {"Tools": 10, "Garden": 0, "": 0}
    ranking = rows_of_df(statistics.category_statistics(
        statistics.category_sales(categories, links, products, lines, orders)))
    assert ranking == [(1, "Tools"), (2, ""), (3, "Garden")]


def test_category_order_lines_keeps_unsold(spark):
    categories, products, links, orders, lines = _store(spark)
    got = rows_of_df(statistics.category_order_lines(categories, links, products, lines, orders))
    assert (4, "", None, None, None, None, None) in got
    assert (3, "Garden", 4, 3, 4, 4, "PENDING") in got
    assert sum(1 for r in got if r[0] == 1) == 4


def test_settlement_law(spark):
    orders = rows(
        spark,
        "order_id BIGINT, status STRING",
        [(1, "COMPLETE"), (2, "COMPLETE"), (3, "CREATED")],
    )
    escrows = rows(
        spark,
        "order_id BIGINT, customer_address STRING, owner_address STRING, courier_address STRING, amount BIGINT, paid BOOLEAN",
        [(1, "c", "o", None, 100, True), (2, "c", "o", "k", 179, True), (3, "c", "o", None, 9, False)],
    )
    got = rows_of_df(orders_view.settle_escrows(orders, escrows))
    assert got == [(1, "o", 80, None, 20, 0), (2, "o", 143, "k", 35, 1)]


def test_approximations_within_bounds(spark):
    root = scale_dir("sf0.01")
    approx = dict(reports.approx_product_buyers(spark, root).collect())
    lines = spark.read.parquet(f"{root}/order_lines.parquet")
    orders = spark.read.parquet(f"{root}/store_orders.parquet")
    exact = dict(lines.join(orders, "order_id").groupBy("product_id")
                 .agg(F.countDistinct("customer")).collect())
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    q = reports.approx_order_total_quantiles(spark, root).collect()
    prices = orders.select("status", "price").collect()
    for r in q:
        ps = sorted(p.price for p in prices if p.status == r.status)
        n = len(ps)
        assert r.orders == n
        for quant, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for p in ps if p < got)
            hi = sum(1 for p in ps if p <= got)
            target = quant * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_export_statistics_json_round_trip(spark):
    import json
    root = scale_dir("sf0.001")
    docs = {r.product_id: json.loads(r.doc) for r in reports.export_statistics_json(spark, root).collect()}
    stats = {r.product_id: {"name": r.name, "sold": r.sold, "waiting": r.waiting}
             for r in reports.product_statistics(spark, root).collect()}
    assert docs == stats


def test_search_terms(spark):
    categories, products, links, orders, lines = _store(spark)
    names = lambda df: sorted(r.name for r in df.collect())
    assert names(search.like_filter_products(products, "HAM")) == ["Hammer", "hammer"]
    assert names(search.like_filter_products(products, "h_m")) == ["Hammer", "hammer"]
    assert names(search.like_filter_products(products, "r%e")) == ["Rake"]
    assert names(search.like_filter_products(products, "\\%")) == []
    assert names(search.like_filter_products(products, "")) == ["Hammer", "Lone", "Rake", "hammer"]
    assert names(search.search_categories(categories, links, products, "rake", "")) == ["Garden"]
    assert names(search.search_products_in_category(categories, links, products, "", "tool")) == ["Hammer", "hammer"]
    got = {r.name: r.categories for r in search.search_catalog(categories, links, products, "", "").collect()}
    assert got == {"Hammer": ["Tools"], "hammer": ["Tools"], "Rake": ["Garden"], "Lone": []}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_history_matches_python(spark, scale):
    import model

    root = scale_dir(scale)
    products = {p["product_id"]: p for p in model.load(root, "products")}
    cats = {c["category_id"]: c["name"] for c in model.load(root, "categories")}
    lists = {}
    for link in model.load(root, "product_categories"):
        if link["category_id"] in cats:
            lists.setdefault(link["product_id"], set()).add(cats[link["category_id"]])
    lines = {}
    for l in sorted(model.load(root, "order_lines"), key=lambda l: l["line_id"]):
        if l["product_id"] in products:
            lines.setdefault(l["order_id"], []).append(l)
    want = {}
    for o in model.load(root, "store_orders"):
        items = tuple(
            (tuple(sorted(lists.get(l["product_id"], ()))), products[l["product_id"]]["name"],
             products[l["product_id"]]["price"], l["quantity"])
            for l in lines.get(o["order_id"], [])
        )
        ts = o["created_at"].strftime("%Y-%m-%d %H:%M:%S") if o["created_at"] else None
        want[o["order_id"]] = (o["customer"], items, o["price"], o["status"], ts)
    got = {}
    for r in reports.order_history(spark, root).collect():
        items = tuple((tuple(p.categories), p.name, p.price, p.quantity) for p in r.products)
        got[r.order_id] = (r.customer, items, r.price, r.status, r.timestamp)
    assert got == want


def test_sql_over_views_equals_dataframe_form(spark):
    from marketflow.sources.tables import load_store
    from marketflow.sources.views import CATEGORY_RANKING_SQL, sql_over_views

    root = scale_dir("odd")
    got = rows_of_df(sql_over_views(spark, load_store(spark, root), CATEGORY_RANKING_SQL))
    assert got == rows_of_df(reports.category_sales(spark, root))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [
    (reports.like_filter_products, search.ALL_PRODUCTS_SQL),
    (reports.search_products_any_category, search.ALL_PRODUCTS_SQL),
    (reports.search_categories, search.SEARCH_CATEGORIES_ALL_SQL),
    (reports.search_products_in_category, search.SEARCH_PRODUCTS_IN_ANY_CATEGORY_SQL),
], ids=["like", "any", "categories", "in_category"])
def test_default_searches_match_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, scale_dir(scale)), scale_dir(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statistics_and_settlement_laws(spark, scale):
    root = scale_dir(scale)
    stats = reports.product_statistics(spark, root)
    lines = spark.read.parquet(f"{root}/order_lines.parquet")
    orders = spark.read.parquet(f"{root}/store_orders.parquet")
    products = spark.read.parquet(f"{root}/products.parquet")
    counted = lines.join(orders.select("order_id"), "order_id").join(products.select("product_id"), "product_id")
    per_product = dict(counted.groupBy("product_id").agg(F.sum("quantity")).collect())
    assert {r.product_id: r.sold + r.waiting for r in stats.collect()} == per_product
    settled = reports.settle_escrows(spark, root).collect()
    amounts = dict(spark.read.parquet(f"{root}/escrows.parquet").select("order_id", "amount").collect())
    for r in settled:
        assert r.owner_amount + r.courier_amount + r.remainder == amounts[r.order_id]
        assert r.remainder == (0 if amounts[r.order_id] % 5 == 0 else 1)
