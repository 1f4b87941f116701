"""Owner reports: product statistics, category sales and ranking, and the
joins they are built on.

Plans aggregate order lines by product before joining the catalog and the
category bridge, so the fan-out through categories happens on one row per
product instead of one row per line, and hot products or categories are
absorbed by partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.ranking import number_rows

COMPLETE = "COMPLETE"


def counted_lines(order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Order lines whose order exists, with the order's status."""
    return order_lines.join(store_orders.select("order_id", "status"), "order_id")


def _units(status, quantity):
    sold = F.when(status == F.lit(COMPLETE), quantity).otherwise(F.lit(0).cast("bigint"))
    waiting = F.when(status == F.lit(COMPLETE), F.lit(0).cast("bigint")).otherwise(quantity)
    return sold, waiting


def units_by_product(order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """(product_id, sold, waiting) over lines whose order exists; products are
    not checked here. Partial aggregation absorbs best-selling products."""
    lines = counted_lines(order_lines.select("order_id", "product_id", "quantity"), store_orders)
    sold, waiting = _units(F.col("status"), F.col("quantity"))
    return lines.groupBy("product_id").agg(
        F.coalesce(F.sum(sold), F.lit(0)).cast("bigint").alias("sold"),
        F.coalesce(F.sum(waiting), F.lit(0)).cast("bigint").alias("waiting"),
    )


def product_statistics(products: DataFrame, order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Per product with a counted line: units in COMPLETE orders (sold) and in
    all other orders (waiting). Products sharing a name stay separate."""
    units = units_by_product(order_lines, store_orders)
    return units.join(products.select("product_id", "name"), "product_id").select(
        "product_id", "name", "sold", "waiting"
    )


PRODUCT_STATISTICS_SQL = """
SELECT l.product_id, p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE l.quantity END) AS BIGINT) AS waiting
FROM order_lines l
JOIN store_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
GROUP BY l.product_id, p.name
"""


def order_line_details(order_lines: DataFrame, store_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each counted line with its product's name and catalog price and its
    order's status."""
    return (
        counted_lines(order_lines, store_orders)
        .join(products.select("product_id", "name", "price"), "product_id")
        .select("line_id", "order_id", "product_id", "name", "price", "quantity", "status")
    )


ORDER_LINE_DETAILS_SQL = """
SELECT l.line_id, l.order_id, l.product_id, p.name, p.price, l.quantity, o.status
FROM order_lines l
JOIN store_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
"""


def sold_by_product(products: DataFrame, order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """(product_id, sold) for existing products with a line in a COMPLETE order."""
    lines = order_lines.select("order_id", "product_id", "quantity").join(
        store_orders.where(F.col("status") == F.lit(COMPLETE)).select("order_id"), "order_id"
    )
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("sold"))
    return per_product.join(products.select("product_id"), "product_id", "left_semi")


def category_sales(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    store_orders: DataFrame,
) -> DataFrame:
    """Units sold in COMPLETE orders per distinct category name (exact
    comparison); a product counts in full in each linked category, a repeated
    link counts twice, and unsold names get 0."""
    sold = sold_by_product(products, order_lines, store_orders)
    per_category = (
        product_categories.select("product_id", "category_id")
        .join(sold, "product_id")
        .groupBy("category_id")
        .agg(F.sum("sold").alias("sold"))
    )
    return (
        categories.select("category_id", "name")
        .join(per_category, "category_id", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("sold"))
    )


CATEGORY_SALES_SQL = """
WITH sold AS (
  SELECT l.product_id, SUM(l.quantity) AS sold
  FROM order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE o.status = 'COMPLETE'
  GROUP BY l.product_id
), linked AS (
  SELECT pc.category_id, SUM(s.sold) AS sold
  FROM product_categories pc
  JOIN sold s ON pc.product_id = s.product_id
  JOIN products p ON p.product_id = pc.product_id
  GROUP BY pc.category_id
)
SELECT c.name, CAST(COALESCE(SUM(k.sold), 0) AS BIGINT) AS sold
FROM categories c LEFT JOIN linked k ON c.category_id = k.category_id
GROUP BY c.name
"""


def category_statistics(sales: DataFrame) -> DataFrame:
    """Category names ranked by sold descending, then name by code point
    (Spark compares strings by UTF-8 bytes, which is code-point order)."""
    ranked = number_rows(sales, [F.col("sold").desc(), F.col("name").asc()], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), "name")


CATEGORY_STATISTICS_SQL = (
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, name) AS INTEGER) AS position, name FROM ("
    + CATEGORY_SALES_SQL
    + ") s"
)


def category_order_lines(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    store_orders: DataFrame,
) -> DataFrame:
    """Every category expanded to the counted lines of its linked products,
    with categories and linked products that have no line kept as null rows.

    Written as inner joins plus anti-joined remainders rather than chained
    left joins, so adaptive execution may split a hot product or category
    on either side of each join.
    """
    links = product_categories.select("link_id", "product_id", "category_id").join(
        products.select("product_id"), "product_id", "left_semi"
    )
    lines = counted_lines(order_lines.select("line_id", "order_id", "product_id", "quantity"), store_orders)
    linked_lines = links.join(lines.drop("order_id"), "product_id")
    sold_products = lines.select("product_id").distinct()
    unsold_links = links.join(sold_products, "product_id", "left_anti").select(
        "link_id",
        "product_id",
        "category_id",
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("bigint").alias("quantity"),
        F.lit(None).cast("string").alias("status"),
    )
    paths = linked_lines.select(
        "link_id", "product_id", "category_id", "line_id", "quantity", "status"
    ).unionByName(unsold_links)
    cats = categories.select("category_id", "name")
    with_paths = cats.join(paths, "category_id")
    bare = cats.join(links.select("category_id"), "category_id", "left_anti").select(
        "category_id",
        "name",
        F.lit(None).cast("bigint").alias("link_id"),
        F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("bigint").alias("quantity"),
        F.lit(None).cast("string").alias("status"),
    )
    cols = ["category_id", "name", "link_id", "product_id", "line_id", "quantity", "status"]
    return with_paths.select(*cols).unionByName(bare.select(*cols))


CATEGORY_ORDER_LINES_SQL = """
WITH links AS (
  SELECT pc.link_id, pc.product_id, pc.category_id
  FROM product_categories pc JOIN products p ON p.product_id = pc.product_id
), lines AS (
  SELECT l.line_id, l.product_id, l.quantity, o.status
  FROM order_lines l JOIN store_orders o ON l.order_id = o.order_id
), paths AS (
  SELECT k.category_id, k.link_id, k.product_id, x.line_id, x.quantity, x.status
  FROM links k LEFT JOIN lines x ON x.product_id = k.product_id
)
SELECT c.category_id, c.name, p.link_id, p.product_id, p.line_id, p.quantity, p.status
FROM categories c LEFT JOIN paths p ON p.category_id = c.category_id
"""


def top_products_sold(
    products: DataFrame, order_lines: DataFrame, store_orders: DataFrame, limit: int = 100
) -> DataFrame:
    """The `limit` products with the most units sold, ties by product_id.

    `orderBy().limit()` plans as a distributed top-k (each partition keeps its
    best `limit` rows), so only `limit` rows per partition reach the final
    ranking window.
    """
    stats = product_statistics(products, order_lines, store_orders)
    top = stats.orderBy(F.col("sold").desc(), F.col("product_id").asc()).limit(limit)
    w = Window.orderBy(F.col("sold").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "name", "sold")


TOP_PRODUCTS_SOLD_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, product_id, name, sold FROM ("
    "SELECT ROW_NUMBER() OVER (ORDER BY sold DESC, product_id) AS rank, product_id, name, sold FROM ("
    + PRODUCT_STATISTICS_SQL
    + ") s) r WHERE rank <= 100"
)


def owner_statistics_report(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    store_orders: DataFrame,
) -> DataFrame:
    """Both owner reports as one table of tagged rows: product rows keyed by
    product_id with (sold, waiting), category rows keyed by rank with (sold, 0)."""
    stats = product_statistics(products, order_lines, store_orders)
    sales = category_sales(categories, product_categories, products, order_lines, store_orders)
    ranked = number_rows(
        sales, [F.col("sold").desc(), F.col("name").asc()], "position"
    )
    product_rows = stats.select(
        F.lit("product").alias("report"),
        F.col("product_id").alias("key"),
        "name",
        F.col("sold").alias("value1"),
        F.col("waiting").alias("value2"),
    )
    category_rows = ranked.select(
        F.lit("category").alias("report"),
        F.col("position").alias("key"),
        "name",
        F.col("sold").alias("value1"),
        F.lit(0).cast("bigint").alias("value2"),
    )
    return product_rows.unionByName(category_rows)


OWNER_STATISTICS_REPORT_SQL = (
    "SELECT 'product' AS report, product_id AS key, name, sold AS value1, waiting AS value2 FROM ("
    + PRODUCT_STATISTICS_SQL
    + ") ps UNION ALL "
    "SELECT 'category' AS report, CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, name) AS BIGINT) AS key, "
    "name, sold AS value1, CAST(0 AS BIGINT) AS value2 FROM ("
    + CATEGORY_SALES_SQL
    + ") cs"
)


def statistics_documents(stats: DataFrame) -> DataFrame:
    """(product_id, doc): each product's statistics as the JSON object
    {name, sold, waiting} the owner's report returns."""
    return stats.select("product_id", F.to_json(F.struct("name", "sold", "waiting")).alias("doc"))


def approx_product_buyers(order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Distinct customers per product, over lines whose order exists, any
    status.

    A HyperLogLog sketch cannot promise a 5% bound on every row: two of a
    handful of buyers landing in one register already miss by more. The
    count is therefore exact, in two aggregation steps that stay skew-safe:
    distinct (product, customer) pairs are hashed on both columns, so a
    best-selling product spreads over all partitions, and the per-product
    count is then combined map-side.
    """
    lines = order_lines.select("order_id", "product_id").join(
        store_orders.select("order_id", "customer"), "order_id"
    )
    pairs = lines.select("product_id", "customer").distinct()
    # count() skips a null customer, so such a pair adds nothing but keeps its product's row.
    return pairs.groupBy("product_id").agg(F.count("customer").cast("bigint").alias("buyers"))


def approx_order_total_quantiles(store_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order price per status,
    with the exact order count."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        store_orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "status",
            F.col("orders").cast("bigint").alias("orders"),
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def category_revenue(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    store_orders: DataFrame,
) -> DataFrame:
    """Revenue of COMPLETE orders per distinct category name: catalog price
    times quantity, a product counting in full in each linked category (a
    repeated link twice); 0 for names without sales. Like category sales,
    lines are summed per product before fanning out through the bridge."""
    lines = order_lines.select("order_id", "product_id", "quantity").join(
        store_orders.where(F.col("status") == F.lit(COMPLETE)).select("order_id"), "order_id"
    )
    per_product = (
        lines.groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(products.select("product_id", "price"), "product_id")
        .select("product_id", (F.col("price") * F.col("units").cast("decimal(20,0)")).alias("revenue"))
    )
    per_category = (
        product_categories.select("product_id", "category_id")
        .join(per_product, "product_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        categories.select("category_id", "name")
        .join(per_category, "category_id", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    )


CATEGORY_REVENUE_SQL = """
WITH units AS (
  SELECT l.product_id, SUM(l.quantity) AS units
  FROM order_lines l JOIN store_orders o ON o.order_id = l.order_id
  WHERE o.status = 'COMPLETE' GROUP BY l.product_id
), rev AS (
  SELECT pc.category_id, SUM(p.price * u.units) AS revenue
  FROM product_categories pc JOIN units u ON u.product_id = pc.product_id
  JOIN products p ON p.product_id = pc.product_id
  GROUP BY pc.category_id
)
SELECT c.name, CAST(COALESCE(SUM(r.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM categories c LEFT JOIN rev r ON r.category_id = c.category_id
GROUP BY c.name
"""


def category_basket_share(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    store_orders: DataFrame,
) -> DataFrame:
    """Per distinct category name: how many COMPLETE orders hold at least one
    existing product linked to it, and that count as a share of all COMPLETE
    orders (0 for names in no order). Distinct (name, order) pairs are formed
    by a grouped distinct, so a hot category collapses map-side."""
    done = store_orders.where(F.col("status") == F.lit(COMPLETE)).select("order_id")
    lines = order_lines.select("order_id", "product_id").join(done, "order_id").join(
        products.select("product_id"), "product_id", "left_semi"
    )
    names = product_categories.select("product_id", "category_id").join(
        categories.select("category_id", "name"), "category_id"
    )
    pairs = lines.join(names, "product_id").select("name", "order_id").distinct()
    per_name = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("orders"))
    total = done.count()
    return (
        categories.select("name")
        .distinct()
        .join(per_name, "name", "left")
        .select(
            "name",
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
            (F.coalesce(F.col("orders"), F.lit(0)) / F.lit(max(total, 1))).cast("double").alias("share"),
        )
    )


CATEGORY_BASKET_SHARE_SQL = """
WITH done AS (SELECT order_id FROM store_orders WHERE status = 'COMPLETE'),
pairs AS (
  SELECT DISTINCT c.name, l.order_id
  FROM order_lines l JOIN done d ON d.order_id = l.order_id
  JOIN products p ON p.product_id = l.product_id
  JOIN product_categories pc ON pc.product_id = l.product_id
  JOIN categories c ON c.category_id = pc.category_id
),
per AS (SELECT name, COUNT(*) AS orders FROM pairs GROUP BY name)
SELECT n.name, CAST(COALESCE(per.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(per.orders, 0) AS DOUBLE) / GREATEST((SELECT COUNT(*) FROM done), 1) AS share
FROM (SELECT DISTINCT name FROM categories) n LEFT JOIN per ON per.name = n.name
"""
