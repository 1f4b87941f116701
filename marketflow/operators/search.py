"""Catalog search and order history.

Terms match names by substring ignoring letter case, with '%' and '_' as
wildcards; an empty term matches everything and compiles to no filter at all.
Existence tests through the category bridge are semi-joins, so a product
with many matching links still appears once without a distinct step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.text import matches_term, order_timestamp
from marketflow.session import materialize


def like_filter_products(products: DataFrame, term: str = "") -> DataFrame:
    """Products whose name contains `term`; repeated names stay separate."""
    return products.where(matches_term(F.col("name"), term)).select("product_id", "name", "price")


def search_products_any_category(products: DataFrame, name_term: str = "") -> DataFrame:
    """Products matching `name_term`, linked to a category or not. With no
    category term the category side of the search constrains nothing, so the
    outer joins reduce to a filter on products."""
    return like_filter_products(products, name_term)


def search_categories(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    name_term: str = "",
    category_term: str = "",
) -> DataFrame:
    """Categories matching `category_term` that hold at least one existing
    product matching `name_term`; one row per category_id."""
    matching_products = products.where(matches_term(F.col("name"), name_term)).select("product_id")
    links = product_categories.select("product_id", "category_id").join(
        matching_products, "product_id", "left_semi"
    )
    return (
        categories.where(matches_term(F.col("name"), category_term))
        .select("category_id", "name")
        .join(links, "category_id", "left_semi")
    )


def search_products_in_category(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    name_term: str = "",
    category_term: str = "",
) -> DataFrame:
    """Products matching `name_term` linked to at least one existing category
    matching `category_term`; one row per product."""
    matching_categories = categories.where(matches_term(F.col("name"), category_term)).select("category_id")
    links = product_categories.select("product_id", "category_id").join(
        matching_categories, "category_id", "left_semi"
    )
    return (
        products.where(matches_term(F.col("name"), name_term))
        .select("product_id", "name", "price")
        .join(links, "product_id", "left_semi")
    )


def product_category_lists(
    products: DataFrame, product_categories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Every product with the distinct names of its linked categories, sorted
    by code point; an empty list when it has none.

    (product_id, name) pairs are made distinct before collecting, so each
    product's list is bounded by its own distinct category names, and a hot
    category only adds pairs that partial aggregation merges early.
    """
    pairs = (
        product_categories.select("product_id", "category_id")
        .join(categories.select("category_id", "name"), "category_id")
        .select("product_id", "name")
        .distinct()
    )
    lists = pairs.groupBy("product_id").agg(F.array_sort(F.collect_list("name")).alias("categories"))
    return products.select("product_id").join(lists, "product_id", "left").select(
        "product_id",
        F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"),
    )


PRODUCT_CATEGORY_LISTS_SQL = """
SELECT p.product_id,
       COALESCE(list_sort(list_distinct(list(c.name) FILTER (WHERE c.name IS NOT NULL))), []::VARCHAR[]) AS categories
FROM products p
LEFT JOIN product_categories pc ON pc.product_id = p.product_id
LEFT JOIN categories c ON c.category_id = pc.category_id
GROUP BY p.product_id
"""


def search_catalog(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    name_term: str = "",
    category_term: str = "",
) -> DataFrame:
    """A shop search: matching products, each with all its category names
    (not only the matching ones). With an empty category term every product
    matching the name is returned, uncategorised ones included."""
    if category_term:
        found = search_products_in_category(categories, product_categories, products, name_term, category_term)
    else:
        found = search_products_any_category(products, name_term)
    lists = product_category_lists(found.select("product_id"), product_categories, categories)
    return found.join(lists, "product_id").select("product_id", "name", "price", "categories")


SEARCH_CATALOG_SQL = (
    "SELECT p.product_id, p.name, p.price, l.categories FROM products p JOIN ("
    + PRODUCT_CATEGORY_LISTS_SQL
    + ") l ON l.product_id = p.product_id"
)


def order_history(
    store_orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """One history record per order: its lines (catalog name and price,
    quantity, category list) sorted by line_id, plus total, status and time.

    Products get their category lists in a table written first. Lines then meet it in
    one join of two plain shuffles, where adaptive execution can split a best-seller."""
    lists = product_category_lists(products, product_categories, categories)
    listed = materialize(products.select("product_id", "name", "price").join(lists, "product_id"))
    items = order_lines.select("line_id", "order_id", "product_id", "quantity").join(listed, "product_id")
    per_order = items.groupBy("order_id").agg(
        F.array_sort(
            F.collect_list(F.struct("line_id", "categories", "name", "price", "quantity"))
        ).alias("_items")
    )
    item_type = "array<struct<categories:array<string>,name:string,price:decimal(18,2),quantity:bigint>>"
    products_col = F.transform(
        F.col("_items"),
        lambda x: F.struct(
            x["categories"].alias("categories"),
            x["name"].alias("name"),
            x["price"].alias("price"),
            x["quantity"].alias("quantity"),
        ),
    )
    return (
        store_orders.select("order_id", "customer", "price", "status", "created_at")
        .join(per_order, "order_id", "left")
        .select(
            "order_id",
            "customer",
            F.coalesce(products_col, F.array().cast(item_type)).alias("products"),
            "price",
            "status",
            order_timestamp(F.col("created_at")).alias("timestamp"),
        )
    )


# The searches with their default (empty) terms, which match every name.
ALL_PRODUCTS_SQL = "SELECT product_id, name, price FROM products"

SEARCH_CATEGORIES_ALL_SQL = """
SELECT c.category_id, c.name FROM categories c
WHERE EXISTS (SELECT 1 FROM product_categories pc JOIN products p ON p.product_id = pc.product_id
              WHERE pc.category_id = c.category_id)
"""

SEARCH_PRODUCTS_IN_ANY_CATEGORY_SQL = """
SELECT p.product_id, p.name, p.price FROM products p
WHERE EXISTS (SELECT 1 FROM product_categories pc JOIN categories c ON c.category_id = pc.category_id
              WHERE pc.product_id = p.product_id)
"""


ORDER_HISTORY_SQL = (
    "WITH lists AS ("
    + PRODUCT_CATEGORY_LISTS_SQL
    + """),
items AS (
  SELECT l.order_id, l.line_id,
         {'categories': cl.categories, 'name': p.name, 'price': p.price, 'quantity': l.quantity} AS item
  FROM order_lines l JOIN products p ON p.product_id = l.product_id JOIN lists cl ON cl.product_id = l.product_id
)
SELECT o.order_id, o.customer,
       COALESCE(list(i.item ORDER BY i.line_id) FILTER (WHERE i.item IS NOT NULL), []) AS products,
       o.price, o.status, strftime(o.created_at, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM store_orders o LEFT JOIN items i ON i.order_id = o.order_id
GROUP BY o.order_id, o.customer, o.price, o.status, o.created_at
"""
)
