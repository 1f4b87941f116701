"""Upkeep of the store's tables: duplicates, faults, copies without names, and the archive."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kept_products(products: DataFrame) -> DataFrame:
    """(product_id, kept_id): the smallest id with the same name, ignoring case."""
    name = F.lower("name").alias("same")
    kept = products.groupBy(name).agg(F.min("product_id").alias("kept_id"))
    return products.select("product_id", name).join(kept, "same").select("product_id", "kept_id")


def name_kept(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """`rows` with each product_id replaced by the id it now goes by; ids that aren't stored stay.
    Only ids that change are joined, so the lines of other products are not moved for them."""
    changed = kept.where("product_id != kept_id")
    now = F.coalesce("kept_id", "product_id").alias("product_id")
    return rows.join(changed, "product_id", "left").select(*(now if c == "product_id" else c for c in rows.columns))


def audit_store(
    store_orders: DataFrame, order_lines: DataFrame, products: DataFrame, product_categories: DataFrame, categories: DataFrame, escrows: DataFrame, accounts: DataFrame
) -> DataFrame:
    """(fault, id): every row that names one that isn't stored, or whose order and escrow disagree.
    Each check reads only the keys that it compares. A task keeps the different stored keys of its
    part and lets the rows pass by, so that neither many rows nor a key that most of them name
    have to be held or sorted."""

    def missing(fault: str, rows: DataFrame, id_: str, key: str, stored: DataFrame, stored_key: str) -> DataFrame:
        known = stored.select(F.col(stored_key).alias("_key")).hint("shuffle_hash")
        lost = rows.select(F.col(id_).alias("id"), F.col(key).alias("_key")).join(known, "_key", "left_anti")
        return lost.select(F.lit(fault).alias("fault"), "id")

    faults = missing("order_without_lines", store_orders, "order_id", "order_id", order_lines, "order_id")
    for check in (
        ("line_without_order", order_lines, "line_id", "order_id", store_orders, "order_id"),
        ("line_without_product", order_lines, "line_id", "product_id", products, "product_id"),
        ("link_without_product", product_categories, "link_id", "product_id", products, "product_id"),
        ("link_without_category", product_categories, "link_id", "category_id", categories, "category_id"),
        ("escrow_without_order", escrows, "order_id", "order_id", store_orders, "order_id"),
        ("order_without_account", store_orders, "order_id", "customer", accounts, "email"),
    ):
        faults = faults.unionByName(missing(*check))
    states = store_orders.select("order_id", "status").hint("shuffle_hash").join(escrows.select("order_id", "paid", "courier_address"), "order_id")
    on_the_way, no_courier = F.col("status").isin("PENDING", "COMPLETE"), F.col("courier_address").isNull()
    found = F.array(
        F.when(on_the_way & ~F.coalesce("paid", F.lit(False)), "unpaid_on_the_way"),
        F.when(on_the_way & no_courier, "no_courier"),
        F.when((F.col("status") == "CREATED") & ~no_courier, "early_courier"),
    )
    return faults.unionByName(states.select(F.explode(F.array_compact(found)).alias("fault"), F.col("order_id").alias("id")))


AUDIT_STORE_SQL = """
SELECT 'order_without_lines' AS fault, order_id AS id FROM store_orders WHERE order_id NOT IN (SELECT order_id FROM order_lines)
UNION ALL SELECT 'line_without_order', line_id FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM store_orders)
UNION ALL SELECT 'line_without_product', line_id FROM order_lines WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'link_without_product', link_id FROM product_categories WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'link_without_category', link_id FROM product_categories WHERE category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'escrow_without_order', order_id FROM escrows WHERE order_id NOT IN (SELECT order_id FROM store_orders)
UNION ALL SELECT 'order_without_account', order_id FROM store_orders WHERE customer NOT IN (SELECT email FROM accounts)
UNION ALL SELECT 'unpaid_on_the_way', o.order_id FROM store_orders o JOIN escrows e ON e.order_id = o.order_id WHERE status IN ('PENDING', 'COMPLETE') AND NOT paid
UNION ALL SELECT 'no_courier', o.order_id FROM store_orders o JOIN escrows e ON e.order_id = o.order_id WHERE status IN ('PENDING', 'COMPLETE') AND courier_address IS NULL
UNION ALL SELECT 'early_courier', o.order_id FROM store_orders o JOIN escrows e ON e.order_id = o.order_id WHERE status = 'CREATED' AND courier_address IS NOT NULL
"""


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hex: the same for equal texts, and of no use without the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def archived_rows(before: Column, store_orders: DataFrame, order_lines: DataFrame, escrows: DataFrame, returns: DataFrame) -> dict[str, DataFrame]:
    """For each of the four tables, its rows with `month`: that of their complete order if it was
    created before `before`, else null. Rows whose order or line isn't stored have none."""
    due = (F.col("status") == "COMPLETE") & (F.to_date("created_at") < before)
    month = F.when(due, F.to_date(F.date_trunc("month", "created_at"))).alias("month")
    orders = store_orders.select("*", month)
    months = orders.where("month is not null").select("order_id", "month")
    lines = order_lines.join(months, "order_id", "left")
    of_lines = lines.where("month is not null").select("line_id", "month")
    return {"store_orders": orders, "order_lines": lines, "escrows": escrows.join(months, "order_id", "left"), "returns": returns.join(of_lines, "line_id", "left")}
