"""Order placement from logged order requests.

A request's body holds a list of items and a wallet address. Items are
listed with their position, checked and priced with one join to the
catalog, and the first failing item per request is found with a grouped
minimum over (position, message) — no per-request loop and no collect.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.json import json_array, json_string, positive_long
from marketflow.functions.ranking import number_rows
from marketflow.functions.text import escrow_amount, is_valid_address
from marketflow.operators.accounts import token_error
from marketflow.session import materialize
from marketflow.sources.requests import REQUESTS_WITH_BODY_SQL, distinct_requests, with_body

MAX_PRICE = "9999999999999999.99"  # largest DECIMAL(18,2)
# Who sent a request, and when.
SENT = ("seq", "ts", "kind", "actor", "role", "issued_at")


def order_requests(log: DataFrame) -> DataFrame:
    """Distinct order requests: who sent each and when, its address, and its `items` with typed
    fields, telling absent keys from invalid values. Without a list, `items` is null."""
    v = F.col("v")

    def typed(item: Column, place: Column) -> Column:
        return F.struct(
            place.cast("int").alias("item_no"),
            item["id"].isNotNull().alias("id_present"),
            item["quantity"].isNotNull().alias("quantity_present"),
            positive_long(item["id"]).alias("product_id"),
            positive_long(item["quantity"]).alias("quantity"),
        )

    items = F.transform(json_array(v, "requests", ("id", "quantity")), typed)
    return with_body(distinct_requests(log, ["order"])).select(*SENT, json_string(v, "address").alias("address"), items.alias("items"))


def parse_order_requests(log: DataFrame) -> DataFrame:
    """One row per item of each order request. Requests without a non-empty list have none."""
    return order_requests(log).select("seq", F.inline("items"))


# What an item that breaks a rule is told, by the number of the rule.
ITEM_RULES = ("Product id is missing", "Product quantity is missing", "Invalid product id", "Invalid product quantity", "Invalid product")


def checked_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with their catalog price and the number of the first of ITEM_RULES each breaks.

    When `products` carries `available_from` (the seq of the request that
    added a product), a product only exists for requests after it."""
    cols = ["product_id", F.col("price").alias("unit_price")]
    if "available_from" in products.columns:
        cols.append("available_from")
    items = items.join(products.select(*cols), "product_id", "left")
    if "available_from" in products.columns:
        items = items.withColumn(
            "unit_price", F.when(F.col("available_from") < F.col("seq"), F.col("unit_price"))
        ).drop("available_from")
    broken = (
        F.when(~F.col("id_present"), 0)
        .when(~F.col("quantity_present"), 1)
        .when(F.col("product_id").isNull(), 2)
        .when(F.col("quantity").isNull(), 3)
        .when(F.col("unit_price").isNull(), 4)
    )
    amount = F.try_multiply(F.col("unit_price"), F.col("quantity").cast("decimal(20,0)")).cast("decimal(38,2)")
    return items.withColumn("broken", broken).withColumn("amount", amount)


def price_order_items(log: DataFrame, products: DataFrame) -> DataFrame:
    """Well-typed items with their catalog unit price and amount (null for an
    unknown product)."""
    items = checked_items(parse_order_requests(log), products).where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    return items.select("seq", "item_no", "product_id", "quantity", "unit_price", "amount")


def request_summaries(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per request of `order_requests`: its first body error (ignoring who sent it), total and
    item count, plus the fields placement needs. Items carry these fields along, so requests are
    read once and not joined to their own items."""
    items = checked_items(requests.select(*SENT, "address", F.inline_outer("items")), products)
    # The first wrong item and its rule as one number, so that requests are grouped by hash, unsorted.
    rules = len(ITEM_RULES)
    joined = items.groupBy(*SENT, "address").agg(
        F.min(F.col("item_no").cast("bigint") * rules + F.col("broken")).alias("_first"),
        F.try_sum("amount").alias("total"),
        F.count("item_no").cast("int").alias("items"),
    ).withColumn("has_items", F.col("items") > 0)
    rule = F.array(*map(F.lit, ITEM_RULES))[(F.col("_first") % rules).cast("int")]
    item_error = F.when(F.col("_first").isNotNull(), F.format_string("%s for request number %d.", rule, F.floor(F.col("_first") / rules)))
    error = (
        F.when(~F.col("has_items"), F.lit("Field requests is missing."))
        .when(F.col("_first").isNotNull(), item_error)
        .when(F.col("address").isNull() | (F.col("address") == F.lit("")), F.lit("Field address is missing."))
        .when(~is_valid_address(F.col("address")), F.lit("Invalid address."))
    )
    return joined.withColumn("body_error", error).withColumn("item_error", item_error).drop("_first")


def validate_order_requests(log: DataFrame, products: DataFrame) -> DataFrame:
    return request_summaries(order_requests(log), products).select("seq", F.col("body_error").alias("error"))


def order_request_totals(log: DataFrame, products: DataFrame) -> DataFrame:
    """Totals of requests whose every item is well-typed and known; the
    address is not checked."""
    s = request_summaries(order_requests(log), products)
    ok = F.col("has_items") & F.col("item_error").isNull()
    return s.where(ok).select("seq", "items", F.col("total").cast("decimal(38,2)").alias("price"))


def address_validity(log: DataFrame) -> DataFrame:
    """Wallet addresses sent with order and pick-up requests, and whether
    each is '0x' and 40 hex digits."""
    reqs = with_body(distinct_requests(log, ["order", "pick_up_order"]))
    address = json_string(F.col("v"), "address")
    return reqs.select("seq", address.alias("address"), is_valid_address(address).alias("valid")).where(
        F.col("address").isNotNull()
    )


def owner_address(escrows: DataFrame) -> str | None:
    """The store owner's wallet address, the one owner address on escrows."""
    row = escrows.agg(F.min("owner_address")).first()
    return row[0] if row else None


def open_escrows(log: DataFrame, products: DataFrame, owner: str | None) -> DataFrame:
    """The unpaid escrow each request with a valid body would open."""
    s = request_summaries(order_requests(log), products).where(F.col("body_error").isNull())
    return s.select(
        "seq",
        F.col("address").alias("customer_address"),
        F.lit(owner).cast("string").alias("owner_address"),
        F.lit(None).cast("string").alias("courier_address"),
        F.floor(F.col("total")).try_cast("bigint").alias("amount"),
        F.lit(False).alias("paid"),
    )


def contract_address(order_id: Column) -> Column:
    """A stable placeholder address for an order's escrow contract."""
    return F.concat(F.lit("0x"), F.substring(F.sha1(F.concat(F.lit("escrow-"), order_id.cast("string"))), 1, 40))


def place_orders(
    log: DataFrame,
    products: DataFrame,
    store_orders: DataFrame | None,
    order_lines: DataFrame | None,
    owner: str | None,
    max_order_id: int | None = None,
    max_line_id: int | None = None,
) -> dict[str, DataFrame]:
    """Turn every order request into a new order or its first error.

    Returns 'outcomes' (seq, order_id, price, error), 'born' (order_id, born_seq: the
    request that made each order, beside the order's columns) and the rows to append:
    'orders' (CREATED, created at the request time, for the caller), 'lines'
    (one per item, repeats kept) and 'escrows' (unpaid, no courier).
    Accepted requests get order ids after the stored maximum in seq order;
    `max_order_id` and `max_line_id`, when given, replace the stored maxima.
    """
    # The log is parsed once, into a table that both the checks and the new lines read. The judged
    # requests feed the outcomes and all three appended tables; the caller releases them with
    # result["release"]().
    requests = materialize(order_requests(log))
    s = request_summaries(requests, products).persist(StorageLevel.MEMORY_AND_DISK)
    too_big = F.col("total") > F.lit(MAX_PRICE).cast("decimal(38,2)")
    error = F.coalesce(
        token_error(F.lit("customer")),
        F.col("body_error"),
        F.when(too_big | F.col("total").isNull(), F.lit("Order total out of range.")),
    )
    judged = s.withColumn("error", error)
    accepted = judged.where(F.col("error").isNull())
    max_order = max_order_id if max_order_id is not None else store_orders.agg(F.max("order_id")).first()[0] or 0
    numbered = number_rows(
        accepted.select("seq", "ts", "actor", "address", "total"), [F.col("seq").asc()], "order_id", max_order + 1
    )
    numbered = numbered.withColumn("price", F.col("total").cast("decimal(18,2)"))
    outcomes = numbered.select("seq", "order_id", "price", F.lit(None).cast("string").alias("error")).unionByName(
        judged.where(F.col("error").isNotNull()).select("seq", "error"), allowMissingColumns=True
    )
    born = numbered.select(
        F.col("seq").alias("born_seq"),
        "order_id",
        "price",
        F.lit("CREATED").alias("status"),
        F.col("ts").alias("created_at"),
        F.col("actor").alias("customer"),
        contract_address(F.col("order_id")).alias("contract_address"),
    )
    max_line = max_line_id if max_line_id is not None else order_lines.agg(F.max("line_id")).first()[0] or 0
    items = requests.join(numbered.select("seq", "order_id"), "seq").select("seq", "order_id", F.inline("items"))
    new_lines = number_rows(
        items, [F.col("seq").asc(), F.col("item_no").asc()], "line_id", max_line + 1
    ).select("line_id", "order_id", "product_id", "quantity")
    new_escrows = numbered.select(
        "order_id",
        F.col("address").alias("customer_address"),
        F.lit(owner).cast("string").alias("owner_address"),
        F.lit(None).cast("string").alias("courier_address"),
        escrow_amount(F.col("price")).alias("amount"),
        F.lit(False).alias("paid"),
    )
    return {
        "outcomes": outcomes,
        "born": born,
        "orders": born.drop("born_seq"),
        "lines": new_lines,
        "escrows": new_escrows,
        "release": s.unpersist,
    }


ADDRESS_VALIDITY_SQL = (
    "WITH b AS (" + REQUESTS_WITH_BODY_SQL + """)
SELECT seq, json_extract_string(j, '$.address') AS address,
       regexp_full_match(json_extract_string(j, '$.address'), '0x[0-9a-fA-F]{40}') AS valid
FROM b WHERE kind IN ('order', 'pick_up_order') AND json_type(j, '$.address') = 'VARCHAR'
""")

# Items of each order request, one row per list element with its position.
ORDER_ITEMS_SQL = (
    "WITH b AS (" + REQUESTS_WITH_BODY_SQL + """)
SELECT b.seq, CAST(e.key AS INTEGER) AS item_no,
       COALESCE(json_type(e.value, '$.id') IS NOT NULL AND json_type(e.value) = 'OBJECT', false) AS id_present,
       COALESCE(json_type(e.value, '$.quantity') IS NOT NULL AND json_type(e.value) = 'OBJECT', false) AS quantity_present,
       CASE WHEN json_type(e.value) = 'OBJECT' AND json_type(e.value, '$.id') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(json_extract_string(e.value, '$.id') AS BIGINT) >= 1
            THEN TRY_CAST(json_extract_string(e.value, '$.id') AS BIGINT) END AS product_id,
       CASE WHEN json_type(e.value) = 'OBJECT' AND json_type(e.value, '$.quantity') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(json_extract_string(e.value, '$.quantity') AS BIGINT) >= 1
            THEN TRY_CAST(json_extract_string(e.value, '$.quantity') AS BIGINT) END AS quantity
FROM b, json_each(b.j, '$.requests') e
WHERE b.kind = 'order' AND json_type(b.j, '$.requests') = 'ARRAY'
""")

PARSE_ORDER_REQUESTS_SQL = ORDER_ITEMS_SQL

PRICE_ORDER_ITEMS_SQL = (
    "WITH i AS (" + ORDER_ITEMS_SQL + """)
SELECT i.seq, i.item_no, i.product_id, i.quantity, p.price AS unit_price,
       CAST(p.price * i.quantity AS DECIMAL(38,2)) AS amount
FROM i LEFT JOIN products p ON p.product_id = i.product_id
WHERE i.product_id IS NOT NULL AND i.quantity IS NOT NULL
""")

ORDER_REQUEST_TOTALS_SQL = (
    "WITH i AS (" + ORDER_ITEMS_SQL + """),
p AS (SELECT i.*, pr.price FROM i LEFT JOIN products pr ON pr.product_id = i.product_id)
SELECT seq, CAST(COUNT(*) AS INTEGER) AS items, CAST(SUM(price * quantity) AS DECIMAL(38,2)) AS price
FROM p GROUP BY seq
HAVING bool_and(product_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL)
""")
