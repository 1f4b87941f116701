"""Upkeep jobs over a store folder. Each writes new tables beside the old ones and changes none."""

from __future__ import annotations

import datetime
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import upkeep
from marketflow.session import materialize, new_run_dir, output_root
from marketflow.sources.sinks import write_snapshot
from marketflow.sources.tables import load_store, read_table, table_path


def merge_duplicate_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep one product of each name, ignoring case, and write products, order_lines and
    product_categories that name it to the folder `out`. Returns which id each product now has."""
    s = load_store(spark, root)
    out = out or new_run_dir(output_root(spark), "merge_duplicate_products")
    kept = materialize(upkeep.kept_products(s.products))
    write_snapshot(s.products.join(kept.where("product_id = kept_id"), "product_id", "left_semi"), table_path(out, "products"))
    write_snapshot(upkeep.name_kept(s.order_lines, kept), table_path(out, "order_lines"))
    write_snapshot(upkeep.name_kept(s.product_categories, kept), table_path(out, "product_categories"))
    return kept


def audit_store(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return upkeep.audit_store(s.store_orders, s.order_lines, s.products, s.product_categories, s.categories, s.escrows, s.accounts)


def anonymize_store(spark: SparkSession, root: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write orders and accounts with pseudonyms for emails to the folder `out`; returns the orders.
    Without a `secret`, this run draws one that nobody learns."""
    secret = secrets.token_hex(32) if secret is None else secret
    out = out or new_run_dir(output_root(spark), "anonymize_store")
    orders, accounts = read_table(spark, root, "store_orders"), read_table(spark, root, "accounts")
    customer = upkeep.pseudonym(F.col("customer"), secret).alias("customer")
    write_snapshot(accounts.select("user_id", "role", upkeep.pseudonym(F.col("email"), secret).alias("customer")), table_path(out, "accounts"))
    return spark.read.parquet(write_snapshot(orders.select("order_id", customer, "price", "status", "created_at"), table_path(out, "store_orders")))


def archive_orders(spark: SparkSession, root: str, before: datetime.date | None = None, out: str | None = None) -> DataFrame:
    """Move complete orders created before the day `before`, by default the start of the latest
    order's year, with their lines, escrows and returns, from new tables in `out`/store to an
    archive by month in `out`/archive. Returns what each month of the archive holds."""
    out = out or new_run_dir(output_root(spark), "archive_orders")
    names = ("store_orders", "order_lines", "escrows", "returns")
    tables = [read_table(spark, root, name) for name in names]
    if before is None:
        before = tables[0].agg(F.to_date(F.date_trunc("year", F.max("created_at")))).first()[0]
    months = None
    for name, rows in upkeep.archived_rows(F.lit(before).cast("date"), *tables).items():
        rows, columns = materialize(rows), read_table(spark, root, name).columns
        write_snapshot(rows.where("month is null").select(columns), table_path(f"{out}/store", name))
        old = rows.where("month is not null").select(*columns, "month")
        old.repartition("month").write.partitionBy("month").parquet(table_path(f"{out}/archive", name))
        value = F.sum("price").cast("decimal(38,2)") if name == "store_orders" else F.lit(None).cast("decimal(38,2)")
        counts = old.groupBy("month").agg(F.count("*").alias("rows"), value.alias("value")).select("month", F.lit(name).alias("table"), "rows", "value")
        months = counts if months is None else months.unionByName(counts)
    count = lambda name: F.coalesce(F.sum(F.when(F.col("table") == name, F.col("rows"))), F.lit(0))
    columns = {"store_orders": "orders", "order_lines": "lines", "escrows": "escrows", "returns": "returns"}
    return months.groupBy("month").agg(*(count(name).alias(c) for name, c in columns.items()), F.sum("value").cast("decimal(38,2)").alias("value"))
