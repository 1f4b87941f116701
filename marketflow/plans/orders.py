"""Order intake jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import order_intake as ops
from marketflow.session import new_run_dir, output_root
from marketflow.sources.sinks import write_snapshot
from marketflow.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_log")


def parse_order_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_order_requests(_log(spark, root))


def validate_order_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.validate_order_requests(_log(spark, root), read_table(spark, root, "products"))


def price_order_items(spark: SparkSession, root: str) -> DataFrame:
    return ops.price_order_items(_log(spark, root), read_table(spark, root, "products"))


def order_request_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_request_totals(_log(spark, root), read_table(spark, root, "products"))


def address_validity(spark: SparkSession, root: str) -> DataFrame:
    return ops.address_validity(_log(spark, root))


def open_escrows(spark: SparkSession, root: str) -> DataFrame:
    owner = ops.owner_address(read_table(spark, root, "escrows"))
    return ops.open_escrows(_log(spark, root), read_table(spark, root, "products"), owner)


def place_orders(spark: SparkSession, root: str) -> DataFrame:
    """Place every logged order: new snapshots of store_orders, order_lines and
    escrows (stored rows plus the appended ones) are written to a new run
    folder, and the per-request outcomes are returned as written."""
    orders = read_table(spark, root, "store_orders")
    lines = read_table(spark, root, "order_lines")
    escrows = read_table(spark, root, "escrows")
    owner = ops.owner_address(escrows)
    placed = ops.place_orders(_log(spark, root), read_table(spark, root, "products"), orders, lines, owner)
    run = new_run_dir(output_root(spark), "place_orders")
    write_snapshot(orders.unionByName(placed["orders"]), f"{run}/store_orders")
    write_snapshot(lines.unionByName(placed["lines"]), f"{run}/order_lines")
    write_snapshot(escrows.unionByName(placed["escrows"]), f"{run}/escrows")
    write_snapshot(placed["outcomes"], f"{run}/outcomes")
    placed["release"]()
    return spark.read.parquet(f"{run}/outcomes")
