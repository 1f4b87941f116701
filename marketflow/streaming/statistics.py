"""Product statistics kept up to date: merged batch by batch, or maintained
continuously from a stream of order lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators.statistics import units_by_product
from marketflow.session import checkpoint_root, new_run_dir, output_root
from marketflow.sources.tables import stream_table, table_path
from marketflow.streaming import ledger

STATS_SCHEMA = "product_id BIGINT, name STRING, sold BIGINT, waiting BIGINT"


def merge_statistics(stats: DataFrame, delta: DataFrame, products: DataFrame) -> DataFrame:
    """Add per-product (sold, waiting) deltas of existing products into a
    statistics table keyed by product_id (an upsert by full outer join)."""
    named = delta.join(products.select("product_id", "name"), "product_id")
    merged = stats.alias("s").join(named.alias("d"), "product_id", "full")
    return merged.select(
        "product_id",
        F.coalesce(F.col("d.name"), F.col("s.name")).alias("name"),
        (F.coalesce(F.col("s.sold"), F.lit(0)) + F.coalesce(F.col("d.sold"), F.lit(0))).cast("bigint").alias("sold"),
        (F.coalesce(F.col("s.waiting"), F.lit(0)) + F.coalesce(F.col("d.waiting"), F.lit(0)))
        .cast("bigint")
        .alias("waiting"),
    )


def merge_line_batch(
    spark: SparkSession,
    base: str,
    batch_id: int,
    lines: DataFrame,
    store_orders: DataFrame,
    products: DataFrame,
) -> bool:
    """Merge one batch of order lines into the statistics table at `base`.
    A batch already recorded in the ledger is skipped; returns whether it ran."""
    if ledger.is_committed(spark, base, batch_id):
        return False
    current = ledger.read_latest(spark, base, STATS_SCHEMA)
    delta = units_by_product(lines, store_orders)
    ledger.commit(spark, base, batch_id, merge_statistics(current, delta, products))
    return True


def incremental_product_statistics(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Build product statistics by merging order lines in `batches` batches of
    rising line_id, then merge the first batch again to show it is a no-op."""
    lines = spark.read.parquet(table_path(root, "order_lines"))
    orders = spark.read.parquet(table_path(root, "store_orders"))
    products = spark.read.parquet(table_path(root, "products"))
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    base = new_run_dir(output_root(spark), "product_statistics_table")
    if lo is not None:
        width = max(1, math.ceil((hi - lo + 1) / batches))
        for b in range(batches):
            start, stop = lo + b * width, lo + (b + 1) * width
            part = lines.where((F.col("line_id") >= F.lit(start)) & (F.col("line_id") < F.lit(stop)))
            merge_line_batch(spark, base, b, part, orders, products)
        merge_line_batch(spark, base, 0, lines.where(F.col("line_id") < F.lit(lo + width)), orders, products)
    return ledger.read_latest(spark, base, STATS_SCHEMA)


def start_statistics_stream(
    spark: SparkSession,
    lines: DataFrame,
    store_orders: DataFrame,
    products: DataFrame,
    base: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start a stream that keeps product statistics from streamed order lines.

    Lines are joined to the static orders (stream-static join) and summed per
    product in Spark's checkpointed state store, so a restart resumes from the
    last committed offsets and never counts a line twice. Each micro-batch
    upserts the products whose totals changed into the versioned table.
    """
    counted = lines.join(store_orders.select("order_id", "status"), "order_id").join(
        products.select("product_id"), "product_id", "left_semi"
    )
    sold = F.when(F.col("status") == F.lit("COMPLETE"), F.col("quantity")).otherwise(F.lit(0).cast("bigint"))
    waiting = F.when(F.col("status") == F.lit("COMPLETE"), F.lit(0).cast("bigint")).otherwise(F.col("quantity"))
    totals = counted.groupBy("product_id").agg(
        F.sum(sold).cast("bigint").alias("sold"), F.sum(waiting).cast("bigint").alias("waiting")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(spark, base, batch_id):
            return
        current = ledger.read_latest(spark, base, STATS_SCHEMA)
        named = batch.join(products.select("product_id", "name"), "product_id")
        fresh = named.select("product_id", "name", "sold", "waiting")
        ledger.commit(spark, base, batch_id, current.join(fresh.select("product_id"), "product_id", "left_anti").unionByName(fresh))

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_product_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Run the statistics stream over the order-line files until caught up
    and return the maintained table."""
    base = new_run_dir(output_root(spark), "product_statistics_stream")
    checkpoint = new_run_dir(checkpoint_root(spark), "product_statistics_stream")
    query = start_statistics_stream(
        spark,
        stream_table(spark, root, "order_lines"),
        spark.read.parquet(table_path(root, "store_orders")),
        spark.read.parquet(table_path(root, "products")),
        base,
        checkpoint,
    )
    query.awaitTermination()
    return ledger.read_latest(spark, base, STATS_SCHEMA)
