"""Continuous catalog import: uploaded files imported one after another as
they arrive, as if each file were imported alone in upload order.

A micro-batch is checked against the catalog as left by earlier ones, and
within it files are resolved in upload order, so a name added by an
earlier accepted file is taken for later ones. Products, categories and
links appended by each batch are versioned by batch id; a retried batch
starts from the versions committed before it and adds nothing twice.

All lines are kept. When a batch continues a file that was already judged, or
brings one that was uploaded before those, all files so far are imported
again from the stored catalog, and what this adds replaces the versions of
earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import catalog
from marketflow.session import checkpoint_root, new_run_dir, output_root
from marketflow.sources.tables import read_table, schema_of, stream_table
from marketflow.streaming import ledger

REPORT_SCHEMA = "file STRING, error STRING, new_products BIGINT, new_links BIGINT"
# The highest ids, the batch whose versions are the first that count, and the last file so far.
COUNTERS_SCHEMA = "product_id BIGINT, category_id BIGINT, link_id BIGINT, since BIGINT, uploaded_at TIMESTAMP_NTZ, file STRING"


def _ddl(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_of(name).fields)


def _added(spark: SparkSession, base: str, part: str, since: int, batch_id: int, schema: str) -> DataFrame:
    """What the batches from `since` on, and before `batch_id`, added."""
    versions = ledger.committed_versions(spark, f"{base}/{part}")
    if versions is None:
        return spark.createDataFrame([], schema)
    paths = [r["path"] for r in versions.where((F.col("version") >= since) & (F.col("version") < batch_id))
             .groupBy("version").agg(F.max("path").alias("path")).collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def start_catalog_stream(
    spark: SparkSession,
    uploads_stream: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    product_categories: DataFrame,
    base: str,
    checkpoint: str,
):
    stored_max = catalog.stored_maxima(products, categories, product_categories)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(spark, f"{base}/files", batch_id):
            return
        lines = spark.read.schema(_ddl("catalog_uploads")).parquet(ledger.commit(spark, f"{checkpoint}/arrived", batch_id, batch))
        order = F.struct("uploaded_at", "file")
        first, last = lines.agg(F.min(order), F.max(order)).first()
        if first is None:
            return
        counters = ledger.read_latest_before(spark, f"{base}/counters", batch_id, COUNTERS_SCHEMA).collect()
        before = counters[0].asDict() if counters else {**stored_max, "since": batch_id, "uploaded_at": None, "file": None}
        since, last_before = before["since"], (before["uploaded_at"], before["file"])
        judged = _added(spark, base, "files", since, batch_id, REPORT_SCHEMA)
        if counters and (tuple(first) <= last_before or not judged.join(lines, "file", "left_semi").isEmpty()):
            lines = _added(spark, checkpoint, "arrived", 0, batch_id + 1, _ddl("catalog_uploads"))
            since, last = batch_id, max(tuple(last), last_before)
        max_ids = stored_max if since == batch_id else before
        products_now = products.unionByName(_added(spark, base, "products", since, batch_id, _ddl("products")))
        categories_now = categories.unionByName(_added(spark, base, "categories", since, batch_id, _ddl("categories")))
        result = catalog.import_catalog(lines, products_now, categories_now, max_ids, one_file_at_a_time=True)
        paths = {p: ledger.commit(spark, f"{base}/{p}", batch_id, result[k])
                 for p, k in (("products", "products"), ("categories", "categories"), ("links", "links"))}
        tops = {
            "product_id": spark.read.parquet(paths["products"]).agg(F.max("product_id")).first()[0],
            "category_id": spark.read.parquet(paths["categories"]).agg(F.max("category_id")).first()[0],
            "link_id": spark.read.parquet(paths["links"]).agg(F.max("link_id")).first()[0],
        }
        highest = (max(max_ids[k], tops[k] or 0) for k in ("product_id", "category_id", "link_id"))
        ledger.commit(spark, f"{base}/counters", batch_id, spark.createDataFrame([(*highest, since, *last)], COUNTERS_SCHEMA))
        ledger.commit(spark, f"{base}/files", batch_id, result["files"])
        result["checked"].unpersist()

    return (
        uploads_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


def catalog_stream_table(spark: SparkSession, base: str, part: str, schema: str) -> DataFrame:
    """What the stream added so far: its `part` is files, products, categories or links."""
    done = ledger.committed_versions(spark, f"{base}/files")
    if done is None:
        return spark.createDataFrame([], schema)
    end = done.agg(F.max("version")).first()[0] + 1
    since = ledger.read_latest_before(spark, f"{base}/counters", end, COUNTERS_SCHEMA).first()["since"]
    return _added(spark, base, part, since, end, schema)


def catalog_stream_report(spark: SparkSession, base: str) -> DataFrame:
    return catalog_stream_table(spark, base, "files", REPORT_SCHEMA)


def stream_catalog_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Import the uploaded files as a stream until caught up; returns one row
    per file (file, error, new_products)."""
    base = new_run_dir(output_root(spark), "catalog_stream")
    checkpoint = new_run_dir(checkpoint_root(spark), "catalog_stream")
    start_catalog_stream(
        spark,
        stream_table(spark, root, "catalog_uploads"),
        read_table(spark, root, "products"),
        read_table(spark, root, "categories"),
        read_table(spark, root, "product_categories"),
        base,
        checkpoint,
    ).awaitTermination()
    return catalog_stream_report(spark, base).select("file", "error", "new_products")
