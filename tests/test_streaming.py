import datetime
import os

import pytest
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of_df, scale_dir
from marketflow.plans import reports
from marketflow.streaming import statistics as stream_stats


def test_incremental_statistics_equal_full_recount(spark):
    root = scale_dir("odd")
    got = rows_of_df(stream_stats.incremental_product_statistics(spark, root))
    assert got == rows_of_df(reports.product_statistics(spark, root))


def test_statistics_stream_job(spark):
    root = scale_dir("sf0.001")
    got = rows_of_df(stream_stats.stream_product_statistics(spark, root))
    assert got == rows_of_df(reports.product_statistics(spark, root))


def test_load_store_tables_counts_and_schema_check(spark):
    import pyarrow.parquet as pq
    from marketflow.plans.store import TableSchemaError, load_store_tables

    root = scale_dir("odd")
    got = dict(load_store_tables(spark, root).collect())
    want = {n: pq.read_metadata(f"{root}/{n}.parquet").num_rows for n in got}
    assert got == want and len(got) == 7
    retyped = tempfile.mkdtemp(prefix="mf-store-", dir="/tmp")
    for name in want:
        table = spark.read.parquet(f"{root}/{name}.parquet")
        table = table.withColumn("category_id", F.col("category_id").cast("int")) if name == "categories" else table
        table.write.parquet(f"{retyped}/{name}.parquet")
    with pytest.raises(TableSchemaError, match="categories: column category_id is int"):
        load_store_tables(spark, retyped)


def _split_log(spark, root, src, parts=3):
    log = spark.read.parquet(f"{root}/request_log.parquet")
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    # The test writes the log as files of rising seq ranges, arriving in turn.
    return [log.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)) for i in range(parts)]



@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_catalog_stream_imports_files_in_order(spark, scale):
    import model
    from marketflow.streaming import catalog as stream_catalog

    root = scale_dir(scale)
    got = {r.file: (r.error, r.new_products) for r in stream_catalog.stream_catalog_uploads(spark, root).collect()}
    assert got == model.import_one_file_at_a_time(root)


def test_stream_table_reads_file_and_folder_tables(spark):
    from marketflow.sources.tables import stream_table

    root = scale_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="mf-stream-", dir="/tmp")
    # The same table stored as a folder of several files.
    spark.read.parquet(f"{root}/order_lines.parquet").repartition(3).write.parquet(f"{work}/order_lines.parquet")
    expected = spark.read.parquet(f"{root}/order_lines.parquet").count()
    for i, folder in enumerate([root, work]):
        out, ckpt = f"{work}/out{i}", f"{work}/ckpt{i}"
        q = (stream_table(spark, folder, "order_lines").writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()
        assert spark.read.parquet(out).count() == expected


def test_file_in_two_parts_is_judged_once(spark):
    from marketflow.streaming import catalog as stream_catalog

    work = tempfile.mkdtemp(prefix="mf-stream-", dir="/tmp")
    schema = "file STRING, line_no BIGINT, line STRING, uploaded_at TIMESTAMP_NTZ"
    at = datetime.datetime(2024, 1, 1)
    # Made-up uploads: b's second part has a bad price, so b fails as a whole and c may add Pear.
    parts = [
        [("a", 0, "Fruit,Apple,1", at), ("b", 0, "Fruit,Pear,2", at), ("c", 0, "Fruit,Pear,3", at)],
        [("b", 1, "Fruit,Plum,none", at), ("b", 0, "Fruit,Pear,2", at)],
    ]
    empty = [spark.createDataFrame([], s) for s in ("product_id BIGINT, name STRING, price DECIMAL(18,2)", "category_id BIGINT, name STRING", "link_id BIGINT, product_id BIGINT, category_id BIGINT")]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{work}/uploads/part{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{work}/uploads")
        stream_catalog.start_catalog_stream(spark, stream, *empty, f"{work}/out", f"{work}/checkpoint").awaitTermination()
        if i == 0:
            got = {r.file: (r.error, r.new_products) for r in stream_catalog.catalog_stream_report(spark, f"{work}/out").collect()}
            assert got == {"a": (None, 1), "b": (None, 1), "c": ("Product Pear already exists.", 0)}
    got = {r.file: (r.error, r.new_products) for r in stream_catalog.catalog_stream_report(spark, f"{work}/out").collect()}
    assert got == {"a": (None, 1), "b": ("Incorrect price on line 1.", 0), "c": (None, 1)}
    products = stream_catalog.catalog_stream_table(spark, f"{work}/out", "products", "product_id BIGINT, name STRING, price DECIMAL(18,2)")
    assert sorted((r.product_id, r.name, int(r.price)) for r in products.collect()) == [(1, "Apple", 1), (2, "Pear", 3)]


def test_catalog_stream_survives_restart(spark):
    import model
    from marketflow.streaming import catalog as stream_catalog

    root = scale_dir("odd")
    work = tempfile.mkdtemp(prefix="mf-stream-", dir="/tmp")
    src = os.path.join(work, "uploads")
    uploads = spark.read.parquet(f"{root}/catalog_uploads.parquet")
    files = [r.file for r in uploads.select("file", "uploaded_at").distinct().orderBy("uploaded_at", "file").collect()]
    half = set(files[: len(files) // 2])
    # The test writes the uploads as two arrivals: earlier files, then later ones.
    first = uploads.where(F.col("file").isin(sorted(half)))
    second = uploads.where(~F.col("file").isin(sorted(half)))
    base, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    tables = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("products", "categories", "product_categories")}

    def run():
        stream = spark.readStream.schema(uploads.schema).option("recursiveFileLookup", "true").option(
            "maxFilesPerTrigger", 1).parquet(src)
        stream_catalog.start_catalog_stream(spark, stream, tables["products"], tables["categories"],
                                            tables["product_categories"], base, ckpt).awaitTermination()

    first.coalesce(1).write.parquet(os.path.join(src, "part0"))
    run()
    second.coalesce(1).write.parquet(os.path.join(src, "part1"))
    run()
    got = {r.file: (r.error, r.new_products) for r in stream_catalog.catalog_stream_report(spark, base).collect()}
    assert got == model.import_one_file_at_a_time(root)
