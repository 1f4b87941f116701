import os
import tempfile

from conftest import scale_dir
from marketflow.sources.uploads import read_upload_files


def test_upload_files_are_numbered_across_blocks(spark):
    work = tempfile.mkdtemp(prefix="mf-uploads-", dir="/tmp")
    # Made-up catalog files: a long one that spans many small blocks, a short
    # one with a blank line and quoted commas.
    long_lines = [f"Cat{i % 7}|Cat{i % 3},Item {i},{i}.25" for i in range(3000)]
    short_lines = ['Tools,"Saw, large",9.5', "", 'Garden|,Rake,1e1']
    with open(os.path.join(work, "long.csv"), "w") as f:
        f.write("\n".join(long_lines) + "\n")
    with open(os.path.join(work, "short.csv"), "w") as f:
        f.write("\n".join(short_lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_upload_files(spark, work)
        got = {}
        for r in df.collect():
            got.setdefault(os.path.basename(r.file), {})[r.line_no] = r.line
        splits = spark.read.text(work).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got["long.csv"] == dict(enumerate(long_lines))
    assert got["short.csv"] == dict(enumerate(short_lines))
    assert splits > 2  # the long file was read as several blocks


def test_uploaded_files_feed_the_import(spark):
    from marketflow.operators import catalog

    work = tempfile.mkdtemp(prefix="mf-uploads-", dir="/tmp")
    # A made-up upload with one new product in a new category.
    with open(os.path.join(work, "new.csv"), "w") as f:
        f.write("Brand New Category,Brand New Thing,3.50\n")
    root = scale_dir("sf0.001")
    products = spark.read.parquet(f"{root}/products.parquet")
    categories = spark.read.parquet(f"{root}/categories.parquet")
    links = spark.read.parquet(f"{root}/product_categories.parquet")
    result = catalog.import_catalog(read_upload_files(spark, work), products, categories,
                                    catalog.stored_maxima(products, categories, links))
    files = result["files"].collect()
    assert [(r.error, r.new_products, r.new_links) for r in files] == [(None, 1, 1)]
    assert [r.name for r in result["categories"].collect()] == ["Brand New Category"]


def test_scale_conf_sizes_partitions():
    from marketflow.session import scale_conf

    conf = scale_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert int(scale_conf(10, 8)["spark.sql.shuffle.partitions"]) == 16
