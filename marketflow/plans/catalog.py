"""Catalog upload jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import catalog as ops
from marketflow.session import new_run_dir, output_root
from marketflow.sources.sinks import write_snapshot
from marketflow.sources.tables import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_catalog_lines(read_table(spark, root, "catalog_uploads"))


def _checked(spark: SparkSession, root: str) -> DataFrame:
    return ops.validate_catalog_lines(_parsed(spark, root), read_table(spark, root, "products"))


def parse_catalog_lines(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root).select("file", "line_no", "well_formed", "categories", "name", "price_text")


def split_category_field(spark: SparkSession, root: str) -> DataFrame:
    return ops.split_category_field(_parsed(spark, root)).select("file", "line_no", "position", "piece")


def parse_price_text(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_price_text(_parsed(spark, root))


def existing_product_names(spark: SparkSession, root: str) -> DataFrame:
    return ops.existing_product_names(_parsed(spark, root), read_table(spark, root, "products"))


def validate_catalog_lines(spark: SparkSession, root: str) -> DataFrame:
    return _checked(spark, root).select("file", "line_no", "error")


def upload_first_errors(spark: SparkSession, root: str) -> DataFrame:
    return ops.upload_first_errors(_checked(spark, root))


def new_categories(spark: SparkSession, root: str) -> DataFrame:
    accepted = ops.accepted_lines(_checked(spark, root))
    pieces = ops.accepted_pieces(accepted, read_table(spark, root, "categories"))
    return ops.new_categories(pieces).select("name", "first_file", "first_line_no")


def link_categories(spark: SparkSession, root: str) -> DataFrame:
    accepted = ops.accepted_lines(_checked(spark, root))
    pieces = ops.accepted_pieces(accepted, read_table(spark, root, "categories"))
    return pieces.select("file", "line_no", "position", "category", "category_id")


def assign_product_ids(spark: SparkSession, root: str) -> DataFrame:
    products = read_table(spark, root, "products")
    max_id = products.agg(F.max("product_id")).first()[0] or 0
    accepted = ops.accepted_lines(ops.validate_catalog_lines(_parsed(spark, root), products))
    return ops.assign_product_ids(accepted, max_id)


def import_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Import every uploaded file: new products, categories and links of the
    accepted files are appended to new snapshots of the three tables, and the
    per-file report is returned as written."""
    products = read_table(spark, root, "products")
    categories = read_table(spark, root, "categories")
    links = read_table(spark, root, "product_categories")
    maxima = ops.stored_maxima(products, categories, links)
    result = ops.import_catalog(read_table(spark, root, "catalog_uploads"), products, categories, maxima)
    run = new_run_dir(output_root(spark), "import_catalog")
    write_snapshot(products.unionByName(result["products"]), f"{run}/products")
    write_snapshot(categories.unionByName(result["categories"]), f"{run}/categories")
    write_snapshot(links.unionByName(result["links"]), f"{run}/product_categories")
    write_snapshot(result["files"], f"{run}/files")
    result["checked"].unpersist()
    return spark.read.parquet(f"{run}/files")
