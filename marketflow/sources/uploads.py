"""Raw catalog files as uploaded: one row per physical line, numbered within
its file, the same shape as the `catalog_uploads` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV files under `path` as (file, line_no, line,
    uploaded_at), numbering lines from 0 within each file.

    Text files carry no row index, and a large file is split into several
    blocks read by different tasks. Lines keep their order inside a block,
    so each line's number is its position within its block plus the line
    count of the file's earlier blocks; only one count per block takes part
    in that running sum. `uploaded_at` is the file's modification time.
    """
    lines = spark.read.option("wholetext", "false").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    within = lines.withColumn(
        "_i", F.row_number().over(Window.partitionBy("file", "block").orderBy("_pos")) - 1
    )
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"))
    before = blocks.select(
        "file",
        "block",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    return within.join(before, ["file", "block"]).select(
        "file", (F.col("_before") + F.col("_i")).cast("bigint").alias("line_no"), "line", "uploaded_at"
    )
