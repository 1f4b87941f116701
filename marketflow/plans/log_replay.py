"""The whole request log replayed in arrival order over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import log_replay as ops
from marketflow.session import new_run_dir, output_root
from marketflow.sources.sinks import write_snapshot
from marketflow.sources.tables import STATE_TABLES, load_store, read_table


def process_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Replay every logged request; new snapshots of all seven store tables,
    the payments of orders without an escrow and the per-request outcomes (seq, kind, error, ref) are written to a new
    run folder, and the outcomes are returned as written."""
    store = load_store(spark, root)
    result = ops.process_request_log(
        read_table(spark, root, "request_log"), read_table(spark, root, "catalog_uploads"), store
    )
    run = new_run_dir(output_root(spark), "process_request_log")
    for name in (*STATE_TABLES, "payments"):
        write_snapshot(result[name], f"{run}/{name}")
    write_snapshot(result["outcomes"], f"{run}/outcomes")
    result["release"]()
    return spark.read.parquet(f"{run}/outcomes")
