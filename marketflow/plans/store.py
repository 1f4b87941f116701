"""Store-wide jobs: a typed, validated snapshot of every store table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketflow.session import new_run_dir, output_root
from marketflow.sources.sinks import write_snapshot
from marketflow.sources.tables import STATE_TABLES, schema_of, table_path


class TableSchemaError(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise TableSchemaError(f"{name}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise TableSchemaError(f"{name}: column {f.name} is {have[f.name].simpleString()}, not {f.dataType.simpleString()}")


def load_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read each store table with its declared schema and write a Parquet
    snapshot of it; returns (table, rows).

    The file schema (from Parquet footers, no data read) is checked first, so
    a table with a missing or retyped column fails alone: the others are
    still written, and then an error names all that failed. Parquet reads are split into parallel ranges
    by `spark.sql.files.maxPartitionBytes`; JDBC sources use
    `marketflow.sources.jdbc.scan_jdbc` for the same.
    """
    run = new_run_dir(output_root(spark), "store_snapshot")
    counts, failed = [], []
    for name in STATE_TABLES:
        declared = schema_of(name)
        path = table_path(root, name)
        try:
            check_schema(spark.read.parquet(path).schema, declared, name)
        except TableSchemaError as error:
            failed.append(str(error))
            continue
        out = write_snapshot(spark.read.schema(declared).parquet(path), f"{run}/{name}")
        counts.append((name, spark.read.parquet(out).count()))
    if failed:
        raise TableSchemaError("; ".join(failed))
    return spark.createDataFrame(counts, "table STRING, rows BIGINT")
