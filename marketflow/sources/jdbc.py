"""Reading store tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.tables import STORE_SCHEMAS, schema_of


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in `num_partitions` parallel key ranges.

    Without partition options a JDBC read is a single task; splitting on an
    integer key spreads the scan over executors. Columns are cast to the
    store's declared types when the table is one of the store tables.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    if table in STORE_SCHEMAS:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema_of(table).fields])
    return df
