"""The store's tables: declared schemas, readers and the Store bundle."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schema of every store table, as Spark DDL.
STORE_SCHEMAS: dict[str, str] = {
    "categories": "category_id BIGINT, name STRING",
    "products": "product_id BIGINT, name STRING, price DECIMAL(18,2)",
    "product_categories": "link_id BIGINT, product_id BIGINT, category_id BIGINT",
    "store_orders": (
        "order_id BIGINT, price DECIMAL(18,2), status STRING, created_at TIMESTAMP_NTZ, "
        "customer STRING, contract_address STRING"
    ),
    "order_lines": "line_id BIGINT, order_id BIGINT, product_id BIGINT, quantity BIGINT",
    "escrows": (
        "order_id BIGINT, customer_address STRING, owner_address STRING, courier_address STRING, "
        "amount BIGINT, paid BOOLEAN"
    ),
    "accounts": (
        "user_id BIGINT, email STRING, credential STRING, forename STRING, surname STRING, role STRING"
    ),
    "catalog_uploads": "file STRING, line_no BIGINT, line STRING, uploaded_at TIMESTAMP_NTZ",
    "request_log": (
        "seq BIGINT, ts TIMESTAMP_NTZ, kind STRING, actor STRING, role STRING, "
        "issued_at TIMESTAMP_NTZ, body STRING, key_check STRING"
    ),
    "returns": "return_id BIGINT, line_id BIGINT, quantity BIGINT, returned_at TIMESTAMP_NTZ",
}

# The seven tables that make up the store's persistent state.
STATE_TABLES = (
    "categories",
    "products",
    "product_categories",
    "store_orders",
    "order_lines",
    "escrows",
    "accounts",
)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(STORE_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from `root/<name>.parquet` with its declared columns.

    Selecting the declared columns by name keeps the plan's ReadSchema to what
    the table declares, and later projections prune it further at the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    if name in STORE_SCHEMAS:
        df = df.select(*[f.name for f in schema_of(name).fields])
    return df


@dataclass
class Store:
    """The store's tables as DataFrames; operators that change the store
    return a new Store rather than mutating this one."""

    categories: DataFrame
    products: DataFrame
    product_categories: DataFrame
    store_orders: DataFrame
    order_lines: DataFrame
    escrows: DataFrame
    accounts: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)

    def replace(self, **tables: DataFrame) -> "Store":
        values = {name: getattr(self, name) for name in STATE_TABLES}
        values.update(tables)
        return Store(**values, extra=dict(self.extra))


def load_store(spark: SparkSession, root: str) -> Store:
    return Store(**{name: read_table(spark, root, name) for name in STATE_TABLES})


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files.

    A table stored as a folder streams that folder, picking up files as they
    are added; a table stored as one file streams its parent folder filtered
    to that file name, since a file stream needs a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # At most two file paths are looked at (content is never read), so a
    # folder of millions of files is not listed onto the driver.
    base_name = path.rstrip("/").split("/")[-1]
    probe = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    is_single_file = len(probe) == 1 and probe[0]["path"].rstrip("/").endswith("/" + base_name)
    if is_single_file:
        parent, base = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)
