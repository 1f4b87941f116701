"""Session helpers: a configured local session for tests and tools, and the
shared folders that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# skew-join splitting, and the Arrow path for the few pandas-backed steps.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketflow") -> SparkSession:
    """A local session with the job settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Jobs keep streaming checkpoints, lineage cuts and snapshots under it, so it
    must be a folder every executor can reach (HDFS, object store or a shared
    mount). Raises when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        # A local session runs on one machine, so a fresh local folder is shared by all its tasks.
        root = tempfile.mkdtemp(prefix="marketflow-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write snapshots and reports: marketflow.output.dir when set,
    else a folder beside the shared checkpoints."""
    out = spark.conf.get("marketflow.output.dir", None)
    if out:
        return out.rstrip("/")
    return checkpoint_root(spark) + "/marketflow-output"


def new_run_dir(base: str, name: str) -> str:
    """A fresh folder name under base for one run's output; nothing is ever
    written over a path a plan may still be reading."""
    return f"{base}/{name}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once as a table in the shared checkpoint folder and read it
    back: later branches of a plan all see the same rows, and the lineage is
    cut, so a lost executor re-reads the table instead of recomputing.

    A plain written table is used rather than `DataFrame.checkpoint()`: the
    planner would otherwise assume the checkpointed RDD's partitioning in a
    sort-merge join whose other side adaptive execution has coalesced.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/marketflow-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a run over `input_bytes` of Parquet on a cluster with
    `total_cores` task slots.

    Shuffles start with enough partitions for about `target_partition_bytes`
    each (never fewer than two waves of tasks) and adaptive execution merges
    small ones and splits skewed ones; scans split files into pieces of the
    same size, so every task's share fits comfortably in executor memory.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        **JOB_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
