"""Writers: table snapshots and JSON exports.

A snapshot is always written to a new folder; callers take a fresh folder
from `marketflow.session.new_run_dir`, so no job overwrites a path that a
running plan may still read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write `df` as Parquet to a new folder and return the folder."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write `df` as JSON lines, one document per row, to a new folder."""
    df.write.mode("errorifexists").json(path)
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a Parquet table folder (new files only; existing files
    are never rewritten)."""
    df.write.mode("append").parquet(path)
    return path
