"""Reading the landed tables and writing results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_SNAPSHOT = "account_snapshot"
MOVEMENTS = "movements"
CASE_OUTCOMES = "case_outcomes"
RISK_SCORES = "risk_scores"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob ``pattern`` whose write has ended, sorted by path.

    Spark marks a finished write with a ``_SUCCESS`` file; only these marks are listed.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(mark.getPath().getParent()) for mark in found or [])


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest completely written version of a table kept as numbered versions, or None.

    With ``before``, only versions with a smaller number count, so that a batch applied again
    starts from what it found the first time.
    """
    done = [path for path in complete_folders(spark, os.path.join(folder, "v*"))
            if before is None or path.rsplit("/", 1)[-1] < f"v{before:08d}"]
    return spark.read.parquet(done[-1]) if done else None


def write_version(df: DataFrame, folder: str, number: int) -> DataFrame:
    """Write one version of a table, replacing that version only, and read it back."""
    path = os.path.join(folder, f"v{number:08d}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``, replacing earlier output.

    Parquet by default; ``csv`` writes comma-separated part files with a header.
    Part files are written in parallel, one per partition.
    """
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        raise ValueError(f"unknown output format {fmt!r}")
    return path


def read_written(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema=None) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
