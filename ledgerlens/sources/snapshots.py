"""Immutable table snapshots in a shared folder.

A table lives in ``<table_dir>/<version>/`` folders, one per write. Versions
are named so that text order is time order, and only folders that Spark
finished committing (they hold ``_SUCCESS``) count. Writers never touch a
version that readers may be reading, so a job that dies half-way leaves the
previous version in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed versions of a table, oldest first."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    names = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


def latest_path(spark: SparkSession, table_dir: str) -> str | None:
    v = versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{v[-1]}" if v else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table and return its path."""
    path = f"{table_dir.rstrip('/')}/{new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
