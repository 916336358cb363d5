"""Stores: the stored tables together with everything that jobs have added to them.

A store is a folder that can be used wherever a job takes a tables folder. It
names the tables folder it builds on and holds, as immutable versions:

- ``appends``: ledger rows loaded from statements
- ``chat``: answered exchanges
- ``models``: model tables, among them segments and customers' assignments

Reading ``ledger`` from a store gives the stored rows and the loaded ones, and so
on. The tables it builds on are never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import snapshots

LEDGER_APPENDS = "appends"
CHAT_APPENDS = "chat"
MODELS = "models"


def open_store(spark: SparkSession, store_dir: str, tables_dir: str) -> str:
    """Make ``store_dir`` a store on top of ``tables_dir``, if it isn't yet; returns its path."""
    if tables_below(spark, store_dir) is None:
        snapshots.write_version(spark.createDataFrame([(tables_dir,)], "path STRING").coalesce(1), f"{store_dir}/tables")
    return store_dir


def tables_below(spark: SparkSession, folder: str) -> str | None:
    """The tables folder that a store builds on; None if ``folder`` is no store."""
    named = snapshots.read_latest(spark, f"{folder.rstrip('/')}/tables")
    return None if named is None else named.first()["path"]


def all_versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The rows of every version of an append-only table."""
    paths = [f"{table_dir}/{v}" for v in snapshots.versions(spark, table_dir)]
    return spark.read.parquet(*paths) if paths else None


def with_additions(spark: SparkSession, store_dir: str, name: str, stored: DataFrame) -> DataFrame:
    """The table ``name`` as it stands in the store, from its ``stored`` rows."""
    store_dir = store_dir.rstrip("/")
    if name in ("ledger", "chat_history"):
        more = all_versions(spark, f"{store_dir}/{LEDGER_APPENDS if name == 'ledger' else CHAT_APPENDS}")
        return stored if more is None else stored.unionByName(more.select(stored.columns))
    if name == "segments":
        more = snapshots.read_latest(spark, f"{store_dir}/{MODELS}/segments")
        return stored if more is None else stored.unionByName(
            more.select(stored.columns).join(stored.select("id"), "id", "left_anti").select(stored.columns))
    if name == "bank_users":
        scored = snapshots.read_latest(spark, f"{store_dir}/{MODELS}/segment_labels")
        if scored is not None:
            new = scored.select(F.col("user_id").alias("_scored"), F.col("cluster_id").alias("_segment"))
            columns = [F.coalesce("_segment", c).alias(c) if c == "cluster_id" else c for c in stored.columns]
            return stored.join(new, F.col("id") == F.col("_scored"), "left").select(columns)
    return stored
