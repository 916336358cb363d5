"""Reading the stored banking tables.

Every table is one Parquet dataset named ``<table>.parquet`` inside a tables
directory. A store (see ``sources.stores``) serves as one too. Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import stores

TABLE_NAMES = (
    "bank_users",
    "ledger",
    "statement_lines",
    "segments",
    "bank_products",
    "chat_history",
    "chat_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one stored table, with what has been added to it if ``tables_dir`` is a store."""
    below = stores.tables_below(spark, tables_dir)
    stored = spark.read.parquet(table_path(below or tables_dir, name))
    return stored if below is None else stores.with_additions(spark, tables_dir, name, stored)


class Tables:
    """Lazy accessor for the stored tables of one tables directory."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fit: DataFrame | None = None  # forecasts, once a job has fitted them
        self.parent: Tables | None = None
        self.user_ids: DataFrame | None = None
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def replace(self, name: str, table: DataFrame) -> None:
        """Use ``table`` in place of the stored table ``name``."""
        self._cache[name] = table

    def users(self) -> DataFrame:
        return self.bank_users

    def restricted_to(self, user_ids: DataFrame) -> "Tables":
        """A view whose per-user tables keep only the ids in ``user_ids`` (column user_id).

        Semi joins, so per-customer work downstream (series, fits, contexts)
        runs only for those users.
        """
        view = Tables(self.spark, self.tables_dir)
        view._cache.update(self._cache)
        view.parent = self
        ids = user_ids.select("user_id").distinct()
        view.user_ids = ids
        view._cache["bank_users"] = self.bank_users.join(ids.withColumnRenamed("user_id", "id"), "id", "left_semi")
        for name in ("ledger", "chat_history"):
            view._cache[name] = getattr(self, name).join(ids, "user_id", "left_semi")
        return view
