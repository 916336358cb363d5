"""Data-quality jobs: constraint report, typed dimension loads, repeated-load report and dedupe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import quality as qo
from ledgerlens.session import run_dir
from ledgerlens.sources import Tables
from ledgerlens.sources import snapshots

DIMENSIONS = ("bank_users", "segments", "bank_products")


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every NULL in a required column and every repeated unique value, per stored table."""
    t = Tables(spark, tables_dir)
    return qo.constraint_check({name: getattr(t, name) for name in qo.REQUIRED})


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of users and segments that are used somewhere but don't exist."""
    t = Tables(spark, tables_dir)
    return qo.dangling_references({name: getattr(t, name) for name in ("bank_users", "ledger", "chat_history", "segments")})


def dimension_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed users, segments and products dimensions without constraint violators."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_dir(spark, "dimensions")
    kept = []
    for name in DIMENSIONS:
        path = snapshots.write_version(qo.clean_dimension(name, getattr(t, name)), f"{out_dir}/{name}")
        kept.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"),
                                                    F.col("id").cast("bigint").alias("id")))
    return reduce(DataFrame.unionByName, kept)


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qo.duplicate_load_report(Tables(spark, tables_dir).ledger)


def ledger_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a new ledger snapshot keeping the first-loaded copy of each repeated load."""
    new = qo.ledger_dedupe(Tables(spark, tables_dir).ledger)
    path = snapshots.write_version(new, f"{out_dir or run_dir(spark, 'tables')}/ledger")
    return spark.read.parquet(path)
