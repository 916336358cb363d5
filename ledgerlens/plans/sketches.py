"""Approximate ledger statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import sketches as sk
from ledgerlens.sources import Tables


def approx_category_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of positive debits per category."""
    return sk.approx_category_quantiles(Tables(spark, tables_dir).ledger)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users with ledger rows per calendar day."""
    return sk.approx_daily_active_users(Tables(spark, tables_dir).ledger)
