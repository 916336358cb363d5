"""Feature jobs: per-user spending features over the stored ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.common import DEFAULT_AS_OF
from ledgerlens.operators import features as feat
from ledgerlens.sources import Tables


def rfm_features(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency (whole days up to ``as_of``), frequency and monetary value of every ledger user."""
    return feat.rfm_features(Tables(spark, tables_dir).ledger, as_of)


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each ledger user's debit in the seven feature categories."""
    return feat.category_shares(Tables(spark, tables_dir).ledger)


def weekday_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday-to-Friday share of each ledger user's debit."""
    return feat.weekday_ratio(Tables(spark, tables_dir).ledger)


def spend_and_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean debit and balance deviation of every ledger user."""
    return feat.spend_and_volatility(Tables(spark, tables_dir).ledger)


def customer_features(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The 13 segmentation features of every customer; recency counts up to ``as_of``."""
    t = Tables(spark, tables_dir)
    return feat.customer_features(t.bank_users, t.ledger, as_of)
