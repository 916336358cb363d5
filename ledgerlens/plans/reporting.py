"""Reporting jobs: customer views and the portfolio dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import ledger as L
from ledgerlens.operators import portfolio as A
from ledgerlens.session import run_dir
from ledgerlens.sources import Tables


def customer_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers with their six public profile columns."""
    return L.customer_list(Tables(spark, tables_dir).bank_users)


def user_lookup(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    """Profiles of the requested usernames in ``keys`` (column ``key``)."""
    return L.user_lookup(Tables(spark, tables_dir).bank_users, keys)


def user_transactions(spark: SparkSession, tables_dir: str, chosen: DataFrame) -> DataFrame:
    """Full ledger of the users in ``chosen`` (column ``user_id``), in time order."""
    return L.user_transactions(Tables(spark, tables_dir).ledger, chosen)


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 100 ledger rows of every user."""
    return L.recent_transactions(Tables(spark, tables_dir).ledger, 100)


def spending_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit per category over each user's newest 100 rows."""
    return L.spending_by_category(Tables(spark, tables_dir).ledger, 100)


def spending_by_category_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit per category over each user's whole ledger."""
    return L.spending_by_category(Tables(spark, tables_dir).ledger, None)


def spending_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly debit per user and category with the change from the month before."""
    return L.spending_trends(Tables(spark, tables_dir).ledger)


def user_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment name and description of every user."""
    t = Tables(spark, tables_dir)
    return L.user_segment(t.bank_users, t.segments)


def total_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users whose role is exactly 'customer'."""
    return A.total_customers(Tables(spark, tables_dir).bank_users)


def total_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.total_transactions(Tables(spark, tables_dir).ledger)


def avg_transaction_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.avg_transaction_value(Tables(spark, tables_dir).ledger)


def total_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.total_balance(Tables(spark, tables_dir).ledger)


def total_latest_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.total_latest_balance(Tables(spark, tables_dir).ledger)


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.segment_distribution(t.bank_users, t.segments)


def admin_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one-record dashboard, also written as one JSON document under ``out_dir``."""
    t = Tables(spark, tables_dir)
    record = A.admin_dashboard(t.bank_users, t.ledger, t.segments)
    out_dir = out_dir or run_dir(spark, "admin_dashboard")
    record.coalesce(1).write.json(out_dir)
    return spark.read.schema(record.schema).json(out_dir)


def customer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_directory(Tables(spark, tables_dir).bank_users)


def assignment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assignment_coverage(Tables(spark, tables_dir).bank_users)


def segment_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.segment_value_counts(Tables(spark, tables_dir).bank_users)


def health_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.health_metrics(t.bank_users, t.ledger)
