"""Portfolio reporting for the admin dashboard.

All ledger figures come from one pass: the ledger is reduced to one row per
user (row count, debit sum and count, highest and latest balance), then to one
row. Each level is a partial aggregate, so only per-user sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import (
    UNASSIGNED_SEGMENT,
    customers,
    default_segment_name,
    round_money,
)


def ledger_totals(ledger: DataFrame, latest: bool = False) -> DataFrame:
    """One row: row count, mean debit (rounded), sum of per-user maximum balances.

    With ``latest`` also the sum of per-user latest balances; that needs
    ``max_by`` over (date, id), which Spark runs as a sort-based aggregate, so
    it is only computed on request. Without it the pass is hash-aggregated.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("debit").alias("debit_sum"), F.count("debit").alias("debit_n"),
            F.max("balance").alias("max_balance")]
    if latest:
        aggs.append(F.max_by("balance", F.struct("date", "id")).alias("latest_balance"))
    per_user = ledger.groupBy("user_id").agg(*aggs)
    one = per_user.agg(
        F.sum("n").alias("n"), F.sum("debit_sum").alias("debit_sum"), F.sum("debit_n").alias("debit_n"),
        F.sum("max_balance").alias("max_sum"),
        *([F.sum("latest_balance").alias("latest_sum")] if latest else []))
    cols = [
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.coalesce(round_money(F.col("debit_sum") / F.col("debit_n")), F.lit(0.0)).alias("avg_transaction_value"),
        F.coalesce(round_money(F.col("max_sum")), F.lit(0.0)).alias("total_balance"),
    ]
    if latest:
        cols.append(F.coalesce(round_money(F.col("latest_sum")), F.lit(0.0)).alias("total_latest_balance"))
    return one.select(*cols)


def total_customers(users: DataFrame) -> DataFrame:
    return users.agg(F.count_if(F.col("role") == F.lit("customer")).cast("bigint").alias("total_customers"))


def total_transactions(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.count(F.lit(1)).cast("bigint").alias("total_transactions"))


def avg_transaction_value(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.coalesce(round_money(F.avg("debit")), F.lit(0.0)).alias("avg_transaction_value"))


def total_balance(ledger: DataFrame) -> DataFrame:
    per_user = ledger.groupBy("user_id").agg(F.max("balance").alias("b"))
    return per_user.agg(F.coalesce(round_money(F.sum("b")), F.lit(0.0)).alias("total_balance"))


def total_latest_balance(ledger: DataFrame) -> DataFrame:
    per_user = ledger.groupBy("user_id").agg(F.max_by("balance", F.struct("date", "id")).alias("b"))
    return per_user.agg(F.coalesce(round_money(F.sum("b")), F.lit(0.0)).alias("total_latest_balance"))


def segment_counts(users: DataFrame, segments: DataFrame) -> DataFrame:
    """(segment_name, users) over users whose cluster_id names an existing segment."""
    seg = segments.select(F.col("id").alias("_sid"), F.col("name").alias("segment_name"))
    return (users.select("cluster_id").join(seg, F.col("cluster_id") == F.col("_sid"), "inner")
            .groupBy("segment_name").agg(F.count(F.lit(1)).alias("users")))


def segment_distribution(users: DataFrame, segments: DataFrame) -> DataFrame:
    counts = segment_counts(users, segments)
    total = Window.partitionBy()
    return counts.select("segment_name", F.col("users").cast("bigint").alias("users"),
                         (F.col("users") / F.sum("users").over(total)).alias("share"))


def admin_dashboard(users: DataFrame, ledger: DataFrame, segments: DataFrame) -> DataFrame:
    """One record: customers, ledger figures and users per segment name."""
    cust = users.agg(F.count_if(F.col("role") == F.lit("customer")).cast("bigint").alias("total_customers"))
    dist = segment_counts(users, segments).agg(
        F.map_from_entries(F.collect_list(F.struct("segment_name", F.col("users").cast("bigint"))))
        .alias("cluster_distribution"))
    totals = ledger_totals(ledger)
    return (cust.crossJoin(totals).crossJoin(dist)
            .select("total_customers", "total_transactions", "avg_transaction_value", "total_balance",
                    "cluster_distribution"))


def customer_directory(users: DataFrame) -> DataFrame:
    return customers(users).select(
        "id", "username", "full_name", "email",
        default_segment_name(F.col("cluster_id"), UNASSIGNED_SEGMENT).alias("segment_name"))


def assignment_coverage(users: DataFrame) -> DataFrame:
    return customers(users).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count("cluster_id").cast("bigint").alias("clustered"),
        F.count_if(F.col("cluster_id").isNull()).cast("bigint").alias("unassigned"))


def segment_value_counts(users: DataFrame) -> DataFrame:
    counts = customer_directory(users).groupBy("segment_name").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    w = Window.orderBy(F.col("customers").desc(), F.col("segment_name").asc())
    return counts.select("segment_name", "customers", F.row_number().over(w).cast("int").alias("position"))


def health_metrics(users: DataFrame, ledger: DataFrame) -> DataFrame:
    cust = users.agg(F.count_if(F.col("role") == F.lit("customer")).cast("double").alias("customers"))
    t = ledger_totals(ledger)
    wide = cust.crossJoin(t).select(
        "customers", F.col("avg_transaction_value").cast("double").alias("avg_transaction_value"),
        (F.col("total_balance") / 1000.0).alias("total_balance_k"))
    return wide.unpivot([], ["customers", "avg_transaction_value", "total_balance_k"], "metric", "value")


TOTAL_CUSTOMERS_SQL = "SELECT CAST(count(*) FILTER (WHERE role = 'customer') AS BIGINT) AS total_customers FROM bank_users"

TOTAL_TRANSACTIONS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_transactions FROM ledger"

AVG_TRANSACTION_VALUE_SQL = "SELECT coalesce(round(avg(debit), 2), 0.0) AS avg_transaction_value FROM ledger"

TOTAL_BALANCE_SQL = """
SELECT coalesce(round(sum(b), 2), 0.0) AS total_balance FROM (SELECT user_id, max(balance) AS b FROM ledger GROUP BY user_id)
"""

TOTAL_LATEST_BALANCE_SQL = """
SELECT coalesce(round(sum(b), 2), 0.0) AS total_latest_balance
FROM (SELECT user_id, arg_max(balance, (date, id)) AS b FROM ledger GROUP BY user_id)
"""

SEGMENT_DISTRIBUTION_SQL = """
SELECT s.name AS segment_name, CAST(count(*) AS BIGINT) AS users, count(*) / sum(count(*)) OVER () AS share
FROM bank_users u JOIN segments s ON u.cluster_id = s.id GROUP BY s.name
"""

_DIRECTORY_NAME_SQL = """CASE cluster_id WHEN 0 THEN 'Frugal Savers' WHEN 1 THEN 'Average Spenders'
  WHEN 2 THEN 'High-Value Transactors' WHEN 3 THEN 'New/Infrequent Users' ELSE 'Unassigned' END"""

CUSTOMER_DIRECTORY_SQL = f"""
SELECT id, username, full_name, email, {_DIRECTORY_NAME_SQL} AS segment_name FROM bank_users WHERE role = 'customer'
"""

ASSIGNMENT_COVERAGE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(cluster_id) AS BIGINT) AS clustered,
       CAST(count(*) FILTER (WHERE cluster_id IS NULL) AS BIGINT) AS unassigned
FROM bank_users WHERE role = 'customer'
"""

SEGMENT_VALUE_COUNTS_SQL = f"""
SELECT segment_name, customers,
       CAST(row_number() OVER (ORDER BY customers DESC, segment_name) AS INTEGER) AS position
FROM (SELECT {_DIRECTORY_NAME_SQL} AS segment_name, CAST(count(*) AS BIGINT) AS customers
      FROM bank_users WHERE role = 'customer' GROUP BY 1)
"""

HEALTH_METRICS_SQL = """
WITH c AS (SELECT CAST(count(*) FILTER (WHERE role = 'customer') AS DOUBLE) AS v FROM bank_users),
a AS (SELECT coalesce(round(avg(debit), 2), 0.0) AS v FROM ledger),
b AS (SELECT coalesce(round(sum(m), 2), 0.0) / 1000.0 AS v FROM (SELECT max(balance) AS m FROM ledger GROUP BY user_id))
SELECT 'customers' AS metric, v AS value FROM c
UNION ALL SELECT 'avg_transaction_value', v FROM a
UNION ALL SELECT 'total_balance_k', v FROM b
"""
