"""Ledger and customer views: lists, lookups, recent rows, spending mix, segments.

Top-n per user uses ``row_number() <= n``; Spark plans that as a
``WindowGroupLimit`` that keeps at most n rows per user on the map side before
the shuffle, so a very busy account sends only n rows across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import UNKNOWN_SEGMENT, customers, zero_if_null
from ledgerlens.functions.ordering import positions

PROFILE_COLUMNS = ("id", "username", "email", "full_name", "role", "cluster_id")
TXN_COLUMNS = ("id", "user_id", "date", "category", "debit", "credit", "balance")


def customer_list(users: DataFrame) -> DataFrame:
    return customers(users).select(*PROFILE_COLUMNS)


def user_lookup(users: DataFrame, keys: DataFrame) -> DataFrame:
    """Profiles for a table of requested usernames (column ``key``), exact match."""
    return (keys.select("key").join(users, F.col("key") == F.col("username"), "inner")
            .select("key", "id", "username", "email", "role", "full_name", "created_at"))


def user_transactions(ledger: DataFrame, chosen: DataFrame) -> DataFrame:
    """Whole ledger of the chosen users (column ``user_id``), with a time-order ``seq``.

    ``seq`` comes from ``positions``, which splits a hot account over several
    tasks instead of sorting all of its rows in one.
    """
    rows = ledger.join(chosen.select("user_id").distinct(), "user_id", "left_semi").select(*TXN_COLUMNS)
    out = positions(rows, ["user_id"], ["date", "id"], name="seq")
    return out.select("id", "user_id", "seq", "date", "category", "debit", "credit", "balance")


def newest_rows(ledger: DataFrame, n: int = 100) -> DataFrame:
    """Newest ``n`` ledger rows per user (date desc, id desc) with ``rank``."""
    w = Window.partitionBy("user_id").orderBy(F.col("date").desc(), F.col("id").desc())
    return (ledger.select(*TXN_COLUMNS).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n))


def recent_transactions(ledger: DataFrame, n: int | None = 100) -> DataFrame:
    """Newest ``n`` rows per user; ``n=None`` keeps every row."""
    if n is None:
        w = Window.partitionBy("user_id").orderBy(F.col("date").desc(), F.col("id").desc())
        rows = ledger.select(*TXN_COLUMNS).withColumn("rank", F.row_number().over(w))
    else:
        rows = newest_rows(ledger, n)
    return rows.select("id", "user_id", F.col("rank").cast("int").alias("rank"),
                       "date", "category", "debit", "credit", "balance")


def spending_by_category(ledger: DataFrame, n: int | None = 100) -> DataFrame:
    """Debit per (user, exact category) over the newest n rows (all rows if None).

    Keeps positive totals; ``share`` divides by the user's kept total. The
    share window runs over per-(user, category) aggregates, not ledger rows.
    """
    rows = ledger if n is None else newest_rows(ledger, n)
    totals = (rows.groupBy("user_id", "category").agg(F.sum(zero_if_null(F.col("debit"))).alias("total"))
              .filter(F.col("total") > 0))
    w = Window.partitionBy("user_id")
    return totals.select("user_id", "category", "total", (F.col("total") / F.sum("total").over(w)).alias("share"))


def spending_trends(ledger: DataFrame) -> DataFrame:
    """Debit per user, exact category and month, with the change from the month before.

    Every category a user ever spent on gets a row for every month from the
    user's first to its last, 0 where nothing was spent. After the monthly
    sums all work is on one small row per (user, category), its months kept
    in a map.
    """
    monthly = (ledger.filter(F.col("date").isNotNull())
               .groupBy("user_id", "category", F.trunc("date", "month").alias("month"))
               .agg(F.sum(zero_if_null(F.col("debit"))).alias("spent")))
    by_user = Window.partitionBy("user_id")
    kept = (monthly.groupBy("user_id", "category")
            .agg(F.sum("spent").alias("ever"), F.min("month").alias("first"), F.max("month").alias("last"),
                 F.map_from_entries(F.collect_list(F.struct("month", "spent"))).alias("by_month"))
            .withColumn("first", F.min("first").over(by_user)).withColumn("last", F.max("last").over(by_user))
            .filter(F.col("ever") > 0))

    def total(month):
        return F.round(F.coalesce(F.try_element_at(F.col("by_month"), month), F.lit(0.0)), 2)
    months = kept.select("user_id", "category", "first", "by_month",
                         F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    before = F.add_months("month", -1)
    return months.select(
        "user_id", "category", "month", total(F.col("month")).alias("total"),
        F.when(F.col("month") > F.col("first"), F.round(total(F.col("month")) - total(before), 2)).alias("change"))


def user_segment(users: DataFrame, segments: DataFrame) -> DataFrame:
    """Segment name and description per user; 'Unknown' and '' when none applies.

    ``segments`` is a small dimension; Spark broadcasts it by its size
    estimate (and AQE by its runtime size), or shuffles beyond the threshold.
    """
    seg = segments.select(F.col("id").alias("_sid"), F.col("name").alias("_sname"),
                          F.col("description").alias("_sdesc"))
    j = users.join(seg, F.col("cluster_id") == F.col("_sid"), "left")
    return j.select("id", "cluster_id",
                    F.coalesce(F.col("_sname"), F.lit(UNKNOWN_SEGMENT)).alias("segment_name"),
                    F.coalesce(F.col("_sdesc"), F.lit("")).alias("segment_description"))


CUSTOMER_LIST_SQL = """
SELECT id, username, email, full_name, role, cluster_id FROM bank_users WHERE role = 'customer'
"""

RECENT_TRANSACTIONS_SQL = """
SELECT id, user_id, CAST(rank AS INTEGER) AS rank, date, category, debit, credit, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS rank FROM ledger)
WHERE rank <= 100
"""

SPENDING_BY_CATEGORY_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS rk
                          FROM ledger) WHERE rk <= 100),
t AS (SELECT user_id, category, sum(coalesce(debit, 0)) AS total FROM r GROUP BY ALL HAVING sum(coalesce(debit, 0)) > 0)
SELECT user_id, category, total, total / sum(total) OVER (PARTITION BY user_id) AS share FROM t
"""

SPENDING_BY_CATEGORY_ALL_SQL = """
WITH t AS (SELECT user_id, category, sum(coalesce(debit, 0)) AS total FROM ledger GROUP BY ALL
           HAVING sum(coalesce(debit, 0)) > 0)
SELECT user_id, category, total, total / sum(total) OVER (PARTITION BY user_id) AS share FROM t
"""

SPENDING_TRENDS_SQL = """
WITH m AS (SELECT user_id, category, CAST(date_trunc('month', date) AS DATE) AS month, sum(coalesce(debit, 0)) AS spent
           FROM ledger GROUP BY ALL),
c AS (SELECT user_id, category FROM m GROUP BY ALL HAVING sum(spent) > 0),
r AS (SELECT user_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY user_id),
g AS (SELECT c.user_id, c.category, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
      FROM c JOIN r USING (user_id)),
t AS (SELECT g.*, round(coalesce(spent, 0), 2) AS total FROM g LEFT JOIN m USING (user_id, category, month))
SELECT user_id, category, month, total,
       round(total - lag(total) OVER (PARTITION BY user_id, category ORDER BY month), 2) AS change
FROM t
"""

USER_SEGMENT_SQL = """
SELECT u.id, u.cluster_id, coalesce(s.name, 'Unknown') AS segment_name, coalesce(s.description, '') AS segment_description
FROM bank_users u LEFT JOIN segments s ON u.cluster_id = s.id
"""
