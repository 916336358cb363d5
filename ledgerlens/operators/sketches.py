"""Approximate aggregates: per-category debit quantiles and daily active users.

Both are single grouped aggregates with mergeable sketches (Greenwald-Khanna
style quantile summaries, HyperLogLog++), so partial results combine map-side
and a hot category or a busy day never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summary accuracy: rank error at most rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation (two deviations stay under 5%).
DISTINCT_RSD = 0.01


def approx_category_quantiles(ledger: DataFrame) -> DataFrame:
    q = F.percentile_approx("debit", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = ledger.filter(F.col("debit") > 0).groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q"))
    return g.select("category", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_daily_active_users(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(F.to_date("date").alias("day")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("active_users"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
