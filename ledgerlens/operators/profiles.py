"""Ledger profiles that can be merged.

``profile_states`` keeps what every spending figure derives from in a form that
adds up: counts, sums, and for the spread of the balance its count, mean and sum
of squared deviations. States of different rows of one user merge into the state
of all of them, so a profile can follow new rows without reading old ones again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.common import FEATURE_CATEGORIES, zero_if_null

_SUMS = ("frequency", "monetary", "debits", "weekday_debit", *(f"debit_{c.lower()}" for c in FEATURE_CATEGORIES))


def profile_states(ledger: DataFrame, *by: str) -> DataFrame:
    """One state per ledger user (and per value of ``by``)."""
    debit = zero_if_null(F.col("debit"))
    spread = F.struct(F.count("balance").alias("n"), F.coalesce(F.avg("balance"), F.lit(0.0)).alias("mean"),
                      F.coalesce(F.var_pop("balance") * F.count("balance"), F.lit(0.0)).alias("squares"))
    return ledger.groupBy("user_id", *by).agg(
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(debit).alias("monetary"),
        F.count("debit").alias("debits"),
        F.sum(F.when(F.weekday("date") < 5, debit).otherwise(F.lit(0.0))).alias("weekday_debit"),
        *[F.sum(F.when(F.col("category") == F.lit(c), debit).otherwise(F.lit(0.0))).alias(f"debit_{c.lower()}")
          for c in FEATURE_CATEGORIES],
        spread.alias("balance"))


def _joined_spread(a: Column, b: Column) -> Column:
    """Count, mean and squared deviations of two sets of balances together."""
    n = a["n"] + b["n"]
    apart = b["mean"] - a["mean"]
    share = F.when(n > 0, b["n"] / n).otherwise(F.lit(0.0))
    return F.struct(n.alias("n"), (a["mean"] + apart * share).alias("mean"),
                    (a["squares"] + b["squares"] + apart * apart * a["n"] * share).alias("squares"))


def merge_states(states: DataFrame, *by: str) -> DataFrame:
    """One state per user (and ``by``) from all of its states; each has few."""
    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    merged = states.groupBy("user_id", *by).agg(
        F.max("last_date").alias("last_date"), *[F.sum(c).alias(c) for c in _SUMS],
        F.sort_array(F.collect_list("balance")).alias("balance"))
    return merged.withColumn("balance", F.aggregate("balance", none, _joined_spread))


def profile_of(states: DataFrame) -> DataFrame:
    """``states`` with avg_debit and balance_sd, as a scan of the ledger rows gives them."""
    n = F.col("balance.n")
    return states.withColumn("avg_debit", F.when(F.col("debits") > 0, F.col("monetary") / F.col("debits"))).withColumn(
        "balance_sd", F.when(n > 1, F.sqrt(F.col("balance.squares") / (n - 1))))
