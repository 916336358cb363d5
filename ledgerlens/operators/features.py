"""Segmentation features: recency/frequency/monetary, spending mix, volatility.

All per-user figures come from ONE grouped aggregate over the ledger
(``ledger_profile``), so the ledger is scanned and shuffled once; the shuffle
carries only partial aggregates per user thanks to map-side combine, so a
single very busy account does not overload a task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.common import (
    DEFAULT_AS_OF,
    FEATURE_CATEGORIES,
    FEATURE_NAMES,
    as_of_literal,
    customers,
    whole_days_between,
    zero_if_null,
)
from ledgerlens.operators.profiles import merge_states, profile_of, profile_states

_CAT_COLS = tuple(f"spending_{c.lower()}" for c in FEATURE_CATEGORIES)


def ledger_profile(ledger: DataFrame, *by: str) -> DataFrame:
    """One row per ledger user (and per value of ``by``) with the raw sums every feature derives from."""
    debit = zero_if_null(F.col("debit"))
    return ledger.groupBy("user_id", *by).agg(
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(debit).alias("monetary"),
        F.avg("debit").alias("avg_debit"),
        F.stddev_samp("balance").alias("balance_sd"),
        F.sum(F.when(F.weekday("date") < 5, debit).otherwise(F.lit(0.0))).alias("weekday_debit"),
        *[F.sum(F.when(F.col("category") == F.lit(c), debit).otherwise(F.lit(0.0))).alias(f"debit_{c.lower()}")
          for c in FEATURE_CATEGORIES],
    )


def _recency(profile_last_date, as_of):
    return whole_days_between(profile_last_date, as_of_literal(as_of))


def _shares(p: DataFrame) -> list:
    total = F.col("monetary")
    return [F.when(total > 0, F.col(f"debit_{c.lower()}") / total).otherwise(F.lit(0.0)).alias(name)
            for c, name in zip(FEATURE_CATEGORIES, _CAT_COLS)]


def rfm_features(ledger: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    p = ledger_profile(ledger)
    return p.select("user_id", _recency(F.col("last_date"), as_of).alias("recency"),
                    F.col("frequency").cast("bigint").alias("frequency"), "monetary")


def category_shares(ledger: DataFrame) -> DataFrame:
    p = ledger_profile(ledger)
    return p.select("user_id", *_shares(p))


def weekday_ratio(ledger: DataFrame) -> DataFrame:
    p = ledger_profile(ledger)
    return p.select("user_id", _weekday_ratio().alias("weekday_ratio"))


def _weekday_ratio():
    return F.when(F.col("monetary") > 0, F.col("weekday_debit") / F.col("monetary")).otherwise(F.lit(0.5))


def spend_and_volatility(ledger: DataFrame) -> DataFrame:
    p = ledger_profile(ledger)
    return p.select("user_id",
                    F.coalesce("avg_debit", F.lit(0.0)).alias("avg_transaction"),
                    F.coalesce("balance_sd", F.lit(0.0)).alias("balance_std"))


def customer_features(users: DataFrame, ledger: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The 13 features for every customer row; defaults when it has no ledger rows.

    The ledger is aggregated per user first (map-side partial sums), and only
    the per-user aggregates are joined to the customers, so full ledger rows
    never cross the network.
    """
    cust = customers(users).select(F.col("id").alias("user_id"))
    return _features_of(cust, ledger_profile(ledger), as_of_literal(as_of))


def customer_features_at(users: DataFrame, ledger: DataFrame, times: list[_dt.datetime]) -> DataFrame:
    """``customer_features`` as they stood at each of ``times``, with the time as ``as_of``.

    Only ledger rows dated before a time count for it. The ledger is scanned
    once: each row counts towards the stretch between two times it lies in, and
    the profile at a time merges those of all stretches before it.
    """
    moments = F.array(*[as_of_literal(t) for t in sorted(times)])
    stretch = F.size(F.filter(moments, lambda t: t <= F.col("date")))
    states = profile_states(ledger.withColumn("stretch", stretch), "stretch").withColumn(
        "as_of", F.explode(F.slice(moments, F.col("stretch") + 1, len(times))))
    cust = customers(users).select(F.col("id").alias("user_id"), F.explode(moments).alias("as_of"))
    return _features_of(cust, profile_of(merge_states(states, "as_of")), F.col("as_of"), "as_of")


def features_of_states(states: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The 13 features of every user with a merged ledger profile."""
    return _features_of(states.select("user_id"), profile_of(states), as_of_literal(as_of))


def _features_of(cust: DataFrame, profile: DataFrame, as_of: Column, *by: str) -> DataFrame:
    """Features of every row of ``cust`` from its ledger profile; defaults without one."""
    feats = profile.select(
        "user_id", *by,
        whole_days_between(F.col("last_date"), as_of).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary"),
        F.coalesce("avg_debit", F.lit(0.0)).alias("avg_transaction"),
        F.coalesce("balance_sd", F.lit(0.0)).alias("balance_std"),
        _weekday_ratio().alias("weekday_ratio"),
        *_shares(profile),
    )
    out = cust.join(feats, ["user_id", *by], "left")
    has = F.col("frequency").isNotNull()
    return out.select(
        "user_id", *by,
        F.when(has, F.col("recency")).otherwise(F.lit(365)).cast("bigint").alias("recency"),
        F.when(has, F.col("frequency")).otherwise(F.lit(0)).cast("bigint").alias("frequency"),
        *[F.when(has, F.col(c)).otherwise(F.lit(0.5 if c == "weekday_ratio" else 0.0)).cast("double").alias(c)
          for c in FEATURE_NAMES[2:]],
    )


def scaler_stats(features: DataFrame) -> DataFrame:
    """Scaler table (pos, feature, mean, scale): population deviation, 1 when 0."""
    aggs = []
    for name in FEATURE_NAMES:
        aggs += [F.avg(F.col(name).cast("double")).alias(f"m_{name}"),
                 F.stddev_pop(F.col(name).cast("double")).alias(f"s_{name}")]
    one = features.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.lit(n).alias("feature"),
                              F.col(f"m_{n}").alias("mean"), F.col(f"s_{n}").alias("sd"))
                     for i, n in enumerate(FEATURE_NAMES)])
    return (one.select(F.explode(rows).alias("r")).select("r.*")
            .select("pos", "feature", "mean",
                    F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd")).alias("scale")))


def feature_long(features: DataFrame) -> DataFrame:
    """(user_id, pos, feature, value) rows from the wide feature table."""
    cols = [F.struct(F.lit(i + 1).alias("pos"), F.lit(n).alias("feature"), F.col(n).cast("double").alias("value"))
            for i, n in enumerate(FEATURE_NAMES)]
    return features.select("user_id", F.explode(F.array(*cols)).alias("f")).select("user_id", "f.*")


def standardize_features(features: DataFrame, scaler: DataFrame | None = None) -> DataFrame:
    """Long z-scores (user_id, feature, pos, z, mean, scale).

    The scaler has exactly 13 rows, so joining it back is a broadcast of a
    fixed-size table.
    """
    if scaler is None:
        scaler = scaler_stats(features)
    long = feature_long(features)
    return (long.join(F.broadcast(scaler.select("pos", "mean", "scale")), "pos")
            .select("user_id", "feature", F.col("pos").cast("int").alias("pos"),
                    ((F.col("value") - F.col("mean")) / F.col("scale")).alias("z"), "mean", "scale"))


def standardized_vectors(features: DataFrame, scaler: DataFrame, *also: str) -> DataFrame:
    """(user_id, also..., z array<double>) in feature order, computed row-wise (no shuffle).

    The 13 means and scales are folded into the projection as literals after
    collecting the fixed-size scaler table.
    """
    stats = {r["pos"]: (r["mean"], r["scale"]) for r in scaler.collect()}
    zs = [((F.col(n).cast("double") - F.lit(stats[i + 1][0])) / F.lit(stats[i + 1][1]))
          for i, n in enumerate(FEATURE_NAMES)]
    return features.select("user_id", *also, F.array(*zs).alias("z"))


FEATURE_SQL = """
    SELECT user_id,
           max(date) AS last_date,
           count(*) AS frequency,
           sum(coalesce(debit, 0)) AS monetary,
           avg(debit) AS avg_debit,
           stddev_samp(balance) AS balance_sd,
           sum(CASE WHEN isodow(date) <= 5 THEN coalesce(debit, 0) ELSE 0 END) AS weekday_debit,
           sum(CASE WHEN category = 'Market' THEN coalesce(debit, 0) ELSE 0 END) AS d_market,
           sum(CASE WHEN category = 'Transport' THEN coalesce(debit, 0) ELSE 0 END) AS d_transport,
           sum(CASE WHEN category = 'Coffe' THEN coalesce(debit, 0) ELSE 0 END) AS d_coffe,
           sum(CASE WHEN category = 'Restuarant' THEN coalesce(debit, 0) ELSE 0 END) AS d_restuarant,
           sum(CASE WHEN category = 'Phone' THEN coalesce(debit, 0) ELSE 0 END) AS d_phone,
           sum(CASE WHEN category = 'Health' THEN coalesce(debit, 0) ELSE 0 END) AS d_health,
           sum(CASE WHEN category = 'Learning' THEN coalesce(debit, 0) ELSE 0 END) AS d_learning
    FROM ledger GROUP BY user_id
"""

_RECENCY_SQL = "CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_date)) / 86400000000.0) AS BIGINT)"
_SHARES_SQL = ",\n".join(
    f"CASE WHEN monetary > 0 THEN d_{c.lower()} / monetary ELSE 0.0 END AS spending_{c.lower()}"
    for c in FEATURE_CATEGORIES)

RFM_FEATURES_SQL = f"""
WITH p AS ({FEATURE_SQL})
SELECT user_id, {_RECENCY_SQL} AS recency, CAST(frequency AS BIGINT) AS frequency, monetary FROM p
"""

CATEGORY_SHARES_SQL = f"""
WITH p AS ({FEATURE_SQL})
SELECT user_id, {_SHARES_SQL} FROM p
"""

WEEKDAY_RATIO_SQL = f"""
WITH p AS ({FEATURE_SQL})
SELECT user_id, CASE WHEN monetary > 0 THEN weekday_debit / monetary ELSE 0.5 END AS weekday_ratio FROM p
"""

SPEND_AND_VOLATILITY_SQL = f"""
WITH p AS ({FEATURE_SQL})
SELECT user_id, coalesce(avg_debit, 0.0) AS avg_transaction, coalesce(balance_sd, 0.0) AS balance_std FROM p
"""

CUSTOMER_FEATURES_SQL = f"""
WITH c AS (SELECT id AS user_id FROM bank_users WHERE role = 'customer'),
p AS ({FEATURE_SQL})
SELECT c.user_id,
       CASE WHEN p.user_id IS NULL THEN 365 ELSE {_RECENCY_SQL} END AS recency,
       CAST(coalesce(frequency, 0) AS BIGINT) AS frequency,
       coalesce(monetary, 0.0) AS monetary,
       coalesce(avg_debit, 0.0) AS avg_transaction,
       coalesce(balance_sd, 0.0) AS balance_std,
       CASE WHEN p.user_id IS NULL THEN 0.5 WHEN monetary > 0 THEN weekday_debit / monetary ELSE 0.5 END AS weekday_ratio,
       {",".join(f"coalesce(CASE WHEN monetary > 0 THEN d_{c.lower()} / monetary ELSE 0.0 END, 0.0) AS spending_{c.lower()}" for c in FEATURE_CATEGORIES)}
FROM c LEFT JOIN p ON c.user_id = p.user_id
"""
