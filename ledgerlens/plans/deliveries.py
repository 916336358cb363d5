"""Customer features and balance forecasts that follow every ledger delivery.

A delivery is all ledger rows loaded in one calendar month. Each one is taken in
on top of what the last one left in the store: merged spending profiles, daily
closing balances, and the stand of every balance model. The work follows the new
rows and the number of customers, not the length of the ledger. However many
deliveries are new, their rows are summed up in one go, each delivery apart.

Every delivery writes its tables to a folder of its own. Only then is it listed
as taken, so a run that stops half-way leaves nothing behind that counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.common import customers
from ledgerlens.operators import continued_fits as cf
from ledgerlens.operators import forecasting as fo
from ledgerlens.operators.features import features_of_states
from ledgerlens.operators.profiles import merge_states, profile_states
from ledgerlens.session import run_dir
from ledgerlens.session import store_dir as stable_store
from ledgerlens.sources import Tables, snapshots

RESULT_SCHEMA = ("month DATE, user_id BIGINT, new_rows BIGINT, frequency BIGINT, monetary DOUBLE, avg_transaction DOUBLE, "
                 "balance_std DOUBLE, weekday_ratio DOUBLE, current_balance DOUBLE, predicted_balance DOUBLE")
_TAKEN = "month DATE, rows BIGINT, checksum BIGINT, folder STRING"


def sum_up_deliveries(users: DataFrame, rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Profile states and daily closings of all customers per ``month`` of ``rows``, kept in a folder for each month."""
    cust = customers(users).select(F.col("id").alias("user_id"))
    summed = {"profiles": profile_states(rows, "month"), "closings": cf.closing_states(rows, "month")}
    for name, states in summed.items():
        states.join(cust, "user_id", "left_semi").write.partitionBy("month").parquet(f"{folder}/{name}")
    return tuple(rows.sparkSession.read.schema(states.schema).parquet(f"{folder}/{name}") for name, states in summed.items())


def take_delivery(profiles: DataFrame, closings: DataFrame, before: list[str], folder: str) -> None:
    """Write features, daily balances and models after a delivery to ``folder``.

    ``profiles`` and ``closings`` sum up its rows, ``before`` are the folders of
    all earlier deliveries, oldest first.
    """
    spark = profiles.sparkSession
    profiles = profiles.withColumn("new_rows", F.col("frequency"))
    if before:
        profiles = profiles.unionByName(spark.read.parquet(f"{before[-1]}/profiles").withColumn("new_rows", F.lit(0).cast("bigint")))
    counted = profiles.groupBy("user_id").agg(F.sum("new_rows").alias("new_rows"))
    merge_states(profiles).join(counted, "user_id").write.parquet(f"{folder}/profiles")

    closings.write.parquet(f"{folder}/closings")
    closings = spark.read.parquet(f"{folder}/closings")
    stands = spark.read.parquet(f"{before[-1]}/models") if before else spark.createDataFrame([], cf.STAND_SCHEMA)
    history = spark.read.parquet(*[f"{f}/closings" for f in before]) if before else closings.limit(0)
    untouched = stands.join(closings.select("user_id").distinct(), "user_id", "left_anti")
    cf.take_in_days(stands, closings, history).unionByName(untouched).write.parquet(f"{folder}/models")


def after_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Features and forecast of every customer with rows in the delivery that wrote ``folder``."""
    profiles = spark.read.parquet(f"{folder}/profiles").filter("new_rows > 0")
    models = spark.read.parquet(f"{folder}/models")
    final = F.element_at(fo.forecast_values(F.col("m.level"), F.col("m.slope"), F.col("m.season")), -1)
    return (features_of_states(profiles).join(profiles.select("user_id", "new_rows"), "user_id")
            .join(models.select("user_id", F.col("current").alias("current_balance"), final.alias("predicted_balance")), "user_id")
            .select("user_id", "new_rows", "frequency", "monetary", "avg_transaction", "balance_std", "weekday_ratio",
                    "current_balance", "predicted_balance"))


def delivery_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take in all deliveries that the store has not seen; one row per delivery and customer with rows in it.

    The store (one per tables folder unless named) remembers which rows made up
    each delivery. If they have changed since, that delivery and all later ones
    are taken in again, on top of the one before.
    """
    store_dir = store_dir or stable_store(spark, "deliveries", tables_dir)
    t = Tables(spark, tables_dir)
    month = F.trunc("loaded_at", "month")
    now = {r["month"]: (r["rows"], r["checksum"]) for r in t.ledger.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("id", "user_id", "date", "category", "debit", "balance")).alias("checksum"))
        .collect()}
    listed = snapshots.read_latest(spark, f"{store_dir}/taken")
    taken = sorted(tuple(r) for r in listed.collect()) if listed is not None else []
    months = sorted(now)
    same = 0
    while same < min(len(taken), len(months)) and taken[same][:3] == (months[same], *now[months[same]]):
        same += 1
    taken = taken[:same]
    if months[same:]:
        new = t.ledger.withColumn("month", month).filter(F.col("loaded_at") >= F.lit(f"{months[same]} 00:00:00").cast("timestamp_ntz"))
        summed = sum_up_deliveries(t.bank_users, new, run_dir(spark, "new_deliveries"))
    for m in months[same:]:
        folder = f"{store_dir}/{snapshots.new_version()}"
        take_delivery(*[states.filter(F.col("month") == F.lit(m)).drop("month") for states in summed], [f for *_, f in taken], folder)
        taken.append((m, *now[m], folder))
        snapshots.write_version(spark.createDataFrame(taken, _TAKEN).coalesce(1), f"{store_dir}/taken")
    return reduce(DataFrame.union, [after_delivery(spark, folder).select(F.lit(m).alias("month"), "*")
                                    for m, _, _, folder in taken], spark.createDataFrame([], RESULT_SCHEMA))
