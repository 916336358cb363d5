"""Merging the accounts of one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import accounts as ao
from ledgerlens.session import materialize, run_dir
from ledgerlens.sources import Tables
from ledgerlens.sources.tables import table_path


def account_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring each person's users row, ledger and chats under one account; one row per account.

    ``out_dir`` (a new folder unless named) receives the merged ``bank_users``,
    ``ledger`` and ``chat_history``, named as in a tables folder. The tables
    being read stay as they are.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_dir(spark, "merged_accounts")
    members = materialize(ao.persons(t.bank_users), "persons")
    ao.merged_users(t.bank_users, members).write.parquet(table_path(out_dir, "bank_users"))
    counts = members.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    for table, name in (("ledger", "ledger_rows"), ("chat_history", "exchanges")):
        ao.under_one_account(getattr(t, table), members).write.parquet(table_path(out_dir, table))
        rows = spark.read.parquet(table_path(out_dir, table)).groupBy(F.col("user_id").alias("person_id")).agg(
            F.count(F.lit(1)).alias(name))
        counts = counts.join(rows, "person_id", "left")
    return members.join(counts, "person_id").select(
        "user_id", "person_id", "accounts", F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
        F.coalesce("exchanges", F.lit(0)).alias("exchanges"))
