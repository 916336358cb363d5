"""The whole day in order, each step on what the ones before it stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.common import customers
from ledgerlens.operators import ledger as lo
from ledgerlens.operators import recommend as ro
from ledgerlens.plans.conversation import chat_reply_batch
from ledgerlens.plans.ingest import ingest_lines
from ledgerlens.plans.models import refresh_models
from ledgerlens.session import store_dir as stable_store
from ledgerlens.sources import Tables
from ledgerlens.sources.stores import MODELS, open_store


def daily_cycle(spark: SparkSession, tables_dir: str, store_dir: str | None = None, generate=None, encode=None,
                dim: int = ro.DIMENSION) -> DataFrame:
    """Load statements, retrain all models, answer waiting chat requests; then report on every customer.

    Everything is kept in a store (unless named, one of its own per tables
    folder), which any other job takes in place of the tables folder. ``generate`` is the reply
    model, ``encode`` the text encoder (with its ``dim``) of the product
    vectors. A second run over the same tables adds no ledger rows and no exchanges.
    """
    store = open_store(spark, store_dir or stable_store(spark, "daily", tables_dir), tables_dir)
    ingest_lines(spark, tables_dir, Tables(spark, tables_dir).statement_lines, store)
    refresh_models(spark, store, f"{store}/{MODELS}", encode, dim)
    chat_reply_batch(spark, store, generate, store)
    return customer_standing(Tables(spark, store))


def customer_standing(t: Tables) -> DataFrame:
    """Ledger rows, latest balance, segment and exchanges of every customer."""
    cust = customers(t.bank_users)
    rows = t.ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("ledger_rows"),
                                           F.max_by("balance", F.struct("date", "id")).alias("latest_balance"))
    chats = t.chat_history.groupBy("user_id").agg(F.count(F.lit(1)).alias("exchanges"), F.max("timestamp").alias("last_exchange"))
    segments = lo.user_segment(cust, t.segments).select(F.col("id").alias("user_id"), "segment_name")
    return segments.join(rows, "user_id", "left").join(chats, "user_id", "left").select(
        "user_id", F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"), "latest_balance", "segment_name",
        F.coalesce("exchanges", F.lit(0)).alias("exchanges"), "last_exchange")
