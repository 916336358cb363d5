"""Structured Streaming jobs over the ledger, statement lines and chat requests.

Every job keeps a durable checkpoint (offsets and operator state) and writes
its sink idempotently per micro-batch: a batch's output goes to a folder named
after its batch id and is overwritten if the batch is replayed after a crash,
so the sink holds each batch exactly once.

Late data: ledger rows may arrive weeks after their booking time and must
still update their day, so the aggregates keep their keyed state without an
event-time watermark. The state is bounded by keys (user x day, or user), not
by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.common import micros_between
from ledgerlens.operators import conversation as co
from ledgerlens.operators import forecasting as fo
from ledgerlens.plans import conversation as cp
from ledgerlens.plans import ingest as ip
from ledgerlens.session import materialize
from ledgerlens.sources import Tables

LATE_HOURS = 72
WATCH_LIMIT = 500.0


def _batch_writer(sink_dir: str):
    """foreachBatch body: write the batch to ``<sink>/batch_id=<n>``, replacing a replayed batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def start_sink(df: DataFrame, sink_dir: str, checkpoint_dir: str, mode: str, available_now: bool) -> StreamingQuery:
    """Write a stream to its sink, batch by batch; ``available_now`` stops once all waiting input is done."""
    w = (df.writeStream.outputMode(mode).foreachBatch(_batch_writer(sink_dir))
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def latest_per_key(spark: SparkSession, sink_dir: str, keys: list[str]) -> DataFrame:
    """Newest version of every key in an update-mode sink (the highest batch id wins)."""
    df = spark.read.parquet(sink_dir)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


# ---------------------------------------------------------------- ledger streams

def daily_spend_stream(ledger_stream: DataFrame) -> DataFrame:
    """Running (user, day) totals; update mode emits the new totals of touched days."""
    return ledger_stream.groupBy("user_id", F.to_date("date").alias("day")).agg(
        F.sum(F.coalesce(F.col("debit"), F.lit(0.0))).alias("debit"),
        F.sum(F.coalesce(F.col("credit"), F.lit(0.0))).alias("credit"),
        F.count(F.lit(1)).alias("rows"))


def start_daily_spend(ledger_stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = False) -> StreamingQuery:
    return start_sink(daily_spend_stream(ledger_stream), sink_dir, checkpoint_dir, "update", available_now)


def read_daily_spend(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_per_key(spark, sink_dir, ["user_id", "day"]).select("user_id", "day", "debit", "credit", "rows")


def late_rows_stream(ledger_stream: DataFrame, hours: int = LATE_HOURS) -> DataFrame:
    """Stateless: rows loaded more than ``hours`` after their booking time."""
    delay = micros_between(F.col("date"), F.col("loaded_at")) / F.lit(3_600_000_000.0)
    return (ledger_stream.select("id", "user_id", "date", "loaded_at", delay.alias("delay_hours"))
            .filter(F.col("delay_hours") > hours))


def start_late_rows(ledger_stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                    available_now: bool = False) -> StreamingQuery:
    return start_sink(late_rows_stream(ledger_stream), sink_dir, checkpoint_dir, "append", available_now)


def low_balance_watch_stream(ledger_stream: DataFrame, limit: float = WATCH_LIMIT) -> DataFrame:
    """Per user: earliest row (date, id) below ``limit`` and the number of such rows.

    A late row earlier than the current alert replaces it through the keyed
    ``min`` state.
    """
    below = ledger_stream.filter(F.col("balance") < limit)
    return below.groupBy("user_id").agg(F.min(F.struct("date", "id", "balance")).alias("first"),
                                        F.count(F.lit(1)).alias("rows_below"))


def start_low_balance_watch(ledger_stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                            available_now: bool = False) -> StreamingQuery:
    return start_sink(low_balance_watch_stream(ledger_stream), sink_dir, checkpoint_dir, "update", available_now)


def read_low_balance_watch(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_per_key(spark, sink_dir, ["user_id"]).select(
        "user_id", "first.id", "first.date", "first.balance", "rows_below")


# ---------------------------------------------------------------- statement files

def start_statement_ingest(lines_stream: DataFrame, tables_dir: str, store_dir: str, checkpoint_dir: str,
                           available_now: bool = False, users: DataFrame | None = None) -> StreamingQuery:
    """Ingest statement files as they land (each file arrives whole in one batch).

    Each batch runs the batch ingest rules on its lines against the ledger
    append store; files already in the ledger are skipped, so a replayed
    batch or a restart loads nothing twice. Rejected files are recorded with
    their reason in the store's per-file status table. ``users`` overrides
    the users table of ``tables_dir`` when owners come from elsewhere.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ip.ingest_lines(spark, tables_dir, batch, store_dir, users)

    w = lines_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# ---------------------------------------------------------------- chat requests

def start_chat_replies(requests_stream: DataFrame, tables_dir: str, store_dir: str, sink_dir: str,
                       checkpoint_dir: str, generate=None, available_now: bool = False,
                       horizon: int = fo.HORIZON) -> StreamingQuery:
    """Answer chat requests as they arrive; each answered exchange is appended once.

    A batch sees the stored history plus every exchange appended before it. The
    model reads of each sender's forecast over ``horizon`` days.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = Tables(spark, tables_dir)
        t._cache["chat_requests"] = batch
        history = t.chat_history.unionByName(cp.appended_rows(spark, store_dir).drop("request_id"))
        replies = materialize(cp.replies_of(t, generate, history, horizon), "chat_replies")
        cp.append_replies(spark, t, replies, store_dir)
        out = (batch.select(F.col("id").alias("request_id"), "user_id", co.intent(F.col("message")).alias("intent"))
               .join(replies.select("request_id", "reply"), "request_id", "left")
               .select("request_id", "user_id", F.col("reply").isNotNull().alias("answered"), "intent", "reply"))
        out.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")

    w = requests_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
