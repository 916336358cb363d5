"""Conversation jobs: history views, assistant context and prompts, replies and appends.

Appending to chat history is idempotent: each run writes its new exchanges,
tagged with their request ids, as one new committed folder of the store that all
jobs share (see ``sources.stores``). Requests found in any committed folder are skipped, so a rerun or a
restart after a failure appends nothing twice, and a failed run leaves no
visible rows (a folder counts only once Spark committed it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.common import customers
from ledgerlens.functions.ordering import positions
from ledgerlens.operators import conversation as co
from ledgerlens.operators import forecasting as fo
from ledgerlens.operators import ledger as lo
from ledgerlens.operators import recommend as ro
from ledgerlens.plans import recommendations as rp
from ledgerlens.plans.forecasting import outlook_of
from ledgerlens.session import bank_store, run_dir
from ledgerlens.sources import Tables
from ledgerlens.sources import snapshots
from ledgerlens.sources.stores import CHAT_APPENDS, open_store, tables_below

APPEND_SCHEMA = ("request_id BIGINT, id BIGINT, user_id BIGINT, user_message STRING, ai_response STRING, "
                 "timestamp TIMESTAMP_NTZ")

# Times in JSON documents keep their microseconds.
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def recent_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.recent_chats(Tables(spark, tables_dir).chat_history)


def chat_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.chat_transcript(Tables(spark, tables_dir).chat_history)


def chat_transcript_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.chat_transcript(Tables(spark, tables_dir).chat_history, newest=True)


def message_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return co.message_intent(t.chat_history, t.chat_requests)


def intent_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return co.intent_by_segment(t.chat_history, lo.user_segment(t.bank_users, t.segments))


def fallback_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return co.fallback_replies(t.chat_requests, lo.user_segment(t.bank_users, t.segments))


def contexts_of(t: Tables, history: DataFrame | None = None, horizon: int = fo.HORIZON) -> DataFrame:
    """(user_id, context) of every customer, with its forecast over ``horizon`` days."""
    history = t.chat_history if history is None else history
    outlook = outlook_of(t, horizon)
    cust = customers(t.bank_users).select(F.col("id").alias("user_id"))
    seg = lo.user_segment(customers(t.bank_users), t.segments)
    recs = rp.recommendations_of(t, ro.CHAT_TOP_K, outlook)
    return co.assistant_context(cust, seg, outlook.select("user_id", "summary"), recs,
                                co.chat_transcript(history))


def assistant_context(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    return contexts_of(Tables(spark, tables_dir), horizon=horizon)


def assistant_prompts(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    """Prompt per non-blank request of a customer; contexts only for the senders."""
    t = Tables(spark, tables_dir)
    view = t.restricted_to(co.answerable(t.chat_requests).select("user_id"))
    cust = customers(view.bank_users).select(F.col("id").alias("user_id"))
    return co.assistant_prompts(t.chat_requests, cust, contexts_of(view, horizon=horizon))


def replies_of(t: Tables, generate: co.ReplyFn | None = None, history: DataFrame | None = None,
               horizon: int = fo.HORIZON) -> DataFrame:
    """(request_id, user_id, message, prompt, reply, used_fallback) of answered requests.

    Contexts (forecast, offers, transcript) are built only for the senders of
    the non-blank requests, so the work follows the requests, not the whole
    customer base.
    """
    senders = co.answerable(t.chat_requests).select("user_id")
    view = t.restricted_to(senders)
    if history is not None:
        history = history.join(senders.distinct(), "user_id", "left_semi")
    cust = customers(view.bank_users).select(F.col("id").alias("user_id"))
    prompts = co.assistant_prompts(t.chat_requests, cust, contexts_of(view, history, horizon))
    fb = co.fallback_replies(t.chat_requests, lo.user_segment(t.bank_users, t.segments))
    return prompts.join(co.generate_replies(prompts, fb, generate), "request_id")


def generate_replies(spark: SparkSession, tables_dir: str, generate: co.ReplyFn | None = None,
                     horizon: int = fo.HORIZON) -> DataFrame:
    """Model reply per prompt, the template reply when the model gives none."""
    return replies_of(Tables(spark, tables_dir), generate, horizon=horizon).select("request_id", "reply", "used_fallback")


def appended_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """All exchanges committed to the store (request_id plus history columns)."""
    folder = f"{store_dir.rstrip('/')}/{CHAT_APPENDS}"
    paths = [f"{folder}/{v}" for v in snapshots.versions(spark, folder)]
    if not paths:
        return spark.createDataFrame([], APPEND_SCHEMA)
    return spark.read.schema(APPEND_SCHEMA).parquet(*paths)


def append_replies(spark: SparkSession, t: Tables, replies: DataFrame, store_dir: str) -> DataFrame:
    """Append answered requests not yet in the store; returns the store rows of these requests."""
    open_store(spark, store_dir, tables_below(spark, t.tables_dir) or t.tables_dir)
    done = appended_rows(spark, store_dir)
    req = t.chat_requests.select(F.col("id").alias("request_id"), "sent_at", F.col("message").alias("raw"))
    todo = (replies.select("request_id", "user_id", "reply").join(done.select("request_id"), "request_id", "left_anti")
            .join(req, "request_id"))
    top = t.chat_history.select("id").unionByName(done.select("id")).agg(F.max("id").alias("m")).collect()[0]["m"]
    base = int(top or 0)
    if todo.limit(1).count():
        numbered = positions(todo, [], ["sent_at", "request_id"], name="pos")
        rows = numbered.select("request_id", (F.lit(base) + F.col("pos")).alias("id"), "user_id",
                               F.col("raw").alias("user_message"), F.col("reply").alias("ai_response"),
                               F.col("sent_at").alias("timestamp"))
        snapshots.write_version(rows, f"{store_dir.rstrip('/')}/{CHAT_APPENDS}")
    return appended_rows(spark, store_dir).join(replies.select("request_id"), "request_id", "left_semi")


def append_chat_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append each answered request and its template reply to the chat history of the store."""
    t = Tables(spark, tables_dir)
    store_dir = store_dir or bank_store(spark, tables_dir)
    cust = customers(t.bank_users).select(F.col("id").alias("user_id"))
    answered = co.answerable(t.chat_requests).join(cust, "user_id", "left_semi")
    fb = co.fallback_replies(t.chat_requests, lo.user_segment(t.bank_users, t.segments))
    replies = answered.select("request_id", "user_id").join(fb.select("request_id", "reply"), "request_id")
    return append_replies(spark, t, replies, store_dir)


def chat_reply_batch(spark: SparkSession, tables_dir: str, generate: co.ReplyFn | None = None,
                     store_dir: str | None = None, horizon: int = fo.HORIZON) -> DataFrame:
    """Answer every request: prompt, model reply or template, history append; one row per request.

    The model reads of each sender's forecast over ``horizon`` days.
    """
    t = Tables(spark, tables_dir)
    store_dir = store_dir or bank_store(spark, tables_dir)
    requests = t.chat_requests
    table = f"{store_dir.rstrip('/')}/replies"
    paths = [f"{table}/{v}" for v in snapshots.versions(spark, table)]
    if paths:  # only ask for what has no stored reply yet
        t.replace("chat_requests", requests.join(spark.read.parquet(*paths).select(F.col("request_id").alias("id")), "id",
                                                 "left_anti"))
    new = replies_of(t, generate, horizon=horizon).select("request_id", "user_id", "reply", "used_fallback")
    paths.append(snapshots.write_version(new, table))
    t.replace("chat_requests", requests)
    replies = spark.read.parquet(*paths)
    append_replies(spark, t, replies, store_dir)
    req = requests.select(F.col("id").alias("request_id"), "user_id", co.intent(F.col("message")).alias("intent"))
    j = req.join(replies.select("request_id", "reply", "used_fallback"), "request_id", "left")
    answered = F.col("reply").isNotNull()
    return j.select("request_id", "user_id", answered.alias("answered"), "intent",
                    F.coalesce("used_fallback", F.lit(False)).alias("used_fallback"), "reply")


def customer_tiles(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    """Dashboard tiles: balance now and in ``horizon`` days, change, recent row count, segment label."""
    t = Tables(spark, tables_dir)
    cust = customers(t.bank_users)
    outlook = outlook_of(t, horizon).select("user_id", "current", "final")
    counts = t.ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    seg = t.segments.select(F.col("id").alias("_sid"), F.col("name").alias("_sname"))
    j = (cust.join(seg, F.col("cluster_id") == F.col("_sid"), "left")
         .select(F.col("id").alias("user_id"), "_sname")
         .join(outlook, "user_id", "left").join(counts, "user_id", "left"))
    cur = F.coalesce("current", F.lit(0.0))
    pred = F.coalesce("final", F.lit(0.0))
    return j.select("user_id", cur.alias("current_balance"), pred.alias("predicted_balance"),
                    (pred - cur).alias("change"),
                    F.least(F.coalesce("n", F.lit(0)), F.lit(100)).cast("int").alias("recent_count"),
                    F.coalesce("_sname", F.lit("Analyzing...")).alias("segment_label"))


def user_context(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 horizon: int = fo.HORIZON) -> DataFrame:
    """One context document per customer, also written as JSON lines under ``out_dir``."""
    t = Tables(spark, tables_dir)
    cust = customers(t.bank_users)
    profile = cust.select(F.col("id").alias("user_id"),
                          F.struct("id", "username", "email", "full_name", "role", "cluster_id").alias("user"))
    seg = lo.user_segment(cust, t.segments).select(
        F.col("id").alias("user_id"), F.struct("segment_name", "segment_description").alias("segment"))
    txns = (lo.newest_rows(t.ledger, 100).groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.struct(F.col("date"), F.col("id")).alias("k"),
                F.struct("id", "date", "category", "debit", "credit", "balance").alias("t"))), asc=False).alias("a"))
            .select("user_id", F.transform("a", lambda x: x["t"]).alias("transactions")))
    outlook = outlook_of(t, horizon)
    elig = fo.series_eligibility(t.bank_users, t.ledger)
    payload = fo.forecast_payload(t.bank_users, elig, outlook).select(
        "user_id", F.struct("dates", "values", "current_balance", "predicted_balance", "trend", "summary",
                            "error").alias("forecast"))
    recs = (rp.recommendations_of(t, ro.TOP_K, outlook).groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "product_id", "name", "category", "score"))).alias("r"))
            .select("user_id", F.transform("r", lambda x: F.struct(x["product_id"].alias("product_id"),
                                                                   x["name"].alias("name"),
                                                                   x["category"].alias("category"),
                                                                   x["score"].alias("score"))).alias("recommendations")))
    empty_txn = F.array().cast("array<struct<id:bigint,date:timestamp_ntz,category:string,debit:double,"
                               "credit:double,balance:double>>")
    empty_rec = F.array().cast("array<struct<product_id:bigint,name:string,category:string,score:double>>")
    doc = (profile.join(seg, "user_id", "left").join(txns, "user_id", "left").join(payload, "user_id", "left")
           .join(recs, "user_id", "left")
           .select("user_id", "user", "segment", F.coalesce("transactions", empty_txn).alias("transactions"),
                   "forecast", F.coalesce("recommendations", empty_rec).alias("recommendations")))
    out_dir = out_dir or run_dir(spark, "user_context")
    doc.write.option("timestampNTZFormat", JSON_TIME).json(out_dir)
    return spark.read.schema(doc.schema).option("timestampNTZFormat", JSON_TIME).json(out_dir)


def user_context_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      horizon: int = fo.HORIZON) -> DataFrame:
    """The written context documents read back, one column per field."""
    return user_context(spark, tables_dir, out_dir, horizon).select(
        "user_id", "user.username", "user.email", "user.full_name", "user.role", "user.cluster_id",
        "segment.segment_name", "segment.segment_description", "transactions", "forecast.dates", "forecast.values",
        "forecast.current_balance", "forecast.predicted_balance", "forecast.trend", "forecast.summary",
        "forecast.error", "recommendations")
