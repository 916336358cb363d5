"""One ledger and one chat history: what a job stores, every later job sees."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import conversation, daily
from ledgerlens.sources import Tables
from ledgerlens.sources.stores import open_store

HEADER = "date,category,debit,credit,balance"


@pytest.fixture
def bank(spark, tmp_path):
    """A bank made up for the test: five customers, one with a loaded and one with a waiting statement."""
    noon = dt.datetime(2024, 5, 1, 12)
    ledger = [(100 + 20 * u + d, u, noon + dt.timedelta(days=d), "Market", 10.0 * u, 0.0, 900.0 - d, None, "cat.csv" if u == 3 else None, noon)
              for u in (1, 3, 4, 5) for d in range(16 if u != 3 else 1)]
    lines = [("bob.csv", 1, HEADER), ("bob.csv", 2, "2024-05-02,Phone,5,,95"), ("bob.csv", 3, "2024-05-02,Phone,,1,96"),
             ("ann.csv", 1, HEADER), ("ann.csv", 2, "soon,Phone,5,,95"), ("cat.csv", 1, HEADER),
             ("cat.csv", 2, "2024-05-01 12:00:00,Market,30,,900")]
    names = ["ann", "bob", "cat", "dan", "eve"]
    tables = {
        "bank_users": ([(i, n, f"{n}@x.test", n, "customer", None, None) for i, n in enumerate(names, 1)],
                       "id BIGINT, username STRING, email STRING, full_name STRING, role STRING, cluster_id INT, "
                       "created_at TIMESTAMP_NTZ"),
        "ledger": (ledger, "id BIGINT, user_id BIGINT, date TIMESTAMP_NTZ, category STRING, debit DOUBLE, credit DOUBLE, "
                           "balance DOUBLE, description STRING, source_file STRING, loaded_at TIMESTAMP_NTZ"),
        "statement_lines": (lines, "file_name STRING, line_no INT, line STRING"),
        "segments": ([(0, "Frugal Savers", None)], "id INT, name STRING, description STRING"),
        "bank_products": ([(7, "Plain card", "card", "A card", "credit", None, None, None, None)],
                          "id BIGINT, name STRING, category STRING, description STRING, tags STRING, interest_rate DOUBLE, "
                          "fees DOUBLE, min_balance DOUBLE, target_cluster STRING"),
        "chat_history": ([(9, 1, "hello", "hi", noon)],
                         "id BIGINT, user_id BIGINT, user_message STRING, ai_response STRING, timestamp TIMESTAMP_NTZ"),
        "chat_requests": ([(1, 1, noon + dt.timedelta(days=300), "my loan"), (2, 2, noon, "  "), (3, 77, noon, "who?"),
                           (4, 2, noon + dt.timedelta(days=301), "save")],
                          "id BIGINT, user_id BIGINT, sent_at TIMESTAMP_NTZ, message STRING"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    return f"{tmp_path}/tables", f"{tmp_path}/store"


def test_both_chat_jobs_share_one_history(spark, bank):
    tables, store = bank
    first = conversation.append_chat_history(spark, tables, store)
    assert sorted((r.request_id, r.id) for r in first.collect()) == [(1, 10), (4, 11)]
    conversation.chat_reply_batch(spark, tables, None, store)
    history = Tables(spark, store).chat_history
    assert sorted(r.id for r in history.collect()) == [9, 10, 11]
    assert conversation.recent_chats(spark, store).count() == 3 and conversation.recent_chats(spark, tables).count() == 1


def test_a_day_and_its_repetition(spark, bank):
    tables, store = bank
    def reply(prompts):  # a stand-in for a model, made up for the test
        return prompts.map(lambda p: "noted")

    days = [{r.user_id: tuple(r)[1:] for r in daily.daily_cycle(spark, tables, store, reply).collect()} for _ in range(2)]
    without_segment = [{u: (*r[:2], *r[3:]) for u, r in day.items()} for day in days]
    asked = dt.datetime(2025, 2, 25, 12)
    assert without_segment[0] == without_segment[1] == {
        1: (16, 885.0, 2, asked), 2: (2, 96.0, 1, asked + dt.timedelta(days=1)), 3: (1, 900.0, 0, None),
        4: (16, 885.0, 0, None), 5: (16, 885.0, 0, None)}
    t = Tables(spark, store)
    assert t.bank_users.filter("cluster_id IS NULL").count() == 0 and t.segments.count() == 4
    assert t.chat_history.filter("ai_response = 'noted'").count() == 2
    assert spark.read.parquet(f"{tables}/bank_users.parquet").filter("cluster_id IS NULL").count() == 5


def test_opening_a_store_again_keeps_its_tables(spark, bank):
    tables, store = bank
    assert open_store(spark, store, tables) == open_store(spark, store, "elsewhere") == store
    assert Tables(spark, store).ledger.select(F.count(F.lit(1))).first()[0] == 49
