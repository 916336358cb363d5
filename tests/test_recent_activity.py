"""The newest rows of every user from two streams, with late rows and a stop in between. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from ledgerlens.operators.ledger import recent_transactions
from ledgerlens.streaming import recent

LEDGER = "id BIGINT, user_id BIGINT, date TIMESTAMP_NTZ, category STRING, debit DOUBLE, credit DOUBLE, balance DOUBLE"
CHATS = "id BIGINT, user_id BIGINT, user_message STRING, ai_response STRING, timestamp TIMESTAMP_NTZ"


def test_users_of_one_shard_keep_lists_of_their_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recent, "SHARDS", 1)
    day = dt.datetime(2024, 1, 1)
    ledger = [(i, user, day + dt.timedelta(hours=i), "x", None, None, 1.0) for i, user in enumerate([1, 2, None] * 2)]
    frames = {"ledger": spark.createDataFrame(ledger, LEDGER), "chats": spark.createDataFrame([(7, -3, "q", "a", None)], CHATS)}
    streams = []
    for name, rows in frames.items():
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        streams.append(spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/{name}"))
    emitted = recent.newest_rows_stream(*streams)
    assert "shard" not in emitted.columns
    recent.start_recent_activity(*streams, f"{tmp_path}/sink", f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
    got = {tuple(r)[:4] for r in recent.read_recent_activity(spark, f"{tmp_path}/sink").collect()}
    assert got == {("ledger", 3, 1, 1), ("ledger", 0, 1, 2), ("ledger", 4, 2, 1), ("ledger", 1, 2, 2), ("ledger", 5, None, 1),
                   ("ledger", 2, None, 2), ("chat", 7, -3, 1)}


def test_late_and_equal_rows_in_a_full_list():
    rows = np.array([[1, 5, 1, 0], [1, 4, 1, 0], [1, 4, 1, 1], [2, recent._NO_TIME, 9, 1], [2, 3, 9, 1]])
    assert recent.newest_of_each(rows, 2).tolist() == [[1, 5, 1, 0], [1, 4, 1, 0], [2, 3, 9, 1], [2, recent._NO_TIME, 9, 1]]
    assert recent.newest_of_each(rows[:0], 2).shape == (0, 4)
