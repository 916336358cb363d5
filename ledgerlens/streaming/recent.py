"""Every user's newest ledger rows and chat exchanges, kept up to date as both arrive.

The state of a user is the list of rows it would be shown, at most
``TRANSACTIONS`` or ``EXCHANGES`` long, so it never grows with the history. A row
that arrives late takes the place its own time gives it; one older than a full
list changes nothing. State lives in RocksDB, which keeps it on disk.

Users are dealt into ``SHARDS`` groups. Each group's lists are read, merged with
the new rows and stored together, so a batch costs a few array operations per
group instead of several calls per user.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from ledgerlens.functions.common import ntz_micros
from ledgerlens.operators.conversation import HISTORY_N as EXCHANGES
from ledgerlens.streaming.jobs import latest_per_key, start_sink

TRANSACTIONS = 100
SHARDS = 2048

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Stands for a missing time, which counts as older than any other.
_NO_TIME = -2 ** 63


def newest_of_each(rows: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` newest of each user's rows (user_id, at, id, is_new), by user and newest first.

    Of equal rows those that are not new come first.
    """
    rows = rows[np.lexsort((rows[:, 3], ~rows[:, 2], ~rows[:, 1], rows[:, 0]))]
    starts = np.flatnonzero(np.diff(rows[:, 0], prepend=~rows[:1, 0]))
    place = np.arange(len(rows)) - np.repeat(starts, np.diff(starts, append=len(rows)))
    return rows[place < most]


class NewestRows(StatefulProcessor):
    """Keeps the newest rows of a shard's users; emits a user's whole list whenever it changes."""

    def init(self, handle) -> None:
        self.kept = handle.getValueState("kept", "rows BINARY")

    def handleInputRows(self, key, rows, timerValues):
        source, shard = key
        stored = self.kept.get()
        now = np.frombuffer(stored[0] if stored else b"", np.int64).reshape(-1, 3)
        now = np.column_stack([now, np.zeros(len(now), np.int64)])
        for batch in rows:
            more = np.column_stack([batch[c].to_numpy(np.int64) for c in ("user_id", "at", "id")] + [np.ones(len(batch), np.int64)])
            now = newest_of_each(np.concatenate([now, more]), int(batch["most"].iloc[0]))
        if now[:, 3].any():
            self.kept.update((now[:, :3].tobytes(),))
            changed = now[np.isin(now[:, 0], now[now[:, 3] == 1, 0])]
            users, starts = np.unique(changed[:, 0], return_index=True)
            yield pd.DataFrame({"source": source, "user_id": pd.array(users if shard >= 0 else [None] * len(users), "Int64"),
                                "ids": np.split(changed[:, 2], starts[1:]), "times": np.split(changed[:, 1], starts[1:])})

    def close(self) -> None:
        pass


def newest_rows_stream(ledger: DataFrame, chats: DataFrame) -> DataFrame:
    """(source, user_id, ids, times) of each user whose newest rows changed, newest first."""
    shard = F.when(F.col("user_id").isNull(), -1).otherwise(F.pmod(F.xxhash64("user_id"), F.lit(SHARDS))).cast("int")

    def arriving(rows, source, time, most):
        return rows.select(F.lit(source).alias("source"), shard.alias("shard"), F.coalesce("user_id", F.lit(0)).cast("long").alias("user_id"), "id",
                           F.coalesce(ntz_micros(F.col(time)), F.lit(_NO_TIME)).alias("at"), F.lit(most).alias("most"))
    both = arriving(ledger, "ledger", "date", TRANSACTIONS).unionByName(arriving(chats, "chat", "timestamp", EXCHANGES))
    return both.groupBy("source", "shard").transformWithStateInPandas(
        NewestRows(), "source STRING, user_id BIGINT, ids ARRAY<BIGINT>, times ARRAY<BIGINT>", "Update", "None")


def start_recent_activity(ledger: DataFrame, chats: DataFrame, sink_dir: str, checkpoint_dir: str,
                          available_now: bool = False) -> StreamingQuery:
    """Follow streams of ``ledger`` and ``chat_history`` rows in any order of arrival."""
    conf = ledger.sparkSession.conf
    before = conf.get(_PROVIDER, None)
    conf.set(_PROVIDER, _ROCKSDB)  # a query keeps the settings it was started with
    try:
        return start_sink(newest_rows_stream(ledger, chats), sink_dir, checkpoint_dir, "update", available_now)
    finally:
        conf.unset(_PROVIDER) if before is None else conf.set(_PROVIDER, before)


def read_recent_activity(spark: SparkSession, sink_dir: str) -> DataFrame:
    """(source, id, user_id, rank, happened_at): the newest rows of every user, rank 1 first."""
    rows = latest_per_key(spark, sink_dir, ["source", "user_id"]).select(
        "source", "user_id", F.posexplode(F.arrays_zip("ids", "times")).alias("n", "r"))
    time = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST(r.times AS DECIMAL(26, 0)) / 1000000)")
    return rows.select("source", F.col("r.ids").alias("id"), "user_id", (F.col("n") + 1).cast("int").alias("rank"),
                       F.when(F.col("r.times") != _NO_TIME, time).alias("happened_at"))


# The processor runs inside Spark tasks; ship it by value so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
