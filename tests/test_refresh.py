"""Jobs over a small bank made up for these tests: two customers, a month of ledger rows, a folder of statements."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ledgerlens.operators import features as fe
from ledgerlens.operators import forecasting as fo
from ledgerlens.operators import recommend as ro
from ledgerlens.plans import conversation
from ledgerlens.sources import Tables

LEDGER = ("id BIGINT, user_id BIGINT, date TIMESTAMP_NTZ, category STRING, debit DOUBLE, credit DOUBLE, balance DOUBLE, "
          "description STRING, source_file STRING, loaded_at TIMESTAMP_NTZ")
BIG_ID = 9_007_199_254_740_993  # not a whole number in double precision
ODD_TEXT = ' Zoë "Z"\nLine, two '


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bank"))
    noon = dt.datetime(2024, 3, 1, 12, 0, 0, 123456)
    tables = {
        "bank_users": ([(1, "ann", "a@x.test", ODD_TEXT, "customer", None, None), (2, "bob", "b@x.test", "", "customer", 0, None),
                        (3, "root", "r@x.test", None, "admin", None, None)],
                       "id BIGINT, username STRING, email STRING, full_name STRING, role STRING, cluster_id INT, "
                       "created_at TIMESTAMP_NTZ"),
        "ledger": ([(BIG_ID + d, 1, noon + dt.timedelta(days=d), "Market", 10.0, 0.0, 2000.0 - 10 * d, None, None, noon)
                    for d in range(20)], LEDGER),
        "segments": ([(0, "Frugal Savers", None)], "id INT, name STRING, description STRING"),
        "bank_products": ([(7, "Plain card", "card", "A card", "credit", None, None, None, None)],
                          "id BIGINT, name STRING, category STRING, description STRING, tags STRING, interest_rate DOUBLE, "
                          "fees DOUBLE, min_balance DOUBLE, target_cluster STRING"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_written_context_documents_lose_nothing(spark, bank):
    spark.createDataFrame([], "id BIGINT, user_id BIGINT").write.mode("ignore").parquet(f"{bank}/chat_history.parquet")
    docs = {r["user_id"]: r for r in conversation.user_context_json(spark, bank).collect()}
    ann, bob = docs[1], docs[2]
    assert ann["full_name"] == ODD_TEXT and bob["full_name"] == "" and ann["cluster_id"] is None
    assert ann["transactions"][0]["id"] == BIG_ID + 19
    assert ann["transactions"][0]["date"] == dt.datetime(2024, 3, 20, 12, 0, 0, 123456)
    assert len(ann["dates"]) == 30 and ann["error"] is None
    assert bob["transactions"] == [] and bob["dates"] is None and bob["error"] == "no_transactions"
    assert [r["product_id"] for r in bob["recommendations"]] == [7]


def test_alert_backtest_ignores_held_out_balances_when_predicting(spark):
    # Ten days to fit on: a short series is fitted by its trend alone, which meets a straight line exactly.
    falling = [1800.0 - 40.0 * d for d in range(40)]
    series = {1: falling, 2: falling[:10] + [5000.0] * 30, 3: [3000.0] * 39 + [900.0], 4: [3000.0] * 36}
    rows = spark.createDataFrame([(u, y, len(y), dt.date(2024, 12, 31)) for u, y in series.items()],
                                 "user_id BIGINT, y ARRAY<DOUBLE>, n INT, last_day DATE")
    found = {(r["user_id"], r["level"]): tuple(r)[2:] for r in fo.alert_backtest(rows).collect()}
    low = dt.date(2024, 12, 13)  # 18 days before the last: 1800 - 40 * 21 = 960
    critical = dt.date(2024, 12, 25)  # 6 days before the last: 1800 - 40 * 33 = 480
    assert found == {(1, "low"): (low, low, "hit"), (1, "critical"): (critical, critical, "hit"),
                     (2, "low"): (low, None, "false_alarm"), (2, "critical"): (critical, None, "false_alarm"),
                     (3, "low"): (None, dt.date(2024, 12, 31), "missed"), (3, "critical"): (None, None, "quiet")}


def test_messages_and_products_share_the_callers_encoder(spark, bank):
    messages = spark.createDataFrame([(1, "ccc"), (2, "  "), (3, "CCC ")], "id BIGINT, message STRING")
    products = spark.createDataFrame([(5, "a", "", "", None), (4, "c", "", "", None), (6, "c", "", "", None)],
                                     "id BIGINT, name STRING, category STRING, description STRING, tags STRING")

    def letters(texts):
        return np.array([[t.lower().count("a"), t.lower().count("c")] for t in texts])
    rows = ro.message_search(messages, products, 2, letters, 2).orderBy("request_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 4, 1.0), (1, 2, 6, 1.0), (3, 1, 4, 1.0), (3, 2, 6, 1.0)]


def test_features_at_a_time_are_those_of_the_rows_before_it(spark, bank):
    t = Tables(spark, bank)
    times = [dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 10)]
    rows = fe.customer_features_at(t.bank_users, t.ledger, times)
    for time in times:
        want = fe.customer_features(t.bank_users, t.ledger.filter(f"date < TIMESTAMP_NTZ '{time}'"), time)
        got = rows.filter(f"as_of = TIMESTAMP_NTZ '{time}'").drop("as_of")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
