"""Segmentation features on a small hand-worked ledger."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import features as fe
from ledgerlens.operators import portfolio as po

USERS = "id BIGINT, username STRING, email STRING, role STRING, full_name STRING, created_at TIMESTAMP_NTZ, cluster_id INT"
LEDGER = ("id BIGINT, user_id BIGINT, date TIMESTAMP_NTZ, category STRING, debit DOUBLE, credit DOUBLE, "
          "balance DOUBLE, description STRING, source_file STRING, loaded_at TIMESTAMP_NTZ")


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def small(spark):
    users = spark.createDataFrame([
        (1, "ann", "a@x", "customer", "Ann", None, None),
        (2, "bob", "b@x", "customer", "Bob", None, 1),        # no ledger rows
        (3, "adm", "c@x", "admin", "Adm", None, None),        # not a customer
        (4, "ann", "d@x", "Customer", "Ann2", None, None),    # role differs in case
    ], USERS)
    rows = [
        (1, 1, ts("2024-01-05 09:00"), "Salary", 0.0, 1000.0, 1200.0),
        (2, 1, ts("2024-01-05 09:00"), "Market", 100.0, 0.0, 1100.0),
        (3, 1, ts("2024-01-06 12:00"), "Coffe", 50.0, 0.0, 1050.0),
        (4, 1, ts("2024-01-11 18:00"), "Rent", 350.0, 0.0, 700.0),
        (5, 3, ts("2024-01-02 10:00"), "market", None, None, 10.0),  # admin, NULL amounts
    ]
    ledger = spark.createDataFrame([r + (None, None, ts("2024-02-01 00:00")) for r in rows], LEDGER)
    return users, ledger


def test_hand_worked_features(small):
    users, ledger = small
    out = {r["user_id"]: r for r in fe.customer_features(users, ledger, dt.datetime(2024, 1, 13, 8, 0)).collect()}
    assert set(out) == {1, 2}
    a = out[1]
    assert a["recency"] == 1  # 38 hours, not two calendar midnights
    assert a["frequency"] == 4 and a["monetary"] == 500.0 and a["avg_transaction"] == 125.0
    assert a["balance_std"] == pytest.approx(217.4665, abs=1e-4)
    assert a["weekday_ratio"] == pytest.approx(0.9)
    assert a["spending_market"] == pytest.approx(0.2) and a["spending_coffe"] == pytest.approx(0.1)
    assert a["spending_phone"] == 0.0
    b = out[2]
    assert (b["recency"], b["frequency"], b["monetary"], b["weekday_ratio"]) == (365, 0, 0.0, 0.5)


def test_negative_recency_and_null_debit(small):
    _, ledger = small
    r = {x["user_id"]: x for x in fe.rfm_features(ledger, dt.datetime(2024, 1, 1, 0, 0)).collect()}
    assert r[1]["recency"] == -11  # the last row lies after as_of
    assert r[3]["monetary"] == 0.0  # a NULL debit counts as 0
    w = {x["user_id"]: x["weekday_ratio"] for x in fe.weekday_ratio(ledger).collect()}
    assert w[3] == 0.5


def test_portfolio_balances(small):
    _, ledger = small
    t = po.ledger_totals(ledger, latest=True).collect()[0]
    assert t["total_balance"] == 1210.0  # sum of per-user maxima (1200 + 10)
    assert t["total_latest_balance"] == 710.0  # 700 + 10
    assert t["total_transactions"] == 5


def test_scaler_uses_population_deviation(spark):
    feats = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 1, 4, 6])], "user_id BIGINT, recency DOUBLE")
    for name in fe.FEATURE_NAMES[1:]:
        feats = feats.withColumn(name, feats["recency"] * 0 + 3.0)
    scaler = {r["feature"]: r for r in fe.scaler_stats(feats).collect()}
    assert scaler["recency"]["scale"] == pytest.approx(2.384848, abs=1e-6)
    assert scaler["frequency"]["scale"] == 1.0  # a constant feature keeps scale 1
    z = fe.standardize_features(feats).filter("feature = 'recency'").collect()
    assert sum(r["z"] for r in z) == pytest.approx(0.0, abs=1e-12)
