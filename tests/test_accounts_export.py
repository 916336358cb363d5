"""Merged accounts, exported statements and chosen forecast models, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import accounts as ao
from ledgerlens.operators import export as xo
from ledgerlens.operators import forecasting as fo
from ledgerlens.plans import accounts

LEDGER = "id BIGINT, user_id BIGINT, date TIMESTAMP_NTZ, category STRING, debit DOUBLE, credit DOUBLE, balance DOUBLE"
DAY = dt.datetime(2024, 1, 31, 23, 59, 59, 999999)


def test_accounts_of_one_person_are_merged(spark, tmp_path):
    users = [(5, "Ann ", "a@x.test", "customer"), (2, "ann", "b@x.test", "customer"), (9, "zoe", " B@X.test ", "customer"),
             (4, "b@x.test", "c@x.test", "customer"), (1, "ann", "a@x.test", "admin"), (7, " ", "", "customer"), (8, "", "  ", "customer")]
    spark.createDataFrame(users, "id BIGINT, username STRING, email STRING, role STRING").write.parquet(f"{tmp_path}/in/bank_users.parquet")
    for name, owners in (("ledger", [5, 5, 9, 1, 77, 7]), ("chat_history", [2, 9])):
        spark.createDataFrame(list(enumerate(owners)), "id BIGINT, user_id BIGINT").write.parquet(f"{tmp_path}/in/{name}.parquet")
    got = accounts.account_merge(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert sorted(map(tuple, got)) == [(2, 2, 3, 3, 2), (4, 4, 1, 0, 0), (5, 2, 3, 3, 2), (7, 7, 1, 1, 0), (8, 8, 1, 0, 0), (9, 2, 3, 3, 2)]
    read = lambda name, column: sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/out/{name}.parquet").select(column).collect())
    assert read("bank_users", "id") == [1, 2, 4, 7, 8]
    assert read("ledger", "user_id") == [1, 2, 2, 2, 7, 77] and read("chat_history", "user_id") == [2, 2]
    assert ao.persons(spark.read.parquet(f"{tmp_path}/out/bank_users.parquet")).filter("user_id <> person_id").count() == 0


def test_amounts_read_back_as_the_same_double(spark):
    rng = np.random.default_rng(0)
    values = [0.0, 1e7, 123456789.125, 1.5e-5, -2.5e-7, 1e22, 1.7976931348623157e308, 5e-324, -1234567.891, 9007199254740993.0]
    values += [v for v in np.frombuffer(rng.bytes(8 * 500), "<f8").tolist() if np.isfinite(v)]
    rows = spark.createDataFrame([(v,) for v in values], "v DOUBLE").select("v", xo.plain_number(F.col("v")).alias("text")).collect()
    assert all(set(r.text) <= set("-.0123456789") and struct.pack("d", float(r.text)) == struct.pack("d", r.v) for r in rows)


def test_statement_text_is_made_after_sorting(spark):
    rows = xo.statement_rows(spark.createDataFrame([(3, 1, DAY, "Market", 1e8, None, 2.5)], LEDGER))
    plan = xo.with_text(rows.repartitionByRange("month", "file_name", "line_no"))._jdf.queryExecution().optimizedPlan().toString()
    text, ranges = plan.split("RepartitionByExpression")
    assert "regexp" in text and "regexp" not in ranges


def test_the_better_model_serves_the_forecast(spark):
    jump = [100.0] * 9 + [400.0]  # smoothing follows the jump upwards, the balance stays
    series = {1: jump + [400.0] * 30, 2: [10.0 * d for d in range(40)], 3: [5.0] * 40, 4: [float(d) for d in range(36)]}
    frame = spark.createDataFrame([(u, y, len(y), dt.date(2024, 12, 31)) for u, y in series.items()],
                                  "user_id BIGINT, y ARRAY<DOUBLE>, n INT, last_day DATE")
    got = {r.user_id: r for r in fo.select_models(frame).collect()}
    assert {u: r.model for u, r in got.items()} == {1: "unchanged", 2: "smoothing", 3: "smoothing", 4: "smoothing"}
    assert got[1].unchanged_error == 0 and (got[1].level, got[1].slope, set(got[1].season)) == (400.0, 0.0, {0.0})
    assert got[2].unchanged_error == pytest.approx(155.0) and got[2].smoothing_error == pytest.approx(0, abs=1e-9)
    assert got[3].smoothing_error == got[3].unchanged_error == 0 and got[4].smoothing_error is None
