"""Balance series, smoothing fits, trends, alerts and summaries."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecasting as fo

LEDGER = "id BIGINT, user_id BIGINT, date TIMESTAMP_NTZ, balance DOUBLE"


def scalar_fit(y):
    """Direct transcription of the model text, one parameter triple at a time."""
    n = len(y)
    if n >= 14:
        l0 = sum(y[:7]) / 7
        b0 = (sum(y[7:14]) / 7 - l0) / 7
        s0 = [v - l0 for v in y[:7]]
        grid = [(a, b, g) for a in fo.ALPHAS for b in fo.BETAS for g in fo.GAMMAS if a + g <= 1]
    else:
        b0 = (y[-1] - y[0]) / (n - 1)
        l0 = y[0] - b0
        s0 = [0.0] * 7
        grid = [(a, b, 0.0) for a in fo.ALPHAS for b in fo.BETAS]
    best = None
    for a, bt, g in grid:
        lv, sl, s, sse = l0, b0, list(s0), 0.0
        for v in y:
            e = v - lv - sl - s[0]
            lv += sl + a * e
            sl += a * bt * e
            s = s[1:] + [s[0] + g * e]
            sse += e * e
        cand = (sse, a, bt, g, lv, sl, s)
        if best is None or cand[:4] < best[:4]:
            best = cand
    return best


def test_vectorised_fit_equals_scalar_fit():
    rng = np.random.default_rng(7)
    ys = [list(rng.normal(1000, 50, n).cumsum()) for n in (7, 9, 13, 14, 20, 45)]
    fits = fo.fit_series_batch(ys, np.array([len(y) for y in ys]))
    for y, f in zip(ys, fits):
        s = scalar_fit(y)
        assert (f["alpha"], f["beta"], f["gamma"]) == s[1:4]
        assert f["sse"] == pytest.approx(s[0], rel=1e-12, abs=1e-9)
        assert f["level"] == pytest.approx(s[4], rel=1e-12)
        assert f["season"] == pytest.approx(s[6], rel=1e-12, abs=1e-9)


def _ledger(spark, days_balances, user=1):
    rows = [(i + 1, user, dt.datetime(2024, 3, 1) + dt.timedelta(days=d, hours=9), b)
            for i, (d, b) in enumerate(days_balances)]
    return spark.createDataFrame(rows, LEDGER)


def test_fill_has_no_gaps_and_uses_last_row_of_day(spark):
    led = _ledger(spark, [(0, 100.0), (0, 90.0), (3, 50.0)])
    led = led.union(spark.createDataFrame([(9, 1, dt.datetime(2024, 3, 1, 8, 0), 5.0)], LEDGER))  # earlier time
    rows = fo.daily_balance_filled(led).orderBy("day").collect()
    assert [r["balance"] for r in rows] == [90.0, 90.0, 90.0, 50.0]
    assert [r["filled"] for r in rows] == [False, True, True, False]


def test_constant_and_weekly_series_are_forecast_exactly(spark):
    weekly = [100.0, 120.0, 90.0, 110.0, 130.0, 80.0, 95.0]
    led = _ledger(spark, [(d, 500.0) for d in range(20)], user=1).union(
        _ledger(spark, [(d, 1000.0 + weekly[d % 7]) for d in range(28)], user=2).withColumn("id", F.col("id") + 100))
    series = fo.balance_series(fo.daily_balance_filled(led))
    fc = {r["user_id"]: r for r in fo.fit_and_forecast(series).collect()}
    assert fc[1]["values"] == pytest.approx([500.0] * 30)
    assert fc[2]["values"][:7] == pytest.approx([1000.0 + weekly[(28 + h) % 7] for h in range(7)], abs=1e-9)


def test_trend_alerts_and_summaries(spark):
    rows = [(1, 1200.0, [1000.0, 900.0, 400.0]), (2, 1200.0, [1100.0, 999.0, 500.0]),
            (3, 2000.0, [2000.0, 2000.0, 2000.0]), (4, 0.0, [100.0, 200.0, 300.0]),
            (5, -100.0, [-50.0, 0.0, 100.0])]
    fc = spark.createDataFrame([(u, dt.date(2024, 5, 1), c, v) for u, c, v in rows],
                               "user_id BIGINT, base_day DATE, current DOUBLE, values ARRAY<DOUBLE>")
    out = {r["user_id"]: r for r in fo.forecast_outlook(fc, horizon=3).collect()}
    assert out[1]["outcome"] == "critical" and (out[1]["low_step"], out[1]["critical_step"]) == (2, 3)
    assert out[2]["outcome"] == "low" and (out[2]["low_step"], out[2]["critical_step"]) == (2, None)
    assert out[3]["trend"] == "decreasing" and out[3]["outcome"] == "stable"
    assert out[4]["trend"] == "increasing" and out[4]["pct_change"] == 0.0
    assert out[5]["pct_change"] == pytest.approx(-200.0)
    for r in out.values():
        s = r["summary"]
        assert r["trend"] in s and "3 days" in s
        if r["trend"] == "increasing":
            assert not any(w in s.lower() for w in ("decreasing", "drop", "low", "warning"))
    assert "800.00" in out[1]["summary"] and "66.7" in out[1]["summary"]
    assert out[1]["low_day"] == dt.date(2024, 5, 3)


def test_stale_models_are_redated_not_refitted(spark):
    old = _ledger(spark, [(d, 500.0 + d) for d in range(20)])
    new = old.union(_ledger(spark, [(d, 900.0) for d in range(20, 25)]).withColumn("id", F.col("id") + 100))
    models = fo.model_table(fo.fit_and_forecast(fo.balance_series(fo.daily_balance_filled(old))))
    fresh_from_old = fo.fit_and_forecast(fo.balance_series(fo.daily_balance_filled(old))).collect()[0]
    rows = fo.forecast_rows(fo.forecasts_from_models(
        models, fo.balance_series(fo.daily_balance_filled(new)))).orderBy("step").collect()
    assert {r["model_age_days"] for r in rows} == {5}
    assert rows[0]["day"] == dt.date(2024, 3, 26)  # the day after the newest ledger day
    assert [r["value"] for r in rows] == pytest.approx(fresh_from_old["values"])


def test_large_batches_are_fitted_in_pieces():
    n = 2 * fo.FIT_ROWS + 3
    ys = list(np.random.default_rng(4).normal(size=(n, 20)))
    batch = pd.DataFrame({"user_id": range(n), "y": ys, "n": 20, "last_day": None, "current": 0.0})
    pieces = list(fo._fit_partition([batch]))
    assert [len(p) for p in pieces] == [fo.FIT_ROWS, fo.FIT_ROWS, 3]
    fits = pd.concat(pieces)
    assert fits["user_id"].tolist() == list(range(n))
    assert fits["sse"].tolist() == [f["sse"] for f in fo.fit_series_batch(ys, np.full(n, 20))]
