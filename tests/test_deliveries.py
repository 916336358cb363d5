"""Features and forecasts carried on from delivery to delivery equal those of a full computation."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import continued_fits as cf
from ledgerlens.operators import forecasting as fo
from ledgerlens.operators.features import customer_features
from ledgerlens.operators.profiles import merge_states, profile_of, profile_states
from ledgerlens.plans import deliveries

LEDGER = ("id BIGINT, user_id BIGINT, date TIMESTAMP_NTZ, category STRING, debit DOUBLE, credit DOUBLE, balance DOUBLE, "
          "loaded_at TIMESTAMP_NTZ")


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.floats(-1e4, 1e4), min_size=1, max_size=70), st.lists(st.integers(0, 70), max_size=4), st.integers(0, 20))
def test_any_split_of_a_series_gives_the_full_fit(balances, cuts, lag):
    grid, settled = None, 0
    for end in sorted({min(c, len(balances)) for c in cuts if c} | {len(balances)}):
        models, grids, days = cf.continue_fits([grid], np.array([settled]), [balances[settled:end]], lag)
        want = fo.fit_series_batch([balances[:end]], np.array([end])) if end >= fo.MIN_DAYS else [None]
        assert models == want
        grid, settled = grids[0], int(days[0])
        assert settled == (end - lag if end - lag >= fo.SEASONAL_DAYS else 0)


def test_merged_profiles_match_one_scan(spark, sf_dir):
    ledger = spark.read.parquet(f"{sf_dir}/ledger.parquet")
    parts = profile_states(ledger.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(7))), "part").drop("part")
    merged = profile_of(merge_states(parts)).select("user_id", F.col("balance_sd").alias("sd"), F.col("avg_debit").alias("mean"))
    whole = ledger.groupBy("user_id").agg(F.stddev_samp("balance").alias("want_sd"), F.avg("debit").alias("want_mean"))
    off = lambda a, b: ~F.col(a).eqNullSafe(F.col(b)) & F.coalesce(F.abs(F.col(a) - F.col(b)) > 1e-9 * F.abs(F.col(b)) + 1e-9, F.lit(True))
    assert merged.join(whole, "user_id").filter(off("sd", "want_sd") | off("mean", "want_mean")).count() == 0
    assert merged.count() == whole.count()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Three deliveries made up for the test: long, short and late series, days with several rows, and a stranger."""
    rng, rows = random.Random(1), []

    def add(user, day, month, n=1):
        for _ in range(n):
            rows.append((len(rows) + 1, user, dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=rng.randint(0, 3)),
                         rng.choice(["Market", "other"]), rng.choice([None, 5.0, 12.5]), 0.0, rng.uniform(0, 3000),
                         dt.datetime(2024, month, 20, 5)))
    for month in (2, 3, 5):
        first = {2: 0, 3: 50, 5: 80}[month]
        for day in range(first, {2: 50, 3: 80, 5: 120}[month]):
            if rng.random() < 0.6:
                add(1, day, month, rng.randint(1, 3))  # a long series
            if day < 13 or 50 <= day < 51:
                add(2, day, month)  # 13 days, then a jump
        add(3, first // 20, month)  # a handful of days
        add(9, first, month)  # no account of this id
    add(1, 4, 5)  # dated long before what was settled
    add(1, 78, 5)  # dated within the open days
    folder = str(tmp_path_factory.mktemp("deliveries"))
    spark.createDataFrame(rows, LEDGER).write.parquet(f"{folder}/ledger.parquet")
    users = [(i, "customer") for i in (1, 2, 3, 4)] + [(5, "admin")]
    spark.createDataFrame(users, "id BIGINT, role STRING").write.parquet(f"{folder}/bank_users.parquet")
    return folder


def test_every_delivery_equals_a_full_computation(spark, tables, tmp_path):
    store = str(tmp_path / "store")
    got = {(r.month.month, r.user_id): r for r in deliveries.delivery_refresh(spark, tables, store).collect()}
    ledger, users = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("ledger", "bank_users"))
    assert set(got) == {(m, u) for m in (2, 3, 5) for u in (1, 2, 3)} - {(5, 2)}
    for month in (2, 3, 5):
        so_far = ledger.filter(F.month("loaded_at") <= month)
        features = {r.user_id: r for r in customer_features(users, so_far).collect()}
        series = {r.user_id: (r.y, r.n) for r in fo.customer_series(users, so_far).collect()}
        new = {r[0]: r[1] for r in so_far.filter(F.month("loaded_at") == month).groupBy("user_id").count().collect()}
        for user in {u for m, u in got if m == month}:
            row, (y, n) = got[month, user], series[user]
            fit = fo.fit_series_batch([y], np.array([n]))[0] if n >= fo.MIN_DAYS else None
            final = fit and fit["level"] + 30.0 * fit["slope"] + fit["season"][29 % 7]
            assert (row.new_rows, row.frequency, row.current_balance) == (new[user], features[user].frequency, y[-1])
            assert row.predicted_balance == (pytest.approx(final, rel=1e-12) if fit else None)
            for name in ("monetary", "avg_transaction", "balance_std", "weekday_ratio"):
                assert row[name] == pytest.approx(features[user][name], rel=1e-9), (month, user, name)
    folders = spark.read.parquet(f"{store}/taken/*").select("folder").distinct().count()
    assert sorted(deliveries.delivery_refresh(spark, tables, store).collect()) == sorted(got.values())
    assert spark.read.parquet(f"{store}/taken/*").select("folder").distinct().count() == folders  # nothing was taken in twice


def test_new_deliveries_are_summed_up_in_one_reading_of_the_ledger(spark, tables, tmp_path, monkeypatch):
    read = []
    for module, name in ((deliveries, "profile_states"), (cf, "closing_states")):
        def counted(rows, *by, name=name, states=getattr(module, name)):
            read.append(name)
            return states(rows, *by)
        monkeypatch.setattr(module, name, counted)
    got = deliveries.delivery_refresh(spark, tables, str(tmp_path / "store"))
    assert got.select("month").distinct().count() == 3
    assert sorted(read) == ["closing_states", "profile_states"]
