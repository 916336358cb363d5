"""Daily balance series, per-user Holt-Winters forecasts, trends and alerts.

Shape of the work:

1. ``daily_closing_balance``: one grouped aggregate per (user, day) with
   ``max_by`` (partial aggregation, so a busy account is combined map-side).
2. ``daily_balance_filled``: ``lead`` over each user's *daily* rows (bounded by
   the number of calendar days) and ``explode(sequence(...))`` for gaps.
3. ``balance_series``: each user's filled balances as one ordered array, again
   bounded by the number of days, never by ledger rows.
4. ``fit_series``: the grid search runs on Arrow batches of user series
   (``mapInPandas``), vectorised over users x grid points with NumPy; the
   recursion is sequential in time, which interpreted SQL lambdas run about
   two orders of magnitude slower. Ties go to the smallest parameters.
5. Forecasts stay arrays per user, so trend, alerts and payload are
   projections; ``forecast_balances`` explodes them for row output.

Model (additive trend and season, period 7):

    start (n >= 14): l = mean(y1..y7), b = (mean(y8..y14) - l) / 7, s[i] = yi - l
    start (7..13):   s = 0, b = (yn - y1) / (n - 1), l = y1 - b
    each y:          e = y - l - b - s[1]; l += b + alpha*e; b += alpha*beta*e;
                     s = s[2..7] followed by s[1] + gamma*e
    predict:         l + h*b + s[1 + (h - 1) mod 7]
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import customers, round_money
from ledgerlens.session import materialize


SEASON = 7
MIN_DAYS = 7
SEASONAL_DAYS = 14
HORIZON = 30
LOW_LIMIT = 1000.0
CRITICAL_LIMIT = 500.0

# Parameter grid of the least-squares search; alpha + gamma must not exceed 1.
ALPHAS = (0.2, 0.5, 0.8, 1.0)
BETAS = (0.0, 0.1, 0.3)
GAMMAS = (0.0, 0.1, 0.2)

# Series fitted at once: all their grid points together stay in a core's cache.
FIT_ROWS = 512

MODEL_SCHEMA = ("user_id bigint, alpha double, beta double, gamma double, level double, slope double, "
                "season array<double>, sse double, n int, last_day date")


def daily_closing_balance(ledger: DataFrame) -> DataFrame:
    """(user_id, day, balance, rows): the day's last stated balance by (date, id)."""
    return (ledger.groupBy("user_id", F.to_date("date").alias("day"))
            .agg(F.max_by("balance", F.struct("date", "id")).alias("balance"),
                 F.count(F.lit(1)).alias("rows")))


def daily_balance_filled(ledger: DataFrame) -> DataFrame:
    """Gap-free (user_id, day, balance, filled) from first to last ledger day."""
    daily = daily_closing_balance(ledger)
    w = Window.partitionBy("user_id").orderBy("day")
    nxt = daily.select("user_id", "day", "balance", F.lead("day").over(w).alias("next_day"))
    span = F.sequence(F.col("day"), F.coalesce(F.date_sub("next_day", 1), F.col("day")))
    return (nxt.select("user_id", F.col("day").alias("known_day"), "balance", F.explode(span).alias("day"))
            .select("user_id", "day", "balance", (F.col("day") != F.col("known_day")).alias("filled")))


def ledger_days(ledger: DataFrame) -> DataFrame:
    """(user_id, first_day, last_day) of every ledger user."""
    return ledger.groupBy("user_id").agg(F.to_date(F.min("date")).alias("first_day"),
                                         F.to_date(F.max("date")).alias("last_day"))


def series_eligibility(users: DataFrame, ledger: DataFrame) -> DataFrame:
    cust = customers(users).select(F.col("id").alias("user_id"))
    j = cust.join(ledger_days(ledger), "user_id", "left")
    n = F.coalesce(F.datediff("last_day", "first_day") + 1, F.lit(0)).cast("int")
    mode = (F.when(n == 0, "none").when(n < MIN_DAYS, "insufficient")
            .when(n < SEASONAL_DAYS, "trend_only").otherwise("seasonal"))
    return j.select("user_id", "first_day", "last_day", n.alias("n_days"), mode.alias("mode"),
                    (n >= MIN_DAYS).alias("eligible"))


def balance_series(filled: DataFrame) -> DataFrame:
    """(user_id, y array<double> in day order, n, first_day, last_day)."""
    g = filled.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("day", "balance"))).alias("pts"))
    return g.select("user_id", F.transform("pts", lambda p: p["balance"]).alias("y"),
                    F.size("pts").alias("n"),
                    F.element_at("pts", 1)["day"].alias("first_day"),
                    F.element_at("pts", -1)["day"].alias("last_day"))


def _grid_points(seasonal: bool) -> list[tuple[float, float, float]]:
    """Grid in ascending (alpha, beta, gamma) order, so the first minimum wins ties."""
    return [(a, b, g) for a in ALPHAS for b in BETAS for g in (GAMMAS if seasonal else (0.0,)) if a + g <= 1.0]


FIT_OUTPUT = ("user_id bigint, n int, last_day date, current double, sse double, alpha double, beta double, "
              "gamma double, level double, slope double, season array<double>")
_MODEL_FIELDS = ("sse", "alpha", "beta", "gamma", "level", "slope", "season")


GridFits = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def padded(ys: list, ns: np.ndarray) -> np.ndarray:
    """The first ``ns[i]`` values of every series as one row each, with zeros after them."""
    y = np.zeros((len(ys), int(ns.max(initial=0))))
    for i, arr in enumerate(ys):
        y[i, : ns[i]] = np.asarray(arr[: ns[i]], dtype=np.float64)
    return y


def start_fits(y: np.ndarray, n: np.ndarray) -> GridFits:
    """Level, slope, season and squared error of every series and grid point before its first day."""
    u, g = len(y), len(_grid_points(True))
    seasonal = n >= SEASONAL_DAYS
    first = np.zeros(u)
    second = np.zeros(u)
    for k in range(SEASON):
        first = first + y[:, k]
        second = second + np.where(seasonal, y[:, min(k + SEASON, y.shape[1] - 1)], 0.0)
    l_seas = first / SEASON
    b_seas = (second / SEASON - l_seas) / SEASON
    last = y[np.arange(u), n - 1]
    b_trend = (last - y[:, 0]) / (n - 1)
    l_trend = y[:, 0] - b_trend
    l0 = np.where(seasonal, l_seas, l_trend)
    b0 = np.where(seasonal, b_seas, b_trend)
    s0 = np.where(seasonal[:, None], y[:, :SEASON] - l_seas[:, None], 0.0)
    return np.repeat(l0[:, None], g, axis=1), np.repeat(b0[:, None], g, axis=1), np.repeat(s0[:, None, :], g, axis=1), np.zeros(
        (u, g))


def advance_fits(fits: GridFits, y: np.ndarray, n: np.ndarray) -> GridFits:
    """``fits`` after the next ``n[i]`` days of each series; the season starts with the day that follows.

    The longest series come first, so every day works on the front rows alone.
    """
    grid = np.array(_grid_points(True))
    alpha, ab, gamma = grid[:, 0], grid[:, 0] * grid[:, 1], grid[:, 2]
    order = np.argsort(-n, kind="stable")
    lvl, slp, sea, sse = (a[order] for a in fits)
    sea = np.ascontiguousarray(sea.transpose(2, 0, 1))
    days = np.ascontiguousarray(y[order].T)
    going_on = len(n) - np.searchsorted(np.sort(n), np.arange(n.max(initial=0)), side="right")
    for t, k in enumerate(going_on):
        level, slope, season = lvl[:k], slp[:k], sea[t % SEASON, :k]
        e = days[t, :k, None] - level - slope - season
        level += slope + alpha * e
        slope += ab * e
        season += gamma * e
        sse[:k] += e * e
    following = (n[order][:, None] + np.arange(SEASON)) % SEASON
    sea = sea[following, np.arange(len(n))[:, None]].transpose(0, 2, 1)
    back = np.argsort(order)
    return lvl[back], slp[back], sea[back], sse[back]


def best_fits(fits: GridFits, seasonal: np.ndarray) -> list[dict]:
    """The grid point with the least squared error for every series."""
    grid = np.array(_grid_points(True))
    lvl, slp, sea, sse = fits
    sse = np.where(seasonal[:, None] | (grid[:, 2] == 0.0)[None, :], sse, np.inf)
    best = np.argmin(sse, axis=1)
    return [{"sse": float(sse[i, b]), "alpha": float(grid[b, 0]), "beta": float(grid[b, 1]), "gamma": float(grid[b, 2]),
             "level": float(lvl[i, b]), "slope": float(slp[i, b]), "season": [float(v) for v in sea[i, b]]}
            for i, b in enumerate(best)]


def fit_series_batch(ys: list, ns: np.ndarray) -> list[dict]:
    """Grid-search fits of a batch of series, vectorised over (series x grid).

    ``ys[i]`` holds at least ``ns[i] >= 7`` values; only the first ``ns[i]``
    are used. Arithmetic follows the model text operation by operation, so a
    scalar loop gives the same doubles.
    """
    if not len(ys):
        return []
    n = np.asarray(ns, dtype=np.int64)
    y = padded(ys, n)
    return best_fits(advance_fits(start_fits(y, n), y, n), n >= SEASONAL_DAYS)


def _fit_partition(batches):
    for batch in batches:
        for k in range(0, len(batch), FIT_ROWS):
            pdf = batch.iloc[k:k + FIT_ROWS]
            fits = pd.DataFrame(fit_series_batch(list(pdf["y"]), pdf["n"].to_numpy()), columns=list(_MODEL_FIELDS))
            out = pdf[["user_id", "n", "last_day", "current"]].reset_index(drop=True)
            yield pd.concat([out, fits], axis=1)


def fit_series(series: DataFrame) -> DataFrame:
    """Best-fit model per series row of at least 7 days.

    Series are already one bounded array per user; the fit runs on Arrow
    batches of users in parallel tasks, vectorised over users and grid.
    """
    rows = series.filter(F.col("n") >= MIN_DAYS).select(
        "user_id", "y", F.col("n").cast("int").alias("n"), "last_day", F.element_at("y", -1).alias("current"))
    fitted = rows.mapInPandas(_fit_partition, FIT_OUTPUT)
    return fitted.select("user_id", "n", "last_day", "current",
                         F.struct(*[F.col(c) for c in _MODEL_FIELDS]).alias("m"))


def customer_series(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Filled balance arrays of customers only."""
    cust = customers(users).select(F.col("id").alias("user_id"))
    return balance_series(daily_balance_filled(ledger)).join(cust, "user_id", "left_semi")


def fit_balance_models(users: DataFrame, ledger: DataFrame) -> DataFrame:
    return model_table(fit_and_forecast(customer_series(users, ledger)))


def forecast_values(level: Column, slope: Column, season: Column, horizon: int = HORIZON) -> Column:
    """array of the ``horizon`` predictions l + h*b + s[(h - 1) mod 7]."""
    return F.transform(F.sequence(F.lit(1), F.lit(horizon)),
                       lambda h: level + h.cast("double") * slope + F.element_at(season, ((h - 1) % SEASON) + 1))


def fit_and_forecast(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Fit and predict in one projection per user series (no join, no shuffle).

    Output: user_id, n, last_day, base_day, current, model struct, values array,
    model_age_days (0: fitted on the current ledger).

    The fitted rows (one per user) are written once to the shared folder:
    every later column reads the stored model instead of re-running the fit,
    and the lineage back to the ledger is cut.
    """
    fitted = materialize(fit_series(series), "fitted_series")
    return fitted.select(
        "user_id", "n", "last_day", F.col("last_day").alias("base_day"), "current", "m",
        forecast_values(F.col("m.level"), F.col("m.slope"), F.col("m.season"), horizon).alias("values"),
        F.lit(0).alias("model_age_days"))


def with_horizon(fc: DataFrame, horizon: int) -> DataFrame:
    """``fit_and_forecast`` rows that predict ``horizon`` days, from the same fit."""
    if horizon < 1:
        raise ValueError("a forecast covers one day at least")
    return fc.withColumn("values", forecast_values(F.col("m.level"), F.col("m.slope"), F.col("m.season"), horizon))


def model_table(fc: DataFrame) -> DataFrame:
    """The stored model rows of ``fit_and_forecast`` output."""
    return fc.select("user_id", "m.alpha", "m.beta", "m.gamma", "m.level", "m.slope", "m.season", "m.sse",
                     F.col("n").cast("int").alias("n"), "last_day")


def forecasts_from_models(models: DataFrame, series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Predictions of stored models, re-dated from each user's newest ledger day.

    A model older than the ledger is not refitted; ``model_age_days`` says by
    how many days it lags.
    """
    cur = series.select("user_id", F.col("last_day").alias("ledger_last_day"),
                        F.element_at("y", -1).alias("current"))
    m = models.join(cur, "user_id", "inner")
    return m.select("user_id", "n", "last_day", F.col("ledger_last_day").alias("base_day"), "current",
                    forecast_values(F.col("level"), F.col("slope"), F.col("season"), horizon).alias("values"),
                    F.datediff("ledger_last_day", "last_day").cast("int").alias("model_age_days"))


def forecast_rows(fc: DataFrame) -> DataFrame:
    """(user_id, step, day, value, model_age_days) rows from forecast arrays."""
    return (fc.select("user_id", "base_day", "model_age_days", F.posexplode("values").alias("i", "value"))
            .select("user_id", (F.col("i") + 1).cast("int").alias("step"),
                    F.date_add("base_day", F.col("i") + 1).alias("day"), "value", "model_age_days"))


def _first_step_below(values: Column, limit: Column | float) -> Column:
    pos = F.array_position(F.transform(values, lambda v: v < limit), True)
    return F.when(pos > 0, pos.cast("int"))


def forecast_outlook(fc: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per forecast user: current, final, trend, change, pct_change, alert steps and days, outcome."""
    j = fc
    final = F.element_at("values", -1)
    change = final - F.col("current")
    trend = F.when(final > F.col("current"), "increasing").otherwise("decreasing")
    pct = F.when(F.col("current") == 0, F.lit(0.0)).otherwise(change / F.col("current") * 100.0)
    low = _first_step_below(F.col("values"), LOW_LIMIT)
    crit = _first_step_below(F.col("values"), CRITICAL_LIMIT)
    out = j.select("user_id", "base_day", "values", "current", final.alias("final"), trend.alias("trend"),
                   change.alias("change"), pct.alias("pct_change"), low.alias("low_step"), crit.alias("critical_step"))
    outcome = (F.when(F.col("trend") == "increasing", "positive")
               .when(F.col("critical_step").isNotNull(), "critical")
               .when(F.col("low_step").isNotNull(), "low").otherwise("stable"))
    return out.select("*",
                      F.date_add("base_day", F.col("low_step")).alias("low_day"),
                      F.date_add("base_day", F.col("critical_step")).alias("critical_day"),
                      outcome.alias("outcome"),
                      forecast_summary_text(F.col("trend"), F.col("change"), F.col("pct_change"),
                                            F.col("low_step"), F.col("critical_step"), horizon).alias("summary"))


def forecast_summary_text(trend: Column, change: Column, pct: Column, low_step: Column, critical_step: Column,
                          horizon: int = HORIZON) -> Column:
    """Narrative forecast; a rising one never uses the credit-need words."""
    days = f"over the next {horizon} days"
    rising = F.format_string(f"Your balance is increasing: %+.2f (%+.1f%%) {days}. You are on a positive path.",
                             change, pct)
    falling = F.format_string(f"Your balance is decreasing: %.2f (%.1f%%) {days}.", F.abs(change), F.abs(pct))
    critical = F.format_string(f" Warning: it may fall under {CRITICAL_LIMIT:.0f} by day %d.", critical_step)
    low = F.format_string(f" Caution: it may fall under {LOW_LIMIT:.0f} by day %d, running low.", low_step)
    stable = F.lit(" It should stay stable above the alert levels.")
    tail = F.when(critical_step.isNotNull(), critical).when(low_step.isNotNull(), low).otherwise(stable)
    return F.when(trend == "increasing", rising).otherwise(F.concat(falling, tail))


def forecast_payload(users: DataFrame, eligibility: DataFrame, outlook: DataFrame) -> DataFrame:
    """Per customer: forecast document, or the error reason."""
    cust = customers(users).select(F.col("id").alias("user_id"))
    j = cust.join(eligibility.select("user_id", "mode"), "user_id", "left").join(outlook, "user_id", "left")
    has = F.col("values").isNotNull()
    dates = F.transform(F.sequence(F.lit(1), F.size("values")),
                        lambda h: F.date_format(F.date_add(F.col("base_day"), h), "yyyy-MM-dd"))
    err = F.when(has, F.lit(None).cast("string")).when(
        F.col("mode").isNull() | (F.col("mode") == "none"), "no_transactions").otherwise("insufficient_history")
    return j.select(
        "user_id",
        F.when(has, dates).alias("dates"),
        F.when(has, F.transform("values", lambda v: round_money(v))).alias("values"),
        F.when(has, round_money(F.col("current"))).alias("current_balance"),
        F.when(has, round_money(F.col("final"))).alias("predicted_balance"),
        F.when(has, F.col("trend")).alias("trend"),
        F.when(has, F.col("summary")).alias("summary"),
        err.alias("error"))


def held_out_forecasts(series: DataFrame, holdout: int, min_days: int) -> DataFrame:
    """(user_id, last_day, before, actual, predicted) of each series' last ``holdout`` days, fitted on the days before.

    ``before`` is the last balance that the fit has seen.

    Series of fewer than ``min_days`` days are left out. The series are built
    once and written; the fit and the comparison both read that table.
    """
    s = materialize(series.filter(F.col("n") >= min_days).select(
        "user_id", F.slice("y", 1, F.col("n") - holdout).alias("y"),
        F.slice("y", F.col("n") - holdout + 1, holdout).alias("actual"), (F.col("n") - holdout).alias("n"),
        "last_day"), "held_out_series")
    fits = materialize(fit_series(s), "held_out_fits").select("user_id", F.col("m").alias("f"))
    return fits.join(s.select("user_id", "last_day", F.element_at("y", -1).alias("before"), "actual"), "user_id").select(
        "user_id", "last_day", "before", "actual",
        forecast_values(F.col("f.level"), F.col("f.slope"), F.col("f.season"), holdout).alias("predicted"))


def alert_backtest(series: DataFrame, days: int = HORIZON) -> DataFrame:
    """Whether alerts for each series' last ``days`` days came true, per user and alert level."""
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("level"), F.lit(limit).alias("limit"))
                                 for name, limit in (("low", LOW_LIMIT), ("critical", CRITICAL_LIMIT))]))
    rows = held_out_forecasts(series, days, days + MIN_DAYS).withColumn("l", levels).select(
        "user_id", "l.level", F.date_sub("last_day", days).alias("start"),
        *[_first_step_below(F.col(c), F.col("l.limit")).alias(c) for c in ("predicted", "actual")])
    outcome = (F.when(F.col("predicted").isNotNull() & F.col("actual").isNotNull(), "hit")
               .when(F.col("predicted").isNotNull(), "false_alarm")
               .when(F.col("actual").isNotNull(), "missed").otherwise("quiet"))
    return rows.select("user_id", "level", F.date_add("start", F.col("predicted")).alias("predicted_day"),
                       F.date_add("start", F.col("actual")).alias("actual_day"), outcome.alias("outcome"))


def select_models(series: DataFrame, days: int = HORIZON, margin: float = 0.01) -> DataFrame:
    """The better of two models for each series of at least 7 days, fitted on the whole of it.

    The balance model competes with the last balance simply staying as it is.
    Both forecast the last ``days`` days from those before. 'unchanged' wins if
    its mean error is smaller by more than ``margin``; series too short to tell
    keep 'smoothing'. The result has the columns of ``model_table``, so stored
    forecasts work with either, besides the model's name and both errors. An
    unchanged balance is a level without slope and season.
    """
    def error(guess):
        return F.aggregate(F.zip_with("actual", guess, lambda a, p: F.abs(a - p)), F.lit(0.0), lambda s, e: s + e) / days
    held = held_out_forecasts(series, days, days + MIN_DAYS)
    errors = held.select("user_id", error(F.col("predicted")).alias("smoothing_error"),
                         error(F.array_repeat("before", days)).alias("unchanged_error"))
    fits = fit_and_forecast(series).join(errors, "user_id", "left")
    stays = F.coalesce(F.col("smoothing_error") - F.col("unchanged_error") > margin, F.lit(False))
    flat = F.struct(*[F.lit(v).cast("double").alias(n) for n, v in (("sse", None), ("alpha", None), ("beta", None), ("gamma", None))],
                    F.col("current").alias("level"), F.lit(0.0).alias("slope"), F.array_repeat(F.lit(0.0), SEASON).alias("season"))
    chosen = fits.withColumn("m", F.when(stays, flat).otherwise(F.col("m")))
    return chosen.select("user_id", F.when(stays, "unchanged").otherwise("smoothing").alias("model"), "smoothing_error",
                         "unchanged_error", "m.alpha", "m.beta", "m.gamma", "m.level", "m.slope", "m.season", "m.sse",
                         F.col("n").cast("int").alias("n"), "last_day")


def backtest(series: DataFrame, holdout: int = 7, min_days: int = 21) -> DataFrame:
    """Fit on all but the last ``holdout`` days, predict them, report mae, max_error, bias."""
    errs = F.zip_with(F.col("predicted"), F.col("actual"), lambda p, a: p - a)
    with_err = held_out_forecasts(series, holdout, min_days).select("user_id", errs.alias("err"))
    def total(arr):
        return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)

    return with_err.select(
        "user_id",
        (total(F.transform("err", lambda x: F.abs(x))) / holdout).alias("mae"),
        F.array_max(F.transform("err", lambda x: F.abs(x))).alias("max_error"),
        (total(F.col("err")) / holdout).alias("bias"))


DAILY_CLOSING_BALANCE_SQL = """
SELECT user_id, CAST(date AS DATE) AS day, arg_max(balance, (date, id)) AS balance, CAST(count(*) AS BIGINT) AS rows
FROM ledger GROUP BY user_id, CAST(date AS DATE)
"""

DAILY_BALANCE_FILLED_SQL = """
WITH d AS (SELECT user_id, CAST(date AS DATE) AS day, arg_max(balance, (date, id)) AS balance
           FROM ledger GROUP BY ALL),
r AS (SELECT user_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY user_id),
g AS (SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT g.user_id, g.day,
       (SELECT arg_max(d.balance, d.day) FROM d WHERE d.user_id = g.user_id AND d.day <= g.day) AS balance,
       NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = g.user_id AND d.day = g.day) AS filled
FROM g
"""

SERIES_ELIGIBILITY_SQL = """
WITH c AS (SELECT id AS user_id FROM bank_users WHERE role = 'customer'),
r AS (SELECT user_id, CAST(min(date) AS DATE) AS first_day, CAST(max(date) AS DATE) AS last_day FROM ledger GROUP BY user_id),
j AS (SELECT c.user_id, first_day, last_day,
             CAST(coalesce(date_diff('day', first_day, last_day) + 1, 0) AS INTEGER) AS n_days
      FROM c LEFT JOIN r ON c.user_id = r.user_id)
SELECT user_id, first_day, last_day, n_days,
       CASE WHEN n_days = 0 THEN 'none' WHEN n_days < 7 THEN 'insufficient'
            WHEN n_days < 14 THEN 'trend_only' ELSE 'seasonal' END AS mode,
       n_days >= 7 AS eligible
FROM j
"""


# Functions of this module run inside Spark tasks; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
