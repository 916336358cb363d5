"""Balance models that take in new days instead of being fitted anew.

A customer's *stand* holds the smoothing of every grid point up to a settled day,
``LAG_DAYS`` before the last one, and the daily balances since. New rows change
only those, so the fit goes on from the settled day with the very same
arithmetic as a fit of the whole series. Only rows that are dated before the
settled day make a customer start over, from stored daily balances. Series too
short to have a settled day are kept whole.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import forecasting as fo

LAG_DAYS = 31

_CLOSINGS = "closings ARRAY<STRUCT<day: DATE, date: TIMESTAMP_NTZ, id: BIGINT, balance: DOUBLE>>"
_MODEL = "m STRUCT<sse: DOUBLE, alpha: DOUBLE, beta: DOUBLE, gamma: DOUBLE, level: DOUBLE, slope: DOUBLE, season: ARRAY<DOUBLE>>"
STAND_SCHEMA = (f"user_id BIGINT, n INT, last_day DATE, current DOUBLE, {_MODEL}, settled_days INT, settled_day DATE, "
                f"settled_balance DOUBLE, grid ARRAY<DOUBLE>, {_CLOSINGS}")
_ARROW_MODEL = pa.struct([*[(f, pa.float64()) for f in ("sse", "alpha", "beta", "gamma", "level", "slope")],
                          ("season", pa.list_(pa.float64()))])


def _packed(fits: fo.GridFits) -> np.ndarray:
    lvl, slp, sea, sse = fits
    return np.concatenate([lvl, slp, sse, sea.reshape(len(sea), -1)], axis=1)


def _unpacked(rows: np.ndarray) -> fo.GridFits:
    g = rows.shape[1] // (3 + fo.SEASON)
    return rows[:, :g], rows[:, g:2 * g], rows[:, 3 * g:].reshape(len(rows), g, fo.SEASON), rows[:, 2 * g:3 * g]


def continue_fits(grids: list, settled: np.ndarray, ys: list, lag: int = LAG_DAYS) -> tuple[list, list, np.ndarray]:
    """Fits of whole series from where they were settled.

    ``grids[i]`` is the smoothing after the first ``settled[i]`` days (None and
    0 to start from the first), ``ys[i]`` the balances of all days since.
    Returns the best model of each series (None below 7 days), its smoothing at
    the new settled day and the number of days up to it (None and 0 if it has none yet).
    """
    since = np.array([len(y) for y in ys], np.int64)
    n = settled + since
    models, new_grids, new_settled = [None] * len(ys), [None] * len(ys), np.zeros(len(ys), np.int64)
    short = np.flatnonzero((n >= fo.MIN_DAYS) & (n < fo.SEASONAL_DAYS))
    for i, fit in zip(short, fo.fit_series_batch([ys[i] for i in short], n[short])):
        models[i] = fit
    long = np.flatnonzero(n >= fo.SEASONAL_DAYS)
    if not len(long):
        return models, new_grids, new_settled
    y = fo.padded([ys[i] for i in long], since[long])
    rows = np.zeros((len(long), len(fo._grid_points(True)) * (3 + fo.SEASON)))
    fresh = np.array([grids[i] is None for i in long])
    if fresh.any():
        rows[fresh] = _packed(fo.start_fits(y[fresh], n[long][fresh]))
    for k in np.flatnonzero(~fresh):
        rows[k] = grids[long[k]]
    can_settle = n[long] - lag >= fo.SEASONAL_DAYS
    ahead = np.where(can_settle, np.maximum(n[long] - lag - settled[long], 0), 0)
    at_settled = fo.advance_fits(_unpacked(rows), y, ahead)
    rest = since[long] - ahead
    tail = fo.padded([ys[i][a:] for i, a in zip(long, ahead)], rest)
    fits = fo.best_fits(fo.advance_fits(at_settled, tail, rest), np.ones(len(long), bool))
    for k, (i, row) in enumerate(zip(long, _packed(at_settled))):
        models[i] = fits[k]
        if can_settle[k]:
            new_grids[i], new_settled[i] = row, settled[i] + ahead[k]
    return models, new_grids, new_settled


def _continue(batches):
    for batch in (b.slice(k, fo.FIT_ROWS) for b in batches for k in range(0, b.num_rows, fo.FIT_ROWS)):
        user_id, settled_days, settled_day, settled_balance, grid, closings = batch.columns
        ends = closings.offsets.to_numpy() - closings.offsets[0].as_py()
        day, _, _, balance = closings.flatten().flatten()
        day, balance = day.cast(pa.int32()).to_numpy(), balance.to_numpy()
        settled = settled_days.fill_null(0).to_numpy().astype(np.int64)
        start_day = settled_day.cast(pa.int32()).fill_null(0).to_numpy()
        start_balance = settled_balance.fill_null(0).to_numpy()
        ys = []
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            known, values = day[a:b], balance[a:b]
            if settled[i]:  # the settled balance lasts until the next known day
                known, values = np.append(start_day[i], known), np.append(start_balance[i], values)
            filled = np.repeat(values, np.append(np.diff(known), 1))
            ys.append(filled[1:] if settled[i] else filled)
        grids = [g.values.to_numpy() if g.is_valid else None for g in grid]
        models, new_grids, new_settled = continue_fits(grids, settled, ys)
        last = day[ends[1:] - 1]
        n = settled + np.array([len(y) for y in ys])
        has = new_settled > 0
        at = np.where(has, last - (n - new_settled), 0)
        balance_at = [y[k - s - 1] if k > s else b for y, k, s, b in zip(ys, np.where(has, new_settled, 1 + settled), settled, start_balance)]
        yield pa.RecordBatch.from_arrays([
            user_id, pa.array(n.astype(np.int32)), pa.array(last.astype(np.int32)).cast(pa.date32()),
            pa.array(balance[ends[1:] - 1]), pa.array(models, _ARROW_MODEL), pa.array(new_settled.astype(np.int32)),
            pa.array(at.astype(np.int32), mask=~has).cast(pa.date32()), pa.array(np.array(balance_at), mask=~has),
            pa.array(new_grids, pa.list_(pa.float64())), closings],
            names=["user_id", "n", "last_day", "current", "m", "settled_days", "settled_day", "settled_balance", "grid",
                   "closings"])


def closing_states(ledger: DataFrame, *by: str) -> DataFrame:
    """(user_id, day, date, id, balance) of every user's last row of a day (and per value of ``by``)."""
    last = ledger.groupBy("user_id", F.to_date("date").alias("day"), *by).agg(F.max(F.struct("date", "id", "balance")).alias("r"))
    return last.select("user_id", "day", "r.*", *by)


def take_in_days(stands: DataFrame, closings: DataFrame, history: DataFrame) -> DataFrame:
    """The stands of all users that ``closings`` names, with those days taken in.

    ``stands`` are the ones so far, ``history`` all daily closings so far; it is
    read only for users with a row dated before their settled day.
    """
    touched = closings.groupBy("user_id").agg(F.min("day").alias("_first"))
    before = stands.join(touched, "user_id")
    is_late = F.coalesce(F.col("_first") <= F.col("settled_day"), F.lit(False))
    late, on = before.filter(is_late).select("user_id"), before.filter(~is_late)
    days = closings.unionByName(on.select("user_id", F.inline("closings")))
    if not late.isEmpty():
        days = days.unionByName(history.join(late, "user_id", "left_semi"))
    last = days.groupBy("user_id", "day").agg(F.max(F.struct("date", "id", "balance")).alias("r"))
    series = last.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("day", "r.date", "r.id", "r.balance"))).alias("closings"))
    rows = series.join(on.select("user_id", "settled_days", "settled_day", "settled_balance", "grid"), "user_id", "left")
    fitted = rows.select("user_id", "settled_days", "settled_day", "settled_balance", "grid", "closings").mapInArrow(
        _continue, STAND_SCHEMA)
    since = F.filter("closings", lambda c: F.col("settled_day").isNull() | (c["day"] > F.col("settled_day")))
    return fitted.withColumn("closings", since)


# Functions of this module run inside Spark tasks; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
