"""Forecast jobs: daily series, per-customer balance models, outlook and reports.

Model tables are written as snapshots under a model folder (by default one
per tables folder under ``<spark.checkpoint.dir>/ledgerlens/models``);
training replaces the models of retrained customers and keeps the others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.common import customers
from ledgerlens.operators import forecasting as fo
from ledgerlens.operators import ledger as lo
from ledgerlens.session import materialize, run_dir, shared_dir
from ledgerlens.sources import Tables
from ledgerlens.sources import snapshots


def default_model_dir(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Model folder of a tables folder: models of different data never mix."""
    key = hashlib.sha1((tables_dir or "").rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/ledgerlens/models/{key}"


def fitted_forecasts(t: Tables) -> DataFrame:
    """Fitted forecasts (``fit_and_forecast`` rows) of every customer of ``t``.

    Fitted once per ``Tables`` object and written to the shared folder, so all
    steps of a job that pass the object on share one fit. A restricted view of
    tables that are fitted already takes its customers from that fit.
    """
    if t.fit is None:
        if t.parent is not None and t.parent.fit is not None:
            t.fit = t.parent.fit.join(t.user_ids, "user_id", "left_semi")
        else:
            t.fit = materialize(fo.fit_and_forecast(fo.customer_series(t.bank_users, t.ledger)), "fitted")
    return t.fit


def daily_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last stated balance per user and calendar day."""
    return fo.daily_closing_balance(Tables(spark, tables_dir).ledger)


def daily_balance_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily balance series of every ledger user."""
    return fo.daily_balance_filled(Tables(spark, tables_dir).ledger)


def series_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series length, range and forecast mode of every customer."""
    t = Tables(spark, tables_dir)
    return fo.series_eligibility(t.bank_users, t.ledger)


def train_forecasters(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> tuple[DataFrame, str]:
    """Fit every eligible customer, write a new model snapshot, return (models, path).

    Models of customers fitted now replace their previous rows; models of other
    customers in the previous snapshot are kept.
    """
    models = fo.model_table(fitted_forecasts(Tables(spark, tables_dir)))
    table = f"{(model_dir or default_model_dir(spark, tables_dir)).rstrip('/')}/forecast"
    prev = snapshots.read_latest(spark, table)
    if prev is not None:
        models = models.unionByName(prev.join(models.select("user_id"), "user_id", "left_anti"))
    path = snapshots.write_version(models, table)
    return spark.read.parquet(path), path


def fit_balance_models(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit one Holt-Winters model per eligible customer and store the model table."""
    models = fo.model_table(fitted_forecasts(Tables(spark, tables_dir)))
    table = f"{(model_dir or run_dir(spark, 'models')).rstrip('/')}/forecast"
    return spark.read.parquet(snapshots.write_version(models, table))


def forecast_from_models(spark: SparkSession, tables_dir: str, models: DataFrame,
                         horizon: int = fo.HORIZON) -> DataFrame:
    """Daily predictions of stored models, dated from each customer's newest ledger day.

    Models are not refitted: a model fitted on an older ledger keeps its
    values and is re-dated; ``model_age_days`` says how many days it lags.
    """
    t = Tables(spark, tables_dir)
    series = fo.customer_series(t.bank_users, t.ledger)
    return fo.forecast_rows(fo.forecasts_from_models(models, series, horizon))


def forecast_balances(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    """Daily predictions of every modelled customer for the next ``horizon`` days."""
    return fo.forecast_rows(fo.with_horizon(fitted_forecasts(Tables(spark, tables_dir)), horizon))


def outlook_of(t: Tables, horizon: int = fo.HORIZON) -> DataFrame:
    """Trend, alerts and summary of every modelled customer of ``t`` over the next ``horizon`` days."""
    return fo.forecast_outlook(fo.with_horizon(fitted_forecasts(t), horizon), horizon)


def _outlook(spark: SparkSession, tables_dir: str, horizon: int) -> DataFrame:
    return outlook_of(Tables(spark, tables_dir), horizon)


def forecast_trend(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    return _outlook(spark, tables_dir, horizon).select("user_id", "current", "final", "trend", "change", "pct_change")


def low_balance_alerts(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    return _outlook(spark, tables_dir, horizon).select("user_id", "low_step", "low_day", "critical_step", "critical_day")


def forecast_summary(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    return _outlook(spark, tables_dir, horizon).select("user_id", "outcome", "summary")


def forecast_payload(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    t = Tables(spark, tables_dir)
    elig = fo.series_eligibility(t.bank_users, t.ledger)
    return fo.forecast_payload(t.bank_users, elig, outlook_of(t, horizon))


def forecast_training(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train all customers, store the models and a one-row training report."""
    t = Tables(spark, tables_dir)
    models, _ = train_forecasters(spark, tables_dir, model_dir or run_dir(spark, "models"))
    elig = fo.series_eligibility(t.bank_users, t.ledger)
    fitted = models.select("user_id", F.lit(True).alias("trained"))
    report = (elig.join(fitted, "user_id", "left").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("trained").isNotNull()).cast("bigint").alias("trained"),
        F.count_if(F.col("mode") == "insufficient").cast("bigint").alias("insufficient"),
        F.count_if(F.col("mode") == "none").cast("bigint").alias("no_transactions")))
    out = run_dir(spark, "forecast_training_report")
    report.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold out each customer's last 7 days and measure the forecast error."""
    t = Tables(spark, tables_dir)
    return fo.backtest(fo.customer_series(t.bank_users, t.ledger))


def forecast_selection(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Choose each customer's model by its last 30 days, store it, and forecast the balance 30 days ahead.

    ``forecast_from_models`` takes the stored table for later forecasts.
    """
    t = Tables(spark, tables_dir)
    path = snapshots.write_version(fo.select_models(fo.customer_series(t.bank_users, t.ledger)),
                                   f"{model_dir or run_dir(spark, 'models')}/forecast")
    final = F.element_at(fo.forecast_values(F.col("level"), F.col("slope"), F.col("season")), -1)
    return spark.read.parquet(path).select("user_id", "model", "smoothing_error", "unchanged_error",
                                           final.alias("predicted_balance"))


def alert_backtest(spark: SparkSession, tables_dir: str, days: int = fo.HORIZON) -> DataFrame:
    """Whether low-balance alerts for each customer's last ``days`` days would have come true."""
    t = Tables(spark, tables_dir)
    return fo.alert_backtest(fo.customer_series(t.bank_users, t.ledger), days)


def segment_outlook(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    """Customers per segment and forecast outcome ('none' without a forecast)."""
    t = Tables(spark, tables_dir)
    seg = lo.user_segment(customers(t.bank_users), t.segments).select(F.col("id").alias("user_id"), "segment_name")
    out = outlook_of(t, horizon).select("user_id", "outcome")
    return (seg.join(out, "user_id", "left")
            .groupBy("segment_name", F.coalesce("outcome", F.lit("none")).alias("outcome"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))
