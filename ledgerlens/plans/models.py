"""Model refresh: rebuild segmentation, forecast and product-vector tables in one run.

Each model is built independently; a failure of one does not stop the others,
and a failed model keeps its previous table because tables are written as new
committed versions (see ``sources.snapshots``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import recommend as ro
from ledgerlens.plans import forecasting as fp
from ledgerlens.plans import recommendations as rp
from ledgerlens.plans import segmentation as sp
from ledgerlens.functions.common import customers
from ledgerlens.sources import Tables, snapshots

log = logging.getLogger(__name__)

# Model name -> the table whose rows say the model is trained.
MODEL_TABLES = {"segmentation": "centroids", "forecast": "forecast", "product_vectors": "product_vectors"}
STATUS_SCHEMA = "model STRING, status STRING, rows BIGINT"


def refresh_models(spark: SparkSession, tables_dir: str, model_dir: str | None = None, encode=None,
                   dim: int = ro.DIMENSION) -> DataFrame:
    """Rebuild every model table from the stored tables; one status row per model.

    ``encode`` is a caller's text encoder for the product vectors, with its ``dim``.
    """
    model_dir = model_dir or fp.default_model_dir(spark, tables_dir)
    results = []
    try:
        report = sp.segmentation_training(spark, tables_dir, model_dir).collect()[0]
        results.append(("segmentation", report["status"], int(report["n_users"])))
    except Exception as exc:  # keep going with the other models
        log.exception("segmentation refresh failed")
        results.append(("segmentation", f"error: {type(exc).__name__}", 0))
    try:
        models, _ = fp.train_forecasters(spark, tables_dir, model_dir)
        nobody = customers(Tables(spark, tables_dir).bank_users).isEmpty()
        results.append(("forecast", "no_customers" if nobody else "ok", models.count()))
    except Exception as exc:
        log.exception("forecast refresh failed")
        results.append(("forecast", f"error: {type(exc).__name__}", 0))
    try:
        report = rp.product_index_build(spark, tables_dir, model_dir, encode, dim).collect()[0]
        results.append(("product_vectors", report["status"], int(report["products"])))
    except Exception as exc:
        log.exception("product index refresh failed")
        results.append(("product_vectors", f"error: {type(exc).__name__}", 0))
    return spark.createDataFrame(results, STATUS_SCHEMA)


def model_status(spark: SparkSession, model_dir: str) -> DataFrame:
    """Which model tables exist with rows, and how many rows each holds."""
    rows = []
    for model, table in MODEL_TABLES.items():
        df = snapshots.read_latest(spark, f"{model_dir.rstrip('/')}/{table}")
        n = df.count() if df is not None else 0
        rows.append((model, n > 0, n))
    return spark.createDataFrame(rows, "model STRING, trained BOOLEAN, rows BIGINT")
