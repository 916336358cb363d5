"""Segmentation jobs: scaling, k-means, silhouette, segment tables and reports.

Model tables (scaler and centroids) and snapshots of the users and segments
tables are written under a model folder, by default inside the session's
shared folder. Snapshots are new folders, so a table being read is never
overwritten.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import FEATURE_NAMES, customers
from ledgerlens.operators import features as fe
from ledgerlens.operators import ledger as lo
from ledgerlens.operators import segmentation as so
from ledgerlens.session import materialize, run_dir
from ledgerlens.sources import Tables
from ledgerlens.sources import snapshots

log = logging.getLogger(__name__)

LABELS_SCHEMA = "user_id BIGINT, cluster_id INT, distance DOUBLE"
SWEEP_SCHEMA = "k INT, inertia DOUBLE, silhouette DOUBLE, clusters INT"
REPORT_SCHEMA = "status STRING, n_users BIGINT, n_clusters BIGINT, silhouette DOUBLE"


def customer_points(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(features, scaler, points) of all customers, each written once to the
    shared folder because k-means and silhouette read them many times."""
    feats = materialize(fe.customer_features(t.bank_users, t.ledger), "customer_features")
    scaler = materialize(fe.scaler_stats(feats), "scaler")
    points = materialize(fe.standardized_vectors(feats, scaler), "customer_points")
    return feats, scaler, points


def standardize_features(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Long z-scores of every customer feature; the scaler table is saved."""
    t = Tables(spark, tables_dir)
    feats = fe.customer_features(t.bank_users, t.ledger)
    scaler_path = snapshots.write_version(fe.scaler_stats(feats), f"{model_dir or run_dir(spark, 'models')}/scaler")
    scaler = spark.read.parquet(scaler_path)
    return fe.standardize_features(feats, scaler)


def train_segments(scaler: DataFrame, points: DataFrame, model_dir: str, k: int = so.K,
                   seed: int = so.SEED) -> tuple[str, DataFrame | None]:
    """Fit k-means on ``customer_points`` and save scaler and centroids; returns (status, labels)."""
    spark, n = points.sparkSession, points.count()
    if n == 0 or n < k:
        return ("no_customers" if n == 0 else "too_few_customers"), None
    labels, centers = so.kmeans_segments(points, k, seed)
    snapshots.write_version(scaler, f"{model_dir}/scaler")
    snapshots.write_version(so.centers_frame(spark, centers), f"{model_dir}/centroids")
    labels = materialize(labels, "segment_labels")
    return "ok", labels


def write_segments(t: Tables, labels: DataFrame, model_dir: str) -> None:
    """Write the segment rows, the customers' new segments, and the users with them."""
    snapshots.write_version(labels.select("user_id", "cluster_id"), f"{model_dir}/segment_labels")
    snapshots.write_version(so.segment_dim_upsert(t.segments), f"{model_dir}/segments")
    snapshots.write_version(so.segment_writeback(t.bank_users, labels), f"{model_dir}/bank_users")


def kmeans_segments(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Four k-means segments of all customers; scaler and centroids are saved."""
    _, scaler, points = customer_points(Tables(spark, tables_dir))
    status, labels = train_segments(scaler, points, model_dir or run_dir(spark, "models"))
    if labels is None:
        log.error("k-means segmentation not trained: %s", status)
        return spark.createDataFrame([], LABELS_SCHEMA)
    return labels


def _report(spark: SparkSession, status: str, labels: DataFrame | None, points: DataFrame) -> DataFrame:
    if labels is None:
        return spark.createDataFrame([(status, 0, 0, None)], REPORT_SCHEMA)
    pts = points.join(labels.select("user_id", F.col("cluster_id").alias("label")), "user_id")
    sil = so.silhouette(pts, "label", sample=so.SAMPLED_ANCHORS)
    return spark.createDataFrame([(status, sil["n_points"], sil["n_labels"], sil["silhouette"])], REPORT_SCHEMA)


def segmentation_report(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Status, scored customers, distinct labels and silhouette of the k-means labelling."""
    _, scaler, points = customer_points(Tables(spark, tables_dir))
    status, labels = train_segments(scaler, points, model_dir or run_dir(spark, "models"))
    return _report(spark, status, labels, points)


def segment_dim_upsert(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Insert missing default segment rows; writes the new segments table."""
    new = so.segment_dim_upsert(Tables(spark, tables_dir).segments)
    path = snapshots.write_version(new, f"{model_dir or run_dir(spark, 'tables')}/segments")
    return spark.read.parquet(path)


def segment_writeback(spark: SparkSession, tables_dir: str, scores: DataFrame,
                      model_dir: str | None = None) -> DataFrame:
    """New users snapshot with the scored users' labels (scores: user_id, cluster_id)."""
    new = so.segment_writeback(Tables(spark, tables_dir).bank_users, scores)
    path = snapshots.write_version(new, f"{model_dir or run_dir(spark, 'tables')}/bank_users")
    return spark.read.parquet(path)


def segmentation_training(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Features, scaling, k-means, segment rows, write-back and a report, end to end."""
    model_dir = model_dir or run_dir(spark, "models")
    t = Tables(spark, tables_dir)
    _, scaler, points = customer_points(t)
    status, labels = train_segments(scaler, points, model_dir)
    report = _report(spark, status, labels, points)
    if labels is not None:
        write_segments(t, labels, model_dir)
    path = snapshots.write_version(report, f"{model_dir}/segmentation_report")
    return spark.read.parquet(path)


def segment_count_sweep(spark: SparkSession, tables_dir: str, k_values=range(2, 9)) -> DataFrame:
    """Inertia, sampled silhouette and non-empty clusters of k-means for each k."""
    _, _, points = customer_points(Tables(spark, tables_dir))
    rows = []
    if points.isEmpty():
        return spark.createDataFrame([(k, 0.0, None, 0) for k in k_values], SWEEP_SCHEMA)
    for k in k_values:
        centers, labelled = so.kmeans_fit(points, k)
        stats = labelled.agg(F.sum("d2").alias("inertia"), F.count_distinct("cluster_id").alias("c")).collect()[0]
        sil = so.silhouette(labelled.select("user_id", "z", F.col("cluster_id").alias("label")), "label",
                            sample=so.SAMPLED_ANCHORS)
        rows.append((k, float(stats["inertia"]), sil["silhouette"], int(stats["c"])))
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def segment_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw features of the customers of each stored segment."""
    t = Tables(spark, tables_dir)
    feats = fe.customer_features(t.bank_users, t.ledger)
    seg = lo.user_segment(customers(t.bank_users), t.segments).select(F.col("id").alias("user_id"), "segment_name")
    j = feats.join(seg, "user_id")
    cols = FEATURE_NAMES[:6]
    return j.groupBy("segment_name").agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                                         *[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def predict_segment(spark: SparkSession, tables_dir: str, scaler: DataFrame | None,
                    centers: DataFrame | None) -> DataFrame:
    """Nearest saved centroid of every customer under a saved scaler.

    Without a model (``centers`` None) every customer gets 3 and no distance.
    """
    t = Tables(spark, tables_dir)
    feats = fe.customer_features(t.bank_users, t.ledger)
    if scaler is None or centers is None:
        return so.predict_segment(feats.select("user_id", F.lit(None).cast("array<double>").alias("z")), None)
    return so.predict_segment(fe.standardized_vectors(feats, scaler), centers)


def segment_migration(spark: SparkSession, tables_dir: str, scaler: DataFrame, centers: DataFrame,
                      times: list[dt.datetime], model_dir: str | None = None) -> DataFrame:
    """Customers per pair of segments held at two successive ``times``, under one saved model.

    Every customer's segment at every time is written as the table
    ``segment_history`` of the model folder.
    """
    t = Tables(spark, tables_dir)
    points = fe.standardized_vectors(fe.customer_features_at(t.bank_users, t.ledger, times), scaler, "as_of")
    path = snapshots.write_version(so.predict_segment(points, centers, "as_of"),
                                   f"{model_dir or run_dir(spark, 'models')}/segment_history")
    before = F.lag("cluster_id").over(Window.partitionBy("user_id").orderBy("as_of"))
    moves = spark.read.parquet(path).select(F.to_date("as_of").alias("month"), before.alias("from_cluster_id"),
                                            F.col("cluster_id").alias("to_cluster_id"))
    return (moves.filter(F.col("from_cluster_id").isNotNull()).groupBy("month", "from_cluster_id", "to_cluster_id")
            .agg(F.count(F.lit(1)).alias("customers")))


def segment_drift(spark: SparkSession, tables_dir: str, predicted: DataFrame) -> DataFrame:
    """Customers per (stored, predicted) segment pair; NULL stored ids form their own group."""
    cust = customers(Tables(spark, tables_dir).bank_users).select(F.col("id").alias("user_id"),
                                                                  F.col("cluster_id").alias("stored_cluster_id"))
    j = cust.join(predicted.select("user_id", F.col("cluster_id").alias("predicted_cluster_id")), "user_id", "left")
    return j.groupBy("stored_cluster_id", "predicted_cluster_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))


SEGMENT_PROFILE_REPORT_SQL = f"""
WITH f AS ({fe.CUSTOMER_FEATURES_SQL}),
s AS (SELECT u.id, coalesce(g.name, 'Unknown') AS segment_name
      FROM bank_users u LEFT JOIN segments g ON u.cluster_id = g.id WHERE u.role = 'customer')
SELECT segment_name, CAST(count(*) AS BIGINT) AS customers, avg(recency) AS recency, avg(frequency) AS frequency,
       avg(monetary) AS monetary, avg(avg_transaction) AS avg_transaction, avg(balance_std) AS balance_std,
       avg(weekday_ratio) AS weekday_ratio
FROM f JOIN s ON f.user_id = s.id GROUP BY segment_name
"""
