"""Customer segmentation: k-means on standardized features, silhouette, scoring.

- ``kmeans_fit`` trains MLlib ``KMeans`` (k-means|| start, distributed Lloyd
  steps), then polishes on DataFrames until the labelling is a fixed point:
  every point is nearest its own centroid (ties to the smaller label) and
  every centroid is the mean of its members.
- ``silhouette`` never forms point pairs as rows. Anchors and points are dealt
  into hashed blocks; each pair of blocks is one task, which measures its
  distances in NumPy and emits only per (anchor, label) sums. The sampled score
  takes a hash-chosen set of anchors.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.common import DEFAULT_SEGMENTS, DEFAULT_SEGMENT_DESCRIPTIONS, FEATURE_NAMES


K = 4
SEED = 42
FREQUENCY_POS = FEATURE_NAMES.index("frequency")
MONETARY_POS = FEATURE_NAMES.index("monetary")
SAMPLED_ANCHORS = 10_000
# Points that one task holds of each side when it measures distances, at least.
BLOCK_POINTS = 4096
# Points of each side whose distances are held at once; they fit a core's cache.
TILE_POINTS = 512
# How far a center may lie from its members' mean, per coordinate.
MEAN_TOLERANCE = 1e-6


# ---------------------------------------------------------------- geometry

def centers_value(centers: list[list[float]]) -> Column:
    """The centers as one constant array<array<double>> value.

    Catalyst folds it into a single literal that generated code reads from
    its reference table, so new centers do not force a new compilation.
    """
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])


def nearest_center(z: Column, centers: list[list[float]]) -> Column:
    """struct(d2, cluster_id) of the nearest center; ties go to the smaller id.

    The squared distance sums the coordinates in order, left to right.
    """
    def dist(c, j):
        d2 = F.aggregate(F.zip_with(z, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(d2.alias("d2"), j.alias("cluster_id"))
    return F.array_min(F.transform(centers_value(centers), dist))


def assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """(user_id, z, cluster_id, d2) with each point's nearest center."""
    near = nearest_center(F.col("z"), centers)
    return points.select("user_id", "z", near["cluster_id"].alias("cluster_id"), near["d2"].alias("d2"))


def member_means(labelled: DataFrame, dim: int = len(FEATURE_NAMES)) -> dict[int, list[float]]:
    """Mean vector of each label (a k-row aggregate collected to the driver)."""
    rows = labelled.groupBy("cluster_id").agg(*[F.avg(F.col("z")[i]).alias(f"c{i}") for i in range(dim)]).collect()
    return {r["cluster_id"]: [r[f"c{i}"] for i in range(dim)] for r in rows}


# ---------------------------------------------------------------- k-means

def lloyd_step(points: DataFrame, centers: list[list[float]], dim: int = len(FEATURE_NAMES)) -> dict[int, list[float]]:
    """One Lloyd step as a single job: assign, then average per label.

    Batches of points become sums per label in NumPy; only k rows reach the driver.
    """
    at, names = np.array(centers), [f"c{i}" for i in range(dim)]

    def sums(batches):
        for batch in batches:
            z = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            nearest = np.argmin(np.stack([((z - c) ** 2).sum(1) for c in at]), axis=0)
            members = (nearest == np.arange(len(at))[:, None]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(at), dtype=np.int32)), pa.array(members.sum(1)),
                                              *map(pa.array, (members @ z).T)], names=["cluster_id", "n", *names])
    rows = (points.select("z").mapInArrow(sums, "cluster_id INT, n DOUBLE, " + ", ".join(f"{c} DOUBLE" for c in names))
            .groupBy("cluster_id").agg(*[F.sum(c).alias(c) for c in ("n", *names)]).filter("n > 0").collect())
    return {r["cluster_id"]: [r[c] / r["n"] for c in names] for r in rows}


def distinct_points(points: DataFrame, most: int) -> list[list[float]]:
    """The distinct points in order, or ``most + 1`` of them if there are more.

    A few first rows nearly always show that there are more; only otherwise
    are all points compared.
    """
    seen = {tuple(r["z"]) for r in points.select("z").take(100 * most)}
    if len(seen) <= most:
        seen = {tuple(r["z"]) for r in points.select("z").distinct().limit(most + 1).collect()}
    return sorted(map(list, seen))[:most + 1]


def kmeans_fit(points: DataFrame, k: int = K, seed: int = SEED) -> tuple[list[list[float]], DataFrame]:
    """Fit k-means on ``points`` (user_id, z array<double>).

    With at most ``k`` distinct points these are the centers. Otherwise MLlib
    ``KMeans`` (k-means|| start) gets close, and Lloyd steps run until every
    center is the mean of its members within ``MEAN_TOLERANCE``. Each step
    lowers the total distance, so they end. Empty clusters are dropped.
    Returns (centers, labelled) where ``labelled`` has user_id, z, cluster_id, d2.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    few = distinct_points(points, k)
    if len(few) <= k:
        return few, assign(points, few)
    cached = points.persist()  # read again from its folder if an executor is lost
    try:
        vec = cached.select("user_id", "z", array_to_vector("z").alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-4, featuresCol="features").fit(vec)
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        settled = False
        while not settled:
            means = lloyd_step(cached, centers)
            new_centers = [means[j] for j in sorted(means)]
            settled = len(new_centers) == len(centers) and all(
                abs(a - b) <= MEAN_TOLERANCE for c0, c1 in zip(centers, new_centers) for a, b in zip(c0, c1))
            centers = new_centers
    finally:
        cached.unpersist()
    return centers, assign(points, centers)


def renumber(centers: list[list[float]], k: int = K) -> list[int]:
    """New id per center: lowest standardized frequency -> k - 1; the rest
    0, 1, 2 by rising standardized monetary value."""
    order = sorted(range(len(centers)), key=lambda j: (centers[j][FREQUENCY_POS], j))
    rest = sorted(order[1:], key=lambda j: (centers[j][MONETARY_POS], j))
    new = {j: rank for rank, j in enumerate(rest)} | {order[0]: k - 1}
    return [new[j] for j in range(len(centers))]


def kmeans_segments(points: DataFrame, k: int = K, seed: int = SEED) -> tuple[DataFrame, dict[int, list[float]]]:
    """Label every point with its renumbered segment; returns (labels, center by segment id).

    labels: user_id, cluster_id int, distance (Euclidean to its centroid).
    """
    centers, _ = kmeans_fit(points, k, seed)
    by_new = dict(sorted(zip(renumber(centers, k), centers)))
    labelled = assign(points, list(by_new.values()))
    ids = F.array(*[F.lit(j) for j in by_new])
    return (labelled.select("user_id", F.element_at(ids, F.col("cluster_id") + 1).cast("int").alias("cluster_id"),
                            F.sqrt("d2").alias("distance")), by_new)


def centers_frame(spark, centers: dict[int, list[float]]) -> DataFrame:
    return spark.createDataFrame([(j, [float(v) for v in c]) for j, c in centers.items()],
                                 "cluster_id INT, center ARRAY<DOUBLE>")


def predict_segment(points: DataFrame, centers: DataFrame | None, *also: str) -> DataFrame:
    """Nearest saved centroid per point; without a model every point gets 3. Keeps the columns ``also``."""
    if centers is None:
        return points.select("user_id", *also, F.lit(3).alias("cluster_id"), F.lit(None).cast("double").alias("distance"))
    rows = sorted(centers.collect(), key=lambda r: r["cluster_id"])
    if not rows:
        return predict_segment(points, None, *also)
    ids = [r["cluster_id"] for r in rows]
    near = nearest_center(F.col("z"), [list(r["center"]) for r in rows])
    id_map = F.element_at(F.array(*[F.lit(i) for i in ids]), near["cluster_id"] + 1)
    return points.select("user_id", *also, id_map.cast("int").alias("cluster_id"), F.sqrt(near["d2"]).alias("distance"))


# ---------------------------------------------------------------- silhouette

def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``.

    Squares come from one matrix product. Where they nearly cancel out, the
    difference of the two rows is taken instead.
    """
    a2, b2 = (a * a).sum(1), (b * b).sum(1)
    d2 = np.column_stack([-2 * a, a2, np.ones(len(a))]) @ np.column_stack([b, np.ones(len(b)), b2]).T
    i, j = np.divmod(np.flatnonzero(d2 <= 1e-6 * a2[:, None]), len(b))
    d2[i, j] = ((a[i] - b[j]) ** 2).sum(1)
    return np.sqrt(d2, out=d2)


def _distance_sums(anchors: pd.DataFrame, points: pd.DataFrame, both_ways: bool) -> pd.DataFrame:
    """Per anchor and label the sum of distances to these points; ``both_ways`` also per point to these anchors."""
    if anchors.empty or points.empty:
        return pd.DataFrame({"user_id": [], "own": [], "label": [], "distance": []}).astype(
            {"user_id": "int64", "own": "int64", "label": "int64"})
    sides = [rows.sort_values("label") for rows in (anchors, points)]
    (a, b), (a_codes, b_codes) = ([np.stack(r["z"].to_numpy()) for r in sides], [pd.factorize(r["label"])[0] for r in sides])
    a_sums, b_sums = np.zeros((len(a), b_codes[-1] + 1)), np.zeros((len(b), a_codes[-1] + 1))
    for i in range(0, len(a), TILE_POINTS):
        for j in range(0, len(b), TILE_POINTS):
            rows, columns = slice(i, i + TILE_POINTS), slice(j, j + TILE_POINTS)
            d = _distances(a[rows], b[columns])
            labels, starts = np.unique(b_codes[columns], return_index=True)
            a_sums[rows, labels] += np.add.reduceat(d, starts, axis=1)
            if both_ways:
                labels, starts = np.unique(a_codes[rows], return_index=True)
                for label, first, end in zip(labels, starts, [*starts[1:], len(d)]):
                    b_sums[columns, label] += d[first:end].sum(0)

    def long(rows, others, sums):
        labels = others["label"].unique()
        return pd.DataFrame({"user_id": np.repeat(rows["user_id"].to_numpy(), len(labels)), "own": np.repeat(rows["label"].to_numpy(), len(labels)),
                             "label": np.tile(labels, len(rows)), "distance": sums.ravel()})
    out = long(*sides, a_sums)
    return pd.concat([out, long(*sides[::-1], b_sums)]) if both_ways else out


def block_count(rows: int, labels: int) -> int:
    """Blocks of ``BLOCK_POINTS`` rows, or up to 16 times as large once there are enough to keep many tasks busy."""
    largest = max(BLOCK_POINTS, min(16 * BLOCK_POINTS, 2 ** 22 // max(1, labels)))
    return max(1, min(math.ceil(rows / BLOCK_POINTS), 12), math.ceil(rows / largest))


def silhouette_values(anchors: DataFrame, points: DataFrame) -> DataFrame:
    """(user_id, s): the silhouette of every anchor among all ``points`` (both: user_id, z, label).

    Both sides are dealt into blocks by a hash of the id, and every block of
    anchors meets every block of points in a task of its own. The tasks hand on
    one sum of distances per anchor and label. If the anchors are the points
    themselves, two blocks meet once and serve both.
    """
    same = anchors is points
    size = points.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("labels")).first()
    n_points = block_count(size["n"], size["labels"])
    n_anchors = n_points if same else block_count(anchors.count(), size["labels"])
    meetings = n_anchors * (n_anchors + 1) // 2 if same else n_anchors * n_points

    def dealt(rows, own, count, other, first, last):
        rows = rows.select(*[F.col(c).alias(c) for c in ("user_id", "z", "label")])  # both sides may be one table
        rows = rows.withColumn(own, F.pmod(F.xxhash64("user_id"), F.lit(count)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(first, last))).repartition(
            meetings, "anchor_block", "point_block").groupBy("anchor_block", "point_block")

    def sums_of_blocks(key, some, others):
        return _distance_sums(some, others, same and key[0] != key[1])
    first, last = F.lit(0), F.lit(n_points - 1)
    sums = (dealt(anchors, "anchor_block", n_anchors, "point_block", F.col("anchor_block") if same else first, last)
            .cogroup(dealt(points, "point_block", n_points, "anchor_block", first, F.col("point_block") if same else F.lit(n_anchors - 1)))
            .applyInPandas(sums_of_blocks, "user_id BIGINT, own BIGINT, label BIGINT, distance DOUBLE"))
    members = points.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    total = sums.groupBy("user_id", "own", "label").agg(F.sum("distance").alias("distance")).join(members, "label")
    is_own = F.col("label") == F.col("own")
    ab = total.groupBy("user_id").agg(
        F.max(F.when(is_own, F.col("members"))).alias("mates"),
        F.max(F.when(is_own & (F.col("members") > 1), F.col("distance") / (F.col("members") - 1))).alias("a"),
        F.min(F.when(~is_own, F.col("distance") / F.col("members"))).alias("b"))
    largest = F.greatest("a", "b")
    s = F.when((F.col("mates") > 1) & (largest > 0), (F.col("b") - F.col("a")) / largest).otherwise(F.lit(0.0))
    return ab.select("user_id", s.alias("s"))


def silhouette(points: DataFrame, label_col: str = "label", sample: int | None = None,
               seed: int = SEED) -> dict:
    """Mean silhouette of a labelling of ``points`` (user_id, z, <label_col>).

    ``sample=None`` is exact: every point is an anchor. With ``sample`` set, the
    ``sample`` points with the smallest hashes are scored against all points
    (error <= 0.05 with probability >= 0.99 for 10,000 anchors, by Hoeffding's
    bound). Only the mean and the size of each label reach the driver.
    Returns dict(silhouette, n_points, n_labels, anchors).
    """
    pts = points.select("user_id", "z", F.col(label_col).cast("long").alias("label"))
    stats = pts.groupBy("label").count().agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("label").alias("k")).first()
    n, k = stats["n"], stats["k"]
    if not (2 <= k <= n - 1):
        return {"silhouette": None, "n_points": n, "n_labels": k, "anchors": 0}
    pts = pts.filter(F.col("label").isNotNull())
    anchors = pts
    if sample is not None and sample < n:
        anchors = pts.orderBy(F.xxhash64(F.col("user_id"), F.lit(seed)), "user_id").limit(sample)
    mean = silhouette_values(anchors, pts).agg(F.avg("s").alias("s"), F.count(F.lit(1)).alias("n")).first()
    return {"silhouette": mean["s"], "n_points": n, "n_labels": k, "anchors": mean["n"]}


# ---------------------------------------------------------------- tables

def segment_dim_upsert(segments: DataFrame) -> DataFrame:
    """Existing rows unchanged, plus each missing default id with its default name."""
    spark = segments.sparkSession
    defaults = spark.createDataFrame([(i, n, DEFAULT_SEGMENT_DESCRIPTIONS[i]) for i, n in DEFAULT_SEGMENTS],
                                     "id INT, name STRING, description STRING")
    existing = segments.select(F.col("id").cast("int").alias("id"), "name", "description")
    return existing.unionByName(defaults.join(existing.select("id"), "id", "left_anti"))


def segment_writeback(users: DataFrame, scores: DataFrame) -> DataFrame:
    """New users snapshot: scored users get their label, the rest keep cluster_id."""
    s = scores.select(F.col("user_id").alias("_sid"), F.col("cluster_id").cast("int").alias("_new"))
    j = users.join(s, F.col("id") == F.col("_sid"), "left")
    cols = [F.coalesce("_new", "cluster_id").cast("int").alias("cluster_id") if c == "cluster_id" else F.col(c)
            for c in users.columns]
    return j.select(*cols)


SEGMENT_DIM_UPSERT_SQL = """
SELECT id, name, description FROM segments
UNION ALL
SELECT d.id, d.name, d.description FROM (VALUES
  (0, 'Frugal Savers', 'Keeps spending low and balances steady.'),
  (1, 'Average Spenders', 'Spends regularly on everyday needs.'),
  (2, 'High-Value Transactors', 'Moves large amounts often.'),
  (3, 'New/Infrequent Users', 'Few or recent transactions.')) AS d(id, name, description)
WHERE d.id NOT IN (SELECT id FROM segments)
"""


# Functions of this module run inside Spark tasks; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
