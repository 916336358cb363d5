"""k-means fixed point, renumbering, silhouette and nearest-centroid scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.common import FEATURE_NAMES
from ledgerlens.operators import segmentation as so


def _points(spark, arr, labels=None):
    rows = [(i, [float(x) for x in v]) + (() if labels is None else (int(labels[i]),)) for i, v in enumerate(arr)]
    schema = "user_id BIGINT, z ARRAY<DOUBLE>" + ("" if labels is None else ", label INT")
    return spark.createDataFrame(rows, schema)


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        same = lab == lab[i]
        if same.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, len(FEATURE_NAMES)))
    lab = np.arange(120) % 4
    lab[7] = 9  # a point alone in its label scores 0
    r = so.silhouette(_points(spark, x, lab), "label")
    assert r["silhouette"] == pytest.approx(brute_silhouette(x, lab), abs=1e-9)
    assert (r["n_points"], r["n_labels"]) == (120, 5)
    one = so.silhouette(_points(spark, x[:5], np.zeros(5)), "label")
    assert one["silhouette"] is None


def test_kmeans_recovers_planted_clusters_and_is_a_fixed_point(spark):
    rng = np.random.default_rng(11)
    centers = np.zeros((4, len(FEATURE_NAMES)))
    centers[0, 1], centers[1, 1], centers[2, 2], centers[3, 2] = -8.0, 8.0, 8.0, 16.0
    x = np.vstack([c + rng.normal(scale=0.3, size=(40, len(FEATURE_NAMES))) for c in centers])
    pts = _points(spark, x)
    labels, found = so.kmeans_segments(pts)
    lab = {r["user_id"]: r["cluster_id"] for r in labels.collect()}
    groups = [{lab[i] for i in range(k * 40, (k + 1) * 40)} for k in range(4)]
    assert all(len(g) == 1 for g in groups) and len(set().union(*groups)) == 4
    assert lab[0] == 3  # the lowest frequency center becomes segment 3
    arr = np.array([lab[i] for i in range(len(x))])
    for j, c in found.items():
        assert np.allclose(x[arr == j].mean(0), c, atol=1e-4)
    d = ((x[:, None, :] - np.array(list(found.values()))[None]) ** 2).sum(-1)
    assert (d.argmin(1) == arr).all()


def test_predict_nearest_saved_centroid(spark):
    pts = _points(spark, np.array([[0.0] * 13, [10.0] * 13, [5.0] * 13]))
    centers = spark.createDataFrame([(7, [0.0] * 13), (2, [10.0] * 13)], "cluster_id INT, center ARRAY<DOUBLE>")
    out = {r["user_id"]: r for r in so.predict_segment(pts, centers).collect()}
    assert out[0]["cluster_id"] == 7 and out[1]["cluster_id"] == 2
    assert out[2]["cluster_id"] == 2  # equidistant: the smaller id wins
    none = so.predict_segment(pts, None).collect()
    assert {(r["cluster_id"], r["distance"]) for r in none} == {(3, None)}


def test_writeback_and_upsert(spark):
    users = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", None)], "id BIGINT, username STRING, cluster_id INT")
    scores = spark.createDataFrame([(3, 2)], "user_id BIGINT, cluster_id INT")
    got = {r["id"]: r["cluster_id"] for r in so.segment_writeback(users, scores).collect()}
    assert got == {1: None, 2: 1, 3: 2}
    seg = spark.createDataFrame([(1, "Custom", None), (9, "Other", "x")], "id INT, name STRING, description STRING")
    once = so.segment_dim_upsert(seg)
    twice = so.segment_dim_upsert(once)
    assert sorted(r["id"] for r in once.collect()) == [0, 1, 2, 3, 9]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.filter(F.col("id") == 1).collect()[0]["name"] == "Custom"


def test_exact_silhouette_over_several_blocks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, len(FEATURE_NAMES)))
    lab = np.arange(150) % 3
    monkeypatch.setattr(so, "BLOCK_POINTS", 40)  # four blocks of either side
    r = so.silhouette(_points(spark, x, lab), "label")
    assert r["anchors"] == 150
    assert r["silhouette"] == pytest.approx(brute_silhouette(x, lab), abs=1e-9)
    sampled = so.silhouette(_points(spark, x, lab), "label", sample=60)
    assert sampled["anchors"] == 60 and abs(sampled["silhouette"] - r["silhouette"]) < 0.2


def test_distances_of_far_out_points_that_nearly_coincide():
    rng = np.random.default_rng(8)
    a = 1000 + rng.normal(size=(40, len(FEATURE_NAMES)))
    b = np.concatenate([a[:20], a[20:] + 1e-7, -a])
    want = np.sqrt(((a[:, None] - b) ** 2).sum(-1))
    assert so._distances(a, b) == pytest.approx(want, rel=1e-7, abs=0)


def test_points_are_copied_to_few_blocks():
    for n in (1, 150, 20_000, 200_000, 1_200_000):
        blocks = so.block_count(n, 4)
        assert blocks <= max(12, n / 60_000) and n / blocks <= 16 * so.BLOCK_POINTS
    assert 1_200_000 / so.block_count(1_200_000, 1000) <= 2 * so.BLOCK_POINTS  # many labels make many sums


def _flat_points(spark, rows):
    dim = len(FEATURE_NAMES)
    return spark.createDataFrame([(i, [float(v)] * dim) for i, v in enumerate(rows)], "user_id BIGINT, z ARRAY<DOUBLE>")


def test_few_distinct_points_are_their_own_centers(spark):
    labels, centers = so.kmeans_segments(_flat_points(spark, [1] * 6))
    assert {(r["cluster_id"], r["distance"]) for r in labels.collect()} == {(3, 0.0)} and list(centers) == [3]
    labels, centers = so.kmeans_segments(_flat_points(spark, [0, 0, 1, 1, 2]))
    assert {r["user_id"]: r["cluster_id"] for r in labels.collect()} == {0: 3, 1: 3, 2: 0, 3: 0, 4: 1}
    assert sorted(centers) == [0, 1, 3]


def test_distinct_points_that_only_show_after_many_rows(spark):
    late = _flat_points(spark, [1] * 900 + [0, 2, 3])
    assert [p[0] for p in so.distinct_points(late, 4)] == [0, 1, 2, 3]
    assert len(so.distinct_points(late, 2)) == 3  # one more than asked for: there are too many
    assert so.distinct_points(late.limit(0), 4) == []


def test_centers_are_member_means_on_many_points(spark):
    dim = len(FEATURE_NAMES)
    pts = spark.range(20_000).select(F.col("id").alias("user_id"), F.array(*[
        F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 100.0 for i in range(dim)]).alias("z"))
    centers, labelled = so.kmeans_fit(pts)
    means = so.member_means(labelled)
    assert len(centers) == 4
    assert max(abs(a - b) for j, c in enumerate(centers) for a, b in zip(c, means[j])) < 1e-4


def test_a_step_averages_the_members_of_each_center(spark, monkeypatch):
    monkeypatch.setattr(so, "nearest_center", None)  # no array expression per point
    dim = len(FEATURE_NAMES)
    means = so.lloyd_step(_flat_points(spark, [0, 1, 2, 9, 11]), [[0.0] * dim, [4.0] * dim, [10.0] * dim, [99.0] * dim])
    assert means == {0: [1.0] * dim, 2: [10.0] * dim}  # 2 is as near to 4: the smaller label; labels without members drop out
