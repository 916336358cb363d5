"""Product rules, term vectors and cosine ranking."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import recommend as ro

PRODUCTS = ("id BIGINT, name STRING, category STRING, description STRING, tags STRING, interest_rate DOUBLE, "
            "fees DOUBLE, min_balance DOUBLE, target_cluster STRING")

# A catalogue made up for the test: each product shows one or two of the rules.
SEED = [
    (1, "Tidewater Deposit", "Deposit", "Pays monthly.", "savings, harbour", 1.75, None, 20.0, None),
    (2, "Anchor Overdraft", "Buffer", "Covers a short gap.", "Credit buffer", 9.1, 3.0, None,
     "Average Spenders; FRUGAL SAVERS"),
    (3, "Lantern Bond", "Bond", "Runs for six years.", "investment", 3.3, 12.5, 750.0, ""),
    (4, "Crest Pass", "Travel", "Opens airport lounges.", "premium, travel", None, 140.0, None, None),
    (5, "Kiosk Wallet", "Payments", "Pays with a tap.", "everyday, contactless", None, 0.0, None, "new/infrequent users"),
    (6, "Boatyard Loan", "Lending", "For hulls and sails.", "loan", 7.4, 60.0, None, None),
    (7, "Envelope Coach", "Planner", "Sorts money by purpose.", "budgeting", None, 2.0, None, None),
]

# By need: credit takes 2, 6, 7 and surplus 1, 3. By segment tags or target: frugal
# takes 1, 2; average 2, 5; high-value 4; new users 5; unknown nothing.
EXPECTED = {
    ("Frugal Savers", "credit"): [1, 2, 6, 7], ("Frugal Savers", "surplus"): [1, 2, 3], ("Frugal Savers", "none"): [1, 2],
    ("Average Spenders", "credit"): [2, 5, 6, 7], ("Average Spenders", "surplus"): [1, 2, 3, 5],
    ("Average Spenders", "none"): [2, 5],
    ("High-Value Transactors", "credit"): [2, 4, 6, 7], ("High-Value Transactors", "surplus"): [1, 3, 4],
    ("High-Value Transactors", "none"): [4],
    ("New/Infrequent Users", "credit"): [2, 5, 6, 7], ("New/Infrequent Users", "surplus"): [1, 3, 5],
    ("New/Infrequent Users", "none"): [5],
    ("Unknown", "credit"): [2, 6, 7], ("Unknown", "surplus"): [1, 3],
}


@pytest.fixture(scope="module")
def seed(spark):
    return spark.createDataFrame(SEED, PRODUCTS)


def test_fifteen_profiles(spark, seed):
    rows = ro.eligibility_fallback(seed, ro.default_profiles(spark)).collect()
    got = {}
    for r in rows:
        got.setdefault((r["segment_name"], r["need"]), []).append((r["product_id"], r["fallback"]))
    for key, ids in EXPECTED.items():
        assert sorted(p for p, _ in got[key]) == ids and not any(f for _, f in got[key])
    assert sorted(got[("Unknown", "none")]) == [(i, True) for i in range(1, 8)]


def brute_vector(text):
    v = [0] * ro.DIMENSION
    for tok in re.findall(r"[^\W_]+", text.lower()):
        v[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % ro.DIMENSION] += 1
    return v


def test_term_vectors_match_python_hashing(spark):
    # made-up texts with punctuation, case, digits, accents and an empty text
    texts = [(1, "Crédit card, CREDIT-card!! 2024 rates"), (2, "   "), (3, "naïve façade; ümlaut_x y")]
    df = spark.createDataFrame(texts, "id BIGINT, text STRING")
    got = {r["id"]: r["vector"] for r in ro.term_vectors(df, ["id"]).collect()}
    for i, text in texts:
        assert got[i] == [float(x) for x in brute_vector(text)]


def test_cosine_scores_and_ranking(spark, seed):
    out = ro.cosine_search(seed, ro.default_profiles(spark)).collect()
    assert len(out) == 15 * 7
    texts = {r[0]: " ".join(x for x in (r[1], r[2], r[3], r[4]) if x) for r in SEED}
    for r in out:
        q = ro.SEGMENT_PHRASES.get(r["segment_name"], ro.FALLBACK_PHRASE)
        if r["need"] in ro.NEED_PHRASES:
            q += " " + ro.NEED_PHRASES[r["need"]]
        a, b = brute_vector(q), brute_vector(texts[r["product_id"]])
        na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
        want = sum(x * y for x, y in zip(a, b)) / (na * nb)
        assert r["score"] == pytest.approx(want, abs=1e-6)
    first = [r for r in out if r["rank"] == 1]
    assert len(first) == 15


def test_top_k_and_offer_display(spark, seed):
    cp = spark.createDataFrame([(10, "Frugal Savers", "none"), (11, "Legacy Club", "credit")],
                               "user_id BIGINT, segment_name STRING, need STRING")
    profiles = ro.with_needs(spark.createDataFrame([("Frugal Savers",), ("Legacy Club",)], "segment_name STRING"))
    recs = ro.recommend_top_k(cp, seed, profiles, k=5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    assert sorted(r["product_id"] for r in by_user[10]) == [1, 2]  # fewer candidates than k
    assert sorted(r["rank"] for r in by_user[11]) == [1, 2, 3]  # credit rule only
    assert sorted(r["product_id"] for r in by_user[11]) == [2, 6, 7]
    shown = ro.offer_details(spark.createDataFrame(
        [(1, 1, 0.0, None, 5.0, 1.7), (1, 2, 2.0, 0.0, 0.0, None)],
        "user_id BIGINT, rank INT, interest_rate DOUBLE, fees DOUBLE, min_balance DOUBLE, score DOUBLE")).collect()
    a, b = sorted(shown, key=lambda r: r["rank"])
    assert (a["shown_rate"], a["shown_min_balance"], a["score_bar"]) == (None, 5.0, 1.0)
    assert (b["shown_fees"], b["shown_score"], b["score_bar"]) == (None, None, 0.0)


def test_unit_vectors(spark, seed):
    for r in ro.product_vectors(seed).collect():
        assert sum(x * x for x in r["embedding"]) == pytest.approx(1.0, abs=1e-5)
    empty = spark.createDataFrame([(1, "x", "y", "", None, None, None, None, None)], PRODUCTS)
    vec = ro.product_vectors(empty.withColumn("name", F.lit("!!")).withColumn("category", F.lit("?"))).collect()
    assert set(vec[0]["embedding"]) == {0.0}


def test_caller_encoder_replaces_hashing(spark, seed):
    import numpy as np

    def letters(texts):
        # a toy encoder made up for the test: counts of a, e and s
        return np.array([[t.lower().count(c) for c in "aes"] for t in texts], dtype=float)

    got = {r["product_id"]: r["embedding"] for r in ro.product_vectors(seed, letters, 3).collect()}
    for pid, name, cat, desc, tags, *_ in SEED:
        text = " ".join(x for x in (name, cat, desc, tags) if x)
        v = np.array([text.lower().count(c) for c in "aes"], dtype=float)
        assert got[pid] == pytest.approx(list(v / np.linalg.norm(v)), abs=1e-6)


def test_index_finds_the_same_products_as_dense_vectors(spark, sf_dir):
    """Every message and profile query against all products, one dense vector each, zero scores included."""
    products = spark.read.parquet(f"{sf_dir}/bank_products.parquet")
    asked = spark.read.parquet(f"{sf_dir}/chat_requests.parquet").select("id", "message").union(spark.createDataFrame(
        [(-1, "!!"), (-2, "zzz qqq"), (-3, "loan " * 500)], "id BIGINT, message STRING")).union(
        ro.search_query(ro.default_profiles(spark)).select(-10 - F.row_number().over(Window.orderBy("segment_name", "need")), "query"))
    catalogue = {r.product_id: np.array(r.vector) for r in ro.term_vectors(ro.product_text(products), ["product_id"]).collect()}
    texts = asked.select("id", F.trim("message").alias("text")).filter("text != ''")
    queries = {r.id: np.array(r.vector) for r in ro.term_vectors(texts, ["id"]).collect()}
    want = []
    for i, q in queries.items():
        cosine = {p: float(q @ v) / ((float(q @ q) * float(v @ v)) ** 0.5 or 1.0) for p, v in catalogue.items()}
        best = sorted(cosine, key=lambda p: (-round(cosine[p], 6), p))[:4]
        want += [(i, rank, p, round(cosine[p], 9)) for rank, p in enumerate(best, 1)]
    got = ro.message_search(asked, products, 4).collect()
    assert sorted((r.request_id, r.rank, r.product_id, round(r.score, 9)) for r in got) == sorted(want)


def test_profiles_ranked_by_a_callers_encoder(spark):
    products = spark.createDataFrame([(1, "a", "x", "short", None), (2, "b", "x", "a much longer text", None)],
                                     "id BIGINT, name STRING, category STRING, description STRING, tags STRING")

    def encode(texts):  # long texts point one way, short ones the other
        return np.array([[1.0, 0.0] if len(t) > 12 else [0.0, 1.0] for t in texts])
    got = ro.cosine_search(products, ro.default_profiles(spark), encode, 2).filter("rank = 1").select("product_id", "score").distinct()
    assert [tuple(r) for r in got.collect()] == [(2, 1.0)]
