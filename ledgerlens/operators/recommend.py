"""Product recommendations: rule filter plus cosine ranking of term vectors.

A recommendation depends only on the customer's *profile*: (segment name,
need), where need comes from the forecast trend. So the ranking runs once per
profile, over the product catalogue (a fixed-size dimension), and the small
(profile x top-k) table is joined to customers by profile. Customers never
meet products directly, and no customer row is ever paired with all products.

Text vectors are feature-hashed term counts (lexical, not semantic): lower-case,
split on anything that is not a letter or digit, bucket each token by the
first 8 hex digits of its MD5 modulo 256.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import DEFAULT_SEGMENTS, UNKNOWN_SEGMENT, trim_whitespace
from ledgerlens.session import materialize


DIMENSION = 256
TOP_K = 5
CHAT_TOP_K = 3
NEEDS = ("credit", "surplus", "none")

# Query phrase per segment name; any other segment uses the fallback phrase.
SEGMENT_PHRASES = {
    "Frugal Savers": "low cost savings account conservative investment",
    "High-Value Transactors": "premium credit card rewards high limit",
    "Average Spenders": "standard checking account balanced financial products",
}
FALLBACK_PHRASE = "beginner friendly basic banking"

# Query phrase per financial need; a customer without a forecast adds none.
NEED_PHRASES = {
    "credit": "credit line loan budgeting tool financial assistance",
    "surplus": "investment savings high yield growth",
}

# Tag keywords, matched as lower-case substrings of the product tags.
NEED_TAGS = {
    "credit": ("credit", "loan", "budgeting"),
    "surplus": ("investment", "savings", "high-yield"),
}
SEGMENT_TAGS = {
    "Frugal Savers": ("low-fee", "savings", "conservative"),
    "High-Value Transactors": ("premium", "rewards", "high-limit"),
    "Average Spenders": ("standard", "balanced", "everyday"),
}


# ---------------------------------------------------------------- text

def product_text(products: DataFrame) -> DataFrame:
    """(product_id, text): name, category, description and non-empty tags, space-joined."""
    return products.select(F.col("id").alias("product_id"),
                           F.concat_ws(" ", "name", "category", "description", F.nullif(F.col("tags"), F.lit("")))
                           .alias("text"))


def token_bucket(token: Column, dim: int = DIMENSION) -> Column:
    """First 8 hex digits of the token's MD5 (UTF-8), as an unsigned number, modulo ``dim``."""
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint"), F.lit(dim)).cast("int")


def term_counts(df: DataFrame, keys: list[str], text: str = "text", dim: int = DIMENSION) -> DataFrame:
    """(keys..., terms map<bucket, count>, norm double): how often each bucket's tokens occur in each text.

    Tokens are exploded and counted per (text, bucket) with partial
    aggregation, so long texts and many texts both scale linearly.
    """
    tokens = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{Nd}]+"), lambda t: t != "")
    exploded = df.select(*keys, F.explode_outer(tokens).alias("_tok"))
    counts = (exploded.groupBy(*keys, token_bucket(F.col("_tok"), dim).alias("_b"))
              .agg(F.count("_tok").alias("_n")))
    per_text = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("_n") > 0, F.struct("_b", "_n")))).alias("_m"))
    norm = F.sqrt(F.aggregate(F.map_values("_m"), F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    return per_text.select(*keys, F.col("_m").alias("terms"), norm.alias("norm"))


def term_vectors(df: DataFrame, keys: list[str], text: str = "text", dim: int = DIMENSION) -> DataFrame:
    """(keys..., vector array<float>, norm double): token counts per bucket of each text.

    The finished vector is a materialized column, cheap to read many times.
    """
    vec = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                      lambda i: F.coalesce(F.element_at(F.col("terms"), i), F.lit(0)).cast("float"))
    return term_counts(df, keys, text, dim).select(*keys, vec.alias("vector"), "norm")


def unit(vec: Column, norm: Column) -> Column:
    """Divide by the Euclidean length ``norm``; an all-zero vector stays zero."""
    return F.transform(vec, lambda x: F.when(norm > 0, x.cast("double") / norm).otherwise(F.lit(0.0)).cast("float"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, v: acc + v)


def encoded_vectors(df: DataFrame, keys: list[str], encode, dim: int, text: str = "text") -> DataFrame:
    """(keys..., vector array<float>, norm double) from a caller's text encoder.

    ``encode`` maps a pandas Series of texts to an (n, dim) array; it runs on
    executors over Arrow batches, so a model is loaded once per task, not per row.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        for pdf in batches:
            vecs = np.asarray(encode(pdf[text]), dtype=np.float32).reshape(len(pdf), dim)
            out = pdf[keys].reset_index(drop=True)
            out["vector"] = list(vecs)
            out["norm"] = np.sqrt((vecs.astype(np.float64) ** 2).sum(axis=1))
            yield out

    schema = df.select(*keys).schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return df.select(*keys, text).mapInPandas(run, f"{schema}, vector array<float>, norm double")


def product_vectors(products: DataFrame, encode=None, dim: int = DIMENSION) -> DataFrame:
    """(product_id, embedding): unit-length vector per product.

    Hashed term counts by default; ``encode`` (with its ``dim``) plugs in a
    caller's text encoder instead.
    """
    texts = product_text(products)
    tv = term_vectors(texts, ["product_id"]) if encode is None else encoded_vectors(texts, ["product_id"], encode, dim)
    return tv.select("product_id", unit(F.col("vector"), F.col("norm")).alias("embedding"))


# ---------------------------------------------------------------- profiles

def profile_names(segments: DataFrame) -> DataFrame:
    """Every segment name a customer can carry: stored names, defaults and 'Unknown'."""
    spark = segments.sparkSession
    fixed = spark.createDataFrame([(n,) for _, n in DEFAULT_SEGMENTS] + [(UNKNOWN_SEGMENT,)], "segment_name STRING")
    return segments.select(F.col("name").alias("segment_name")).unionByName(fixed).distinct()


def default_profiles(spark) -> DataFrame:
    """The 15 profiles: four default segments and 'Unknown', times three needs."""
    names = [n for _, n in DEFAULT_SEGMENTS] + [UNKNOWN_SEGMENT]
    return spark.createDataFrame([(s, n) for s in names for n in NEEDS], "segment_name STRING, need STRING")


def with_needs(names: DataFrame) -> DataFrame:
    needs = F.array(*[F.lit(n) for n in NEEDS])
    return names.select("segment_name", F.explode(needs).alias("need"))


def search_query(profiles: DataFrame) -> DataFrame:
    """(segment_name, need, query) text per profile."""
    seg = F.lit(FALLBACK_PHRASE)
    for name, phrase in SEGMENT_PHRASES.items():
        seg = F.when(F.col("segment_name") == name, F.lit(phrase)).otherwise(seg)
    need = F.lit(None).cast("string")
    for name, phrase in NEED_PHRASES.items():
        need = F.when(F.col("need") == name, F.lit(phrase)).otherwise(need)
    return profiles.select("segment_name", "need", F.concat_ws(" ", seg, need).alias("query"))


def _has_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def product_eligibility(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """(segment_name, need, product_id) kept by the rule filter.

    A theta join of the small profile table with the catalogue; the planner
    broadcasts the smaller side by its size in bytes.
    """
    tags = F.lower(F.coalesce(F.col("tags"), F.lit("")))
    target = F.lower(F.coalesce(F.col("target_cluster"), F.lit("")))
    seg, need = F.col("segment_name"), F.col("need")
    cond = (((need == "credit") & _has_any(tags, NEED_TAGS["credit"]))
            | ((need == "surplus") & _has_any(tags, NEED_TAGS["surplus"])))
    for name, words in SEGMENT_TAGS.items():
        cond = cond | ((seg == name) & _has_any(tags, words))
    cond = cond | target.contains(F.lower(seg))
    p = products.select(F.col("id").alias("product_id"), "tags", "target_cluster")
    prof = profiles.select("segment_name", "need")
    return (p.join(prof, cond, "inner")
            .select("segment_name", "need", "product_id"))


def eligibility_fallback(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """Eligible products per profile, or the whole catalogue when none is eligible."""
    elig = product_eligibility(products, profiles)
    empty = profiles.select("segment_name", "need").join(elig.select("segment_name", "need").distinct(),
                                                         ["segment_name", "need"], "left_anti")
    everything = empty.crossJoin(products.select(F.col("id").alias("product_id")))
    return (elig.withColumn("fallback", F.lit(False))
            .unionByName(everything.select("segment_name", "need", "product_id", F.lit(True).alias("fallback"))))


def query_vectors(profiles: DataFrame, encode=None, dim: int = DIMENSION) -> DataFrame:
    queries, keys = search_query(profiles), ["segment_name", "need"]
    tv = term_vectors(queries, keys, "query") if encode is None else encoded_vectors(queries, keys, encode, dim, "query")
    return tv.select("segment_name", "need", unit(F.col("vector"), F.col("norm")).alias("qvec"))


def cosine_search(products: DataFrame, profiles: DataFrame, encode=None, dim: int = DIMENSION) -> DataFrame:
    """Score of every product against every profile query, ranked best first.

    ``encode`` (with its ``dim``) is a caller's text encoder for both sides.
    """
    q = query_vectors(profiles, encode, dim)
    pv = product_vectors(products, encode, dim)
    scored = q.crossJoin(pv).select("segment_name", "need", "product_id",
                                  dot(F.col("qvec"), F.col("embedding")).alias("score"))
    w = Window.partitionBy("segment_name", "need").orderBy(F.col("score").desc(), F.col("product_id").asc())
    return scored.select("*", F.row_number().over(w).cast("int").alias("rank"))


def term_matches(texts: DataFrame, key: str, products: DataFrame, k: int) -> DataFrame:
    """(key, product_id, score): cosine of each text with the products that can be among its best ``k``.

    The products' terms form an inverted index. A text meets only the products
    that share a term with it, and the products of two terms' counts add up to
    the inner product. Products without a common term score 0; of these only the
    ones with the smallest ids can be among the best, so ``2 k`` of them are added.
    """
    own = term_counts(texts, [key]).select(key, F.col("norm").alias("length"), "terms")
    index = term_counts(product_text(products), ["product_id"]).select(
        "product_id", F.col("norm").alias("product_length"), F.explode("terms").alias("term", "product_count"))
    shared = own.select(key, "length", F.explode("terms").alias("term", "count")).join(index, "term").select(
        key, "product_id", (F.col("count") * F.col("product_count")).alias("part"), (F.col("length") * F.col("product_length")).alias("lengths"))
    first = products.select(F.col("id").alias("product_id")).orderBy("product_id").limit(2 * k)
    none = own.select(key).crossJoin(F.broadcast(first)).select(
        key, "product_id", F.lit(0).cast("bigint").alias("part"), F.lit(None).cast("double").alias("lengths"))
    return shared.union(none).groupBy(key, "product_id").agg(
        (F.sum("part") / F.coalesce(F.max("lengths"), F.lit(1.0))).alias("score"))


def message_search(messages: DataFrame, products: DataFrame, k: int = 3, encode=None, dim: int = DIMENSION) -> DataFrame:
    """Best ``k`` products for every non-blank message (``messages``: id, message).

    Messages and products go through the same encoder: hashed term counts, or
    a caller's ``encode`` with its ``dim``. Term counts are matched through an
    inverted index; the dense vectors of an encoder are compared with the whole
    catalogue, which has a fixed size.
    """
    asked = (messages.select(F.col("id").alias("request_id"), trim_whitespace(F.col("message")).alias("text"))
             .filter("text != ''"))
    if encode is None:
        scored = term_matches(asked, "request_id", products, k)
    else:
        m = encoded_vectors(asked, ["request_id"], encode, dim).select("request_id", F.col("vector").alias("a"), F.col("norm").alias("na"))
        p = encoded_vectors(product_text(products), ["product_id"], encode, dim).select(
            "product_id", F.col("vector").alias("b"), F.col("norm").alias("nb"))
        lengths = F.col("na") * F.col("nb")
        scored = m.crossJoin(p).select("request_id", "product_id", F.when(
            lengths > 0, dot(F.col("a"), F.col("b")) / F.nullif(lengths, F.lit(0.0))).otherwise(F.lit(0.0)).alias("score"))
    w = Window.partitionBy("request_id").orderBy(F.round("score", 6).desc(), "product_id")
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("request_id", "rank", "product_id", "score"))


def profile_top_k(products: DataFrame, profiles: DataFrame, k: int = TOP_K, encode=None,
                  dim: int = DIMENSION) -> DataFrame:
    """Best k candidates per profile: (segment_name, need, rank, product_id, score).

    Written once to the shared folder: it is small, read by every customer
    join, and the planner knows the size of a finished table.
    """
    cand = eligibility_fallback(products, profiles).select("segment_name", "need", "product_id")
    scores = cosine_search(products, profiles, encode, dim).select("segment_name", "need", "product_id", "score")
    j = cand.join(scores, ["segment_name", "need", "product_id"])
    w = Window.partitionBy("segment_name", "need").orderBy(F.col("score").desc(), F.col("product_id").asc())
    return materialize(j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
                       .select("segment_name", "need", "rank", "product_id", "score"), "profile_top_k")


def recommend_top_k(customer_profiles: DataFrame, products: DataFrame, profiles: DataFrame,
                    k: int = TOP_K, encode=None, dim: int = DIMENSION) -> DataFrame:
    """Top k products per customer (customer_profiles: user_id, segment_name, need).

    The per-profile table has at most profiles x k rows. Below the planner's
    broadcast threshold the customer side is not shuffled.
    """
    top = profile_top_k(products, profiles, k, encode, dim)
    attrs = products.select(F.col("id").alias("product_id"), "name", "category", "interest_rate", "fees",
                            "min_balance", "tags")
    top = top.join(attrs, "product_id")
    return (customer_profiles.join(top, ["segment_name", "need"])
            .select("user_id", "rank", "product_id", "name", "category", "interest_rate", "fees", "min_balance",
                    "tags", "score"))


def offer_details(recs: DataFrame) -> DataFrame:
    def shown(c):
        return F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit(None).cast("double")).otherwise(F.col(c))
    return recs.select("user_id", "rank", shown("interest_rate").alias("shown_rate"),
                       shown("fees").alias("shown_fees"), shown("min_balance").alias("shown_min_balance"),
                       shown("score").alias("shown_score"),
                       F.when(F.col("score").isNull(), F.lit(0.0)).otherwise(F.least(F.col("score"), F.lit(1.0)))
                       .alias("score_bar"))


def recommendation_coverage(recs: DataFrame, products: DataFrame) -> DataFrame:
    counts = recs.groupBy("product_id").agg(F.count_distinct("user_id").alias("customers"),
                                            F.count_distinct(F.when(F.col("rank") == 1, F.col("user_id"))).alias("top1"))
    return (products.select(F.col("id").alias("product_id")).join(counts, "product_id", "left")
            .select("product_id", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("top1", F.lit(0)).cast("bigint").alias("top1")))


PRODUCT_TEXT_SQL = """
SELECT id AS product_id, concat_ws(' ', name, category, description, nullif(tags, '')) AS text FROM bank_products
"""

_DUCK_TAGS = "lower(coalesce(p.tags, ''))"
_DUCK_ELIGIBLE = f"""
    (pr.need = 'credit' AND ({_DUCK_TAGS} LIKE '%credit%' OR {_DUCK_TAGS} LIKE '%loan%' OR {_DUCK_TAGS} LIKE '%budgeting%'))
 OR (pr.need = 'surplus' AND ({_DUCK_TAGS} LIKE '%investment%' OR {_DUCK_TAGS} LIKE '%savings%' OR {_DUCK_TAGS} LIKE '%high-yield%'))
 OR (pr.segment_name = 'Frugal Savers' AND ({_DUCK_TAGS} LIKE '%low-fee%' OR {_DUCK_TAGS} LIKE '%savings%' OR {_DUCK_TAGS} LIKE '%conservative%'))
 OR (pr.segment_name = 'High-Value Transactors' AND ({_DUCK_TAGS} LIKE '%premium%' OR {_DUCK_TAGS} LIKE '%rewards%' OR {_DUCK_TAGS} LIKE '%high-limit%'))
 OR (pr.segment_name = 'Average Spenders' AND ({_DUCK_TAGS} LIKE '%standard%' OR {_DUCK_TAGS} LIKE '%balanced%' OR {_DUCK_TAGS} LIKE '%everyday%'))
 OR contains(lower(coalesce(p.target_cluster, '')), lower(pr.segment_name))
"""
_DUCK_PROFILES = """
    (SELECT s.segment_name, n.need FROM
      (VALUES ('Frugal Savers'), ('Average Spenders'), ('High-Value Transactors'), ('New/Infrequent Users'), ('Unknown')) s(segment_name),
      (VALUES ('credit'), ('surplus'), ('none')) n(need)) pr
"""

PRODUCT_ELIGIBILITY_SQL = f"""
SELECT pr.segment_name, pr.need, p.id AS product_id FROM {_DUCK_PROFILES} JOIN bank_products p ON {_DUCK_ELIGIBLE}
"""

ELIGIBILITY_FALLBACK_SQL = f"""
WITH e AS (SELECT pr.segment_name, pr.need, p.id AS product_id FROM {_DUCK_PROFILES} JOIN bank_products p ON {_DUCK_ELIGIBLE}),
pro AS (SELECT * FROM {_DUCK_PROFILES})
SELECT segment_name, need, product_id, false AS fallback FROM e
UNION ALL
SELECT pro.segment_name, pro.need, p.id, true FROM pro CROSS JOIN bank_products p
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.segment_name = pro.segment_name AND e.need = pro.need)
"""

_PROFILE_QUERIES_SQL = " UNION ALL ".join(
    f"SELECT '{seg}' AS segment_name, '{need}' AS need, "
    f"'{' '.join(x for x in (SEGMENT_PHRASES.get(seg, FALLBACK_PHRASE), NEED_PHRASES.get(need)) if x)}' AS text"
    for seg in [n for _, n in DEFAULT_SEGMENTS] + [UNKNOWN_SEGMENT] for need in NEEDS)

_TEXTS_SQL = f"""
    SELECT 'product' AS source, id, concat_ws(' ', name, category, description, nullif(tags, '')) AS text
    FROM bank_products
    UNION ALL
    SELECT 'query', row_number() OVER (ORDER BY text), text FROM (SELECT DISTINCT text FROM ({_PROFILE_QUERIES_SQL}))
"""

_VECTORS_SQL = """
    tok AS (SELECT source, id, unnest(regexp_split_to_array(lower(text), '[^\\p{{L}}\\p{{Nd}}]+')) AS tok FROM t),
    cnt AS (SELECT source, id, CAST(('0x' || substr(md5(tok), 1, 8))::BIGINT % 256 AS INTEGER) AS b, count(*) AS n
            FROM tok WHERE tok <> '' GROUP BY ALL),
    m AS (SELECT t.source, t.id, map_from_entries(list((cnt.b, cnt.n)) FILTER (WHERE cnt.b IS NOT NULL)) AS m
          FROM t LEFT JOIN cnt ON t.source = cnt.source AND t.id = cnt.id GROUP BY t.source, t.id),
    v AS (SELECT source, id,
                 list_transform(range(256), lambda i: CAST(coalesce(element_at(m, i)[1], 0) AS FLOAT)) AS vector
          FROM m)
"""

EMBED_TEXT_SQL = f"""
WITH t AS ({_TEXTS_SQL}), {_VECTORS_SQL.format()}
SELECT source, CAST(id AS BIGINT) AS id, vector FROM v
"""

_UNIT_SQL = """
    u AS (SELECT source, id, sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * x))) AS norm, vector FROM v),
    e AS (SELECT source, id, list_transform(vector, lambda x: CAST(CASE WHEN norm > 0 THEN x / norm ELSE 0 END AS FLOAT))
                 AS embedding FROM u)
"""

PRODUCT_VECTORS_SQL = f"""
WITH t AS ({_TEXTS_SQL}), {_VECTORS_SQL.format()}, {_UNIT_SQL}
SELECT CAST(id AS BIGINT) AS product_id, embedding FROM e WHERE source = 'product'
"""

COSINE_SEARCH_SQL = f"""
WITH t AS (SELECT 'product' AS source, id, concat_ws(' ', name, category, description, nullif(tags, '')) AS text
           FROM bank_products
           UNION ALL
           SELECT segment_name || '|' || need, 0, text FROM ({_PROFILE_QUERIES_SQL})),
{_VECTORS_SQL.format()}, {_UNIT_SQL},
s AS (SELECT split_part(q.source, '|', 1) AS segment_name, split_part(q.source, '|', 2) AS need,
             CAST(p.id AS BIGINT) AS product_id,
             list_sum(list_transform(range(256), lambda i: CAST(q.embedding[i + 1] AS DOUBLE) * p.embedding[i + 1]))
               AS score
      FROM e q JOIN e p ON q.source <> 'product' AND p.source = 'product')
SELECT segment_name, need, product_id, score,
       CAST(row_number() OVER (PARTITION BY segment_name, need ORDER BY score DESC, product_id) AS INTEGER) AS rank
FROM s
"""


# Functions of this module run inside Spark tasks; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
