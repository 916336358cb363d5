"""Recommendation jobs: product index, per-profile ranking and per-customer offers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import customers
from ledgerlens.operators import forecasting as fo
from ledgerlens.operators import ledger as lo
from ledgerlens.operators import recommend as ro
from ledgerlens.plans.forecasting import outlook_of
from ledgerlens.session import run_dir
from ledgerlens.sources import Tables
from ledgerlens.sources import snapshots

log = logging.getLogger(__name__)


def need_flags_of(t: Tables, outlook: DataFrame | None = None) -> DataFrame:
    outlook = outlook_of(t) if outlook is None else outlook
    cust = customers(t.bank_users).select(F.col("id").alias("user_id"))
    j = cust.join(outlook.select("user_id", "trend"), "user_id", "left")
    credit = F.coalesce(F.col("trend") == "decreasing", F.lit(False))
    surplus = F.coalesce(F.col("trend") == "increasing", F.lit(False))
    return j.select("user_id", credit.alias("needs_credit"), surplus.alias("has_surplus"),
                    F.when(credit, "credit").when(surplus, "surplus").otherwise("none").alias("need"))


def customer_profiles(t: Tables, outlook: DataFrame | None = None) -> DataFrame:
    """(user_id, segment_name, need) of every customer."""
    seg = lo.user_segment(customers(t.bank_users), t.segments).select(F.col("id").alias("user_id"), "segment_name")
    return seg.join(need_flags_of(t, outlook).select("user_id", "need"), "user_id", "left")


def recommendations_of(t: Tables, k: int = ro.TOP_K, outlook: DataFrame | None = None, encode=None,
                       dim: int = ro.DIMENSION) -> DataFrame:
    profiles = ro.with_needs(ro.profile_names(t.segments))
    return ro.recommend_top_k(customer_profiles(t, outlook), t.bank_products, profiles, k, encode, dim)


def need_flags(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    """Financial need of every customer from its forecast trend over ``horizon`` days."""
    t = Tables(spark, tables_dir)
    return need_flags_of(t, outlook_of(t, horizon))


def search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search text of every (segment name, need) profile a customer can carry."""
    return ro.search_query(ro.with_needs(ro.profile_names(Tables(spark, tables_dir).segments)))


def product_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.product_text(Tables(spark, tables_dir).bank_products)


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term vectors of every product text and of the 12 distinct profile queries."""
    t = Tables(spark, tables_dir)
    prod = ro.product_text(t.bank_products).select(F.lit("product").alias("source"),
                                                   F.col("product_id").alias("id"), "text")
    queries = ro.search_query(ro.default_profiles(spark)).select(F.col("query").alias("text")).distinct()
    numbered = queries.select(F.lit("query").alias("source"),
                              F.row_number().over(Window.orderBy("text")).cast("bigint").alias("id"), "text")
    both = prod.unionByName(numbered)
    return ro.term_vectors(both, ["source", "id"]).select("source", "id", "vector")


def _write_vectors(spark: SparkSession, tables_dir: str, model_dir: str, encode=None,
                   dim: int = ro.DIMENSION) -> tuple[DataFrame, str]:
    vec = ro.product_vectors(Tables(spark, tables_dir).bank_products, encode, dim)
    path = snapshots.write_version(vec, f"{model_dir}/product_vectors")
    return spark.read.parquet(path), path


def product_vectors(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Unit-length product vectors, stored as a table; logs count and dimension."""
    vec, path = _write_vectors(spark, tables_dir, model_dir or run_dir(spark, "models"))
    n = vec.count()
    if n == 0:
        log.error("no products: the product vector table at %s is empty", path)
    else:
        log.info("stored %d product vectors of dimension %d at %s", n, ro.DIMENSION, path)
    return vec


def product_index_build(spark: SparkSession, tables_dir: str, model_dir: str | None = None, encode=None,
                        dim: int = ro.DIMENSION) -> DataFrame:
    """Build and store the product vectors; one report row (status, products, dimension)."""
    model_dir = model_dir or run_dir(spark, "models")
    products = Tables(spark, tables_dir).bank_products
    n = products.count()
    if n == 0:
        report = spark.createDataFrame([("empty", 0, 0)], "status STRING, products BIGINT, dimension INT")
    else:
        vec, _ = _write_vectors(spark, tables_dir, model_dir, encode, dim)
        stored = vec.count()
        report = spark.createDataFrame([("ok", stored, dim)], "status STRING, products BIGINT, dimension INT")
    path = snapshots.write_version(report, f"{model_dir}/product_index_report")
    return spark.read.parquet(path)


def product_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.product_eligibility(Tables(spark, tables_dir).bank_products, ro.default_profiles(spark))


def eligibility_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.eligibility_fallback(Tables(spark, tables_dir).bank_products, ro.default_profiles(spark))


def cosine_search(spark: SparkSession, tables_dir: str, encode=None, dim: int = ro.DIMENSION) -> DataFrame:
    return ro.cosine_search(Tables(spark, tables_dir).bank_products, ro.default_profiles(spark), encode, dim)


def message_product_search(spark: SparkSession, tables_dir: str, k: int = 3, encode=None,
                           dim: int = ro.DIMENSION) -> DataFrame:
    """Best ``k`` products for every incoming message, by a caller's text encoder if given."""
    t = Tables(spark, tables_dir)
    return ro.message_search(t.chat_requests, t.bank_products, k, encode, dim)


def recommend_top_k(spark: SparkSession, tables_dir: str, k: int = ro.TOP_K, encode=None,
                    dim: int = ro.DIMENSION, horizon: int = fo.HORIZON) -> DataFrame:
    """Best ``k`` products of every customer, ranked by a caller's text encoder if given.

    A customer's need follows from its forecast over ``horizon`` days.
    """
    t = Tables(spark, tables_dir)
    return recommendations_of(t, k, outlook_of(t, horizon), encode, dim)


def offer_details(spark: SparkSession, tables_dir: str, k: int = ro.TOP_K, encode=None, dim: int = ro.DIMENSION,
                  horizon: int = fo.HORIZON) -> DataFrame:
    """The products that ``recommend_top_k`` finds, with what the customer gets to read."""
    return ro.offer_details(recommend_top_k(spark, tables_dir, k, encode, dim, horizon))


def recommendation_coverage(spark: SparkSession, tables_dir: str, k: int = ro.TOP_K, encode=None,
                            dim: int = ro.DIMENSION, horizon: int = fo.HORIZON) -> DataFrame:
    """How often each product is among the ``k`` offered to a customer."""
    offers = recommend_top_k(spark, tables_dir, k, encode, dim, horizon)
    return ro.recommendation_coverage(offers, Tables(spark, tables_dir).bank_products)


def at_risk_customers(spark: SparkSession, tables_dir: str, horizon: int = fo.HORIZON) -> DataFrame:
    """Customers whose falling forecast crosses 500 within the horizon, with their top offer."""
    t = Tables(spark, tables_dir)
    outlook = outlook_of(t, horizon)
    risky = outlook.filter(F.col("critical_step").isNotNull() & (F.col("trend") == "decreasing"))
    seg = lo.user_segment(customers(t.bank_users), t.segments).select(F.col("id").alias("user_id"), "segment_name")
    top = recommendations_of(t, 1, outlook).select("user_id", F.col("product_id").alias("top_product_id"))
    return (risky.join(seg, "user_id").join(top, "user_id", "left")
            .select("user_id", "segment_name", "current", "final", "critical_day", "low_day", "top_product_id"))
