"""Data quality: declared constraints, typed dimension loads and repeated ledger loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Required (NOT NULL) columns per stored table.
REQUIRED = {
    "bank_users": ("id", "username", "email", "role"),
    "ledger": ("id", "user_id", "date", "category", "balance"),
    "segments": ("id", "name"),
    "bank_products": ("id", "name", "category", "description"),
    "chat_history": ("id", "user_id", "user_message", "ai_response"),
}
# Columns whose values must not repeat, compared as exact text.
UNIQUE = {
    "bank_users": ("id", "username", "email"),
    "ledger": ("id",),
    "segments": ("id",),
    "bank_products": ("id",),
    "chat_history": ("id",),
}
VIOLATION_SCHEMA = "table_name STRING, column_name STRING, rule STRING, value STRING, violations BIGINT"

# Columns that make two ledger rows copies of one load (NULL equals NULL).
COPY_KEY = ("user_id", "date", "category", "debit", "credit", "balance")


def not_null_violations(name: str, df: DataFrame) -> DataFrame:
    cols = REQUIRED[name]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], list(cols), "column_name", "violations")
    return long.filter(F.col("violations") > 0).select(
        F.lit(name).alias("table_name"), "column_name", F.lit("not_null").alias("rule"),
        F.lit(None).cast("string").alias("value"), F.col("violations").cast("bigint"))


def unique_violations(name: str, df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values; a partial aggregate, then only repeated keys survive."""
    rep = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") > 1)
    return rep.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                      F.lit("unique").alias("rule"), F.col(column).cast("string").alias("value"),
                      F.col("n").cast("bigint").alias("violations"))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        parts.append(not_null_violations(name, df))
        parts.extend(unique_violations(name, df, c) for c in UNIQUE[name])
    return reduce(DataFrame.unionByName, parts)


# Column -> the table whose ids it holds.
REFERENCES = {
    ("bank_users", "cluster_id"): "segments",
    ("ledger", "user_id"): "bank_users",
    ("chat_history", "user_id"): "bank_users",
}


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, rows): every id that its target table doesn't have.

    Rows are counted per id before the shuffle, so only distinct ids meet the
    target's ids, however many rows one of them has.
    """
    def dangling(name, column, target):
        held = tables[name].filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("bigint").alias("value")).agg(
            F.count(F.lit(1)).alias("rows"))
        known = tables[target].select(F.col("id").cast("bigint").alias("value"))
        return held.join(known, "value", "left_anti").select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
    return reduce(DataFrame.unionByName, [dangling(*key, target) for key, target in REFERENCES.items()])


DANGLING_REFERENCES_SQL = """
SELECT 'bank_users' AS table_name, 'cluster_id' AS column_name, CAST(cluster_id AS BIGINT) AS value, count(*) AS rows
FROM bank_users WHERE cluster_id IS NOT NULL AND cluster_id NOT IN (SELECT id FROM segments) GROUP BY cluster_id
UNION ALL
SELECT 'ledger', 'user_id', user_id, count(*) FROM ledger
WHERE user_id NOT IN (SELECT id FROM bank_users) GROUP BY user_id
UNION ALL
SELECT 'chat_history', 'user_id', user_id, count(*) FROM chat_history
WHERE user_id NOT IN (SELECT id FROM bank_users) GROUP BY user_id
"""


def _unique_keys(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).select(column)


def clean_dimension(name: str, df: DataFrame) -> DataFrame:
    """Rows with defaults applied that meet NOT NULL and uniqueness (uniqueness over the source)."""
    if name == "bank_users":
        df = df.withColumn("role", F.coalesce(F.col("role"), F.lit("customer")))
    kept = df
    for c in REQUIRED[name]:
        kept = kept.filter(F.col(c).isNotNull())
    for c in UNIQUE[name]:
        kept = kept.join(_unique_keys(df, c), c, "left_semi")
    return kept.select(*df.columns)


def duplicate_load_report(ledger: DataFrame) -> DataFrame:
    """One row per group of copies with at least two rows: keep_id, copies, extra_ids."""
    g = ledger.groupBy(*COPY_KEY).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"),
                                      F.sort_array(F.collect_list("id")).alias("_ids"))
    return g.filter(F.col("copies") >= 2).select(
        "user_id", "date", "category", "keep_id", F.col("copies").cast("bigint").alias("copies"),
        F.filter("_ids", lambda x: x != F.col("keep_id")).alias("extra_ids"))


def ledger_dedupe(ledger: DataFrame) -> DataFrame:
    """The first-loaded (smallest id) row of every group of copies, all columns unchanged.

    ``min_by`` keeps the whole row inside a partial aggregate, so each group
    is reduced map-side and no join back to the ledger is needed.
    """
    cols = ledger.columns
    g = ledger.groupBy(*[F.col(c) for c in COPY_KEY]).agg(F.min_by(F.struct(*cols), F.col("id")).alias("r"))
    return g.select("r.*")


CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, CAST(NULL AS VARCHAR) AS value, "
     f"CAST(count(*) AS BIGINT) AS violations FROM {t} WHERE {c} IS NULL HAVING count(*) > 0"
     for t, cols in REQUIRED.items() for c in cols]
    + [f"SELECT '{t}', '{c}', 'unique', CAST({c} AS VARCHAR), CAST(count(*) AS BIGINT) FROM {t} "
       f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
       for t, cols in UNIQUE.items() for c in cols])

DUPLICATE_LOAD_REPORT_SQL = """
WITH g AS (SELECT user_id, date, category, min(id) AS keep_id, count(*) AS copies, list(id ORDER BY id) AS ids
           FROM ledger GROUP BY user_id, date, category, debit, credit, balance HAVING count(*) >= 2)
SELECT user_id, date, category, keep_id, CAST(copies AS BIGINT) AS copies, list_slice(ids, 2, len(ids)) AS extra_ids
FROM g
"""

LEDGER_DEDUPE_SQL = """
SELECT id, user_id, date, category, debit, credit, balance, description, source_file, loaded_at FROM ledger
WHERE id IN (SELECT min(id) FROM ledger GROUP BY user_id, date, category, debit, credit, balance)
"""

DIMENSION_LOAD_SQL = """
WITH u AS (SELECT id, username, email, coalesce(role, 'customer') AS role FROM bank_users)
SELECT 'bank_users' AS table_name, id FROM u
WHERE id IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL
  AND id IN (SELECT id FROM bank_users GROUP BY id HAVING count(*) = 1)
  AND username IN (SELECT username FROM bank_users GROUP BY username HAVING count(*) = 1)
  AND email IN (SELECT email FROM bank_users GROUP BY email HAVING count(*) = 1)
UNION ALL
SELECT 'segments', CAST(id AS BIGINT) FROM segments
WHERE id IS NOT NULL AND name IS NOT NULL AND id IN (SELECT id FROM segments GROUP BY id HAVING count(*) = 1)
UNION ALL
SELECT 'bank_products', id FROM bank_products
WHERE id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND description IS NOT NULL
  AND id IN (SELECT id FROM bank_products GROUP BY id HAVING count(*) = 1)
"""
