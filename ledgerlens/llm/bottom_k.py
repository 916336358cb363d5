"""Bottom-k sketches of word shingles.

The sketch of a text is the ``k`` smallest distinct hashes of its shingles, in
ascending order. The sketch of two texts' union is the ``k`` smallest of both
sketches, so sketches of parts merge into that of the whole. From two sketches
follow estimates of the share of common shingles, of containment, and of the
number of distinct shingles. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ranges import bounds_up_to

SHINGLE_WORDS = 5
SIZE = 128


def _words(text: Column) -> Column:
    """Lower-cased words of ``text``: what ASCII white space separates."""
    blanks = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\f\r", " " * 5)
    return F.array_remove(F.split(blanks, " "), "")


def with_sketch(rows: DataFrame, text_col: str, name: str, k: int = SIZE, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``name``: the ``k`` smallest distinct shingle hashes of ``text_col``, ascending.

    A shingle is a run of ``words`` words. A text with fewer words is one
    shingle; a null one or one without words has none.
    """
    others = [c for c in rows.columns if c.lower() != name.lower()]
    quoted = [F.col(f"`{c}`") for c in others]
    tokens = rows.select(*quoted, _words(F.col(text_col)).alias("_tokens"))
    runs = F.transform("_tokens", lambda w, i: F.xxhash64(w, *[F.get("_tokens", i + n) for n in range(1, words)]))
    hashes = tokens.select(*quoted, F.sort_array(F.slice(
        runs, 1, F.greatest(F.size("_tokens") - (words - 1), F.lit(1)))).alias("_hashes"))
    # nearly always the first few hashes hold k distinct ones
    few = hashes.select(*quoted, "_hashes", F.array_distinct(F.slice("_hashes", 1, 2 * k)).alias("_few"))
    enough = (F.size("_few") >= k) | (F.size("_hashes") <= 2 * k)
    return few.select(*quoted, F.slice(F.when(enough, F.col("_few")).otherwise(F.array_distinct("_hashes")), 1, k)
                      .alias(name))


def merge(a: Column, b: Column, k: int = SIZE) -> Column:
    """The sketch of the shingles of both texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both; 1 for two sketches without shingles."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def digest(a: Column) -> Column:
    """A sketch as 16 hexadecimal digits: equal for equal sketches."""
    return F.lower(F.lpad(F.hex(F.xxhash64(a)), 16, "0"))


def with_next(docs: DataFrame, id_col: str, text_col: str, k: int = SIZE) -> DataFrame:
    """Each document with the one that follows it in descending id order; the first follows the last.

    Returns id, text, sketch, next_text, next_sketch. Ids are cut into ranges
    of about equal size, which are sorted apart from each other; the first row
    of a range is copied to the range before it. Rows that share an id follow
    each other by the hashes of their texts; null ids come last. An empty table
    stays empty.
    """
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2 ** 63))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.percentile_approx("key", [n / ranges for n in range(1, ranges)], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    rows = rows.withColumn("bucket", bounds_up_to(cuts, F.col("key"), "bigint"))
    heads = sorted(rows.groupBy("bucket").agg(F.max("key")).collect(), reverse=True)
    before = {heads[n][1]: heads[n - 1][0] for n in range(len(heads))}  # head's id -> range that it follows
    follows = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.lit(None)
    ties = Window.partitionBy("key").orderBy(F.xxhash64("text"))
    copies = (rows.filter(F.col("key").isin(list(before))).withColumn("n", F.row_number().over(ties))
              .filter("n = 1").drop("n").withColumn("bucket", follows[F.col("key")] if before else F.col("bucket")))
    both = rows.withColumn("copy", F.lit(0)).unionByName(copies.withColumn("copy", F.lit(1)))
    sketched = with_sketch(both.repartition("bucket"), "text", "sketch", k)
    order = Window.partitionBy("bucket").orderBy("copy", F.desc("key"), F.xxhash64("text"))
    return (sketched.withColumn("next_text", F.lead("text").over(order))
            .withColumn("next_sketch", F.lead("sketch").over(order)).filter("copy = 0")
            .select("id", "text", "sketch", "next_text", "next_sketch"))
