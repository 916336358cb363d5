"""Exact duplicates by two passes over a Bloom filter.

Most texts of a corpus occur once, and nothing needs to be looked up for those.
The first pass hashes every text to two places of a bit field and marks the
places that were hit more than once. The second pass looks at the two places of
every text: if one of them is unmarked, the text has no copy, and its row passes
straight through. Only the others are shuffled and compared by their SHA-256
digests. Everything is column expressions and grouped aggregates.

The bit field grows with the table up to ``MAX_BITS``, which bounds what is
broadcast. On tables beyond that (about half a billion rows) more and more rows
without a copy are compared as well; results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.groups import join_groups
from ledgerlens.session import materialize

BITS_PER_ROW = 16
MAX_BITS = 2 ** 30
# Bits of one bitmap, as Spark's bitmap functions define it.
BITMAP_BITS = 2 ** 15


def text_digest(text: Column) -> Column:
    """The SHA-256 digest of a text as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _places(hashed: Column, bitmaps: int) -> tuple[Column, list[Column]]:
    """The bitmap that a hash belongs to and its two places there."""
    bitmap = F.pmod(hashed.bitwiseAND(F.lit(2 ** 34 - 1)), F.lit(bitmaps))
    return bitmap, [F.shiftrightunsigned(hashed, n).bitwiseAND(F.lit(BITMAP_BITS - 1)) for n in (34, 49)]


def _is_marked(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def with_repeats_marked(rows: DataFrame, key: Column, name: str = "may_repeat") -> DataFrame:
    """Add ``name``: false only if no other row has the same ``key``."""
    hashed = F.xxhash64(key)
    bitmaps = max(1, min(MAX_BITS, BITS_PER_ROW * rows.count()) // BITMAP_BITS)
    bitmap, places = _places(hashed, bitmaps)
    cells = rows.select(F.explode(F.array(*[bitmap * BITMAP_BITS + p for p in places])).alias("cell"))
    again = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marked = again.groupBy(F.floor(F.col("cell") / BITMAP_BITS).alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("_bits"))
    found = _is_marked(F.col("_bits"), places[0]) & _is_marked(F.col("_bits"), places[1])
    return rows.join(F.broadcast(marked), bitmap == F.col("_bitmap"), "left").withColumn(name, found).drop("_bitmap", "_bits")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every row of ``docs``.

    Rows belong together if their texts are identical. ``keep_id`` is the
    largest id among them, and ``kept`` is true for exactly one row of every
    group, also where whole rows are repeated. A null text is an empty one, a
    null id is smaller than any other, other columns are ignored, and no rows
    give none. A group may hold most of the table: it is counted before the
    shuffle.
    """
    rows = materialize(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                   text_digest(F.col(f"`{text_col}`")).alias("digest")), "text-digests")
    marked = with_repeats_marked(rows, F.col("digest"))
    single = marked.filter(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    others = materialize(marked.filter("may_repeat").drop("may_repeat"), "repeated-digests")
    groups = materialize(others.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"),
                                                      F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return single.union(join_groups(others, groups, ["digest"], "group_size").select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
        "digest"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text: the one with the largest id.

    All columns are kept. Rows without a copy are never shuffled, and of the
    others every task sends on only one per text. Rows that share text and id
    are told apart by a hash of the whole row. Null texts count as empty.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("key"),
                       F.col(f"`{id_col}`").alias("id"))
    marked = with_repeats_marked(rows, F.col("key"))
    last = marked.filter("may_repeat").groupBy(text_digest(F.col("key"))).agg(
        F.max_by("row", F.struct("id", F.xxhash64("row"))).alias("row"))
    return marked.filter(~F.col("may_repeat")).select("row.*").union(last.select("row.*"))
