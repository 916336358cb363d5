"""Nearest neighbours by a permutation index.

Some of the vectors serve as pivots. A vector is represented by the ordered
list of its nearest pivots and posted in the inverted file of each pivot on it,
with its place there. Two vectors that see the pivots in a similar order are near
each other. A query reads only the inverted files of its own nearest pivots.
What they hold adds up to the footrule distance between the two orders, and the
vectors at the smallest distances are ranked exactly.

The inverted files are kept in blocks of vectors, so a pivot near a third of all
vectors has many short files and not one long one. More vectors bring more
pivots, and so shorter files: until ``MOST_PIVOTS`` is reached, the entries that a
query reads grow with the square root of the table, and the vectors ranked exactly
with the power 2/3.

Nearness is the largest inner product. One extra component makes all stored
vectors equally long, so the nearest pivots lead to large products, not merely
to small angles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pivots on each vector's list. Recall depends on this and on the two rules below; see the tests.
LISTED = 48
# Bounds what is broadcast: so many vectors at most.
MOST_PIVOTS = 4096

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def pivot_count(vectors: int) -> int:
    return min(MOST_PIVOTS, int(9 * vectors ** 0.5))


def rerank_depth(vectors: int, k: int) -> int:
    """How many vectors of a table are ranked exactly for a query."""
    return max(10 * k, int(5 * vectors ** (2 / 3)))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the vectors that take part; an id may have several.

    Null and zero vectors and those with null, infinite or not-a-number
    components are left out, as are rows without an id.
    """
    v = F.col(vector_col)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.col(id_col).isNotNull() & sound & F.exists(v, lambda x: x != 0)).select(
        F.col(id_col).cast("bigint").alias("id"), v.cast("array<double>").alias("vector"))


def _choose_pivots(vectors: DataFrame, stored: dict[int, tuple[int, float]]) -> dict[int, tuple[np.ndarray, float]]:
    """For each vector length the pivots, made equally long by one more component, and that common length.

    Pivots are distinct vectors with the smallest hashes. Only the share of
    hashes that is likely to hold enough of them is compared.
    """
    wanted = {size: pivot_count(n) for size, (n, _) in stored.items()}
    share = F.create_map(*[F.lit(x) for size, (n, _) in stored.items() for x in (size, min(1.0, 4 * wanted[size] / n))])
    draw = F.xxhash64("vector", F.lit("pivot"))
    drawn = (vectors.select("vector", F.size("vector").alias("length"), draw.alias("draw"))
             .filter(F.pmod("draw", F.lit(1 << 20)) < share[F.col("length")] * (1 << 20)).distinct())
    order = Window.partitionBy("length").orderBy("draw", "vector")
    rows = drawn.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= max(wanted.values()))
    chosen = {size: [] for size in stored}
    for size, vector in rows.orderBy("length", "n").select("length", "vector").collect():
        chosen[size].append(vector)
    out = {}
    for size, found in chosen.items():
        found, reach = np.array(found[:wanted[size]]).reshape(-1, size), stored[size][1]
        out[size] = np.column_stack([found, np.sqrt(np.maximum(reach ** 2 - (found ** 2).sum(axis=1), 0))]), reach
    return out


def _pivot_order(pivots, vector: Column, listed: int, is_query: bool) -> Column:
    """The numbers of the ``listed`` pivots nearest to a vector, nearest first."""
    def order(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series([None] * len(batch), dtype=object)
            sizes = batch.map(len).to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                if size not in pivots.value:  # a query without comparable vectors
                    continue
                held, reach = pivots.value[size]
                data = np.stack(batch.iloc[at].to_list())
                extra = 0 if is_query else np.sqrt(np.maximum(reach ** 2 - (data ** 2).sum(axis=1), 0))
                near = -(data @ held[:, :-1].T + np.multiply.outer(extra + np.zeros(len(data)), held[:, -1]))
                few = min(listed, len(held))
                first = np.argpartition(near, few - 1, axis=1)[:, :few] if few else np.zeros((len(data), 0), int)
                first = np.take_along_axis(first, np.argsort(np.take_along_axis(near, first, 1), axis=1), 1)
                out.iloc[at] = list(first.astype(np.int16))
            yield out
    return F.pandas_udf(order, "array<smallint>")(vector)


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


class InvertedFiles:
    """Per pivot the vectors that have it on their list, each with its place there."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.size, self.listed = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.rows = by_pivot // max(self.listed, 1)
        self.closeness = self.listed - by_pivot % max(self.listed, 1)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """How much each vector's order agrees with ``order``: zero for one in none of the files read.

        The footrule distance, in which a pivot on one list only counts as if it
        stood at the end of the other, is listed * (listed + 1) less twice this.
        """
        start, length = self.starts[order], self.starts[order + 1] - self.starts[order]
        ends = np.cumsum(length)
        entries = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)
        own = np.repeat(self.listed - np.arange(len(order)), length)
        return np.bincount(self.rows[entries], np.minimum(self.closeness[entries], own), self.size)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, listed: int = LISTED) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``: query_id, rank, id, score.

    Both have the columns of ``usable_vectors``. Only vectors as long as the
    query's are comparable; those under its own id are no candidates. An id with
    several vectors can be found by each, and different vectors asked under one
    id are answered each for itself. ``score`` is the inner product in double precision; ties go to
    the smaller id. Fewer than ``k`` other vectors are all returned: where the
    files that a query reads hold too few, it is compared with the whole block.
    """
    spark = vectors.sparkSession
    length = F.size("vector").alias("length")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    stored = {r[0]: (r[1], r[2]) for r in vectors.groupBy(length).agg(F.count(F.lit(1)), F.max(norm)).collect()}
    if not stored:
        return spark.createDataFrame([], "query_id BIGINT, rank INT, id BIGINT, score DOUBLE")
    pivots = spark.sparkContext.broadcast(_choose_pivots(vectors, stored))
    result = pa.schema([("query_id", pa.int64()), ("query", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def search(key, asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows or not block.num_rows:
            return result.empty_table()
        block = block.sort_by("id")
        ids, data = block["id"].to_numpy(), _matrix(block, "vector")
        total, files = stored[data.shape[1]][0], InvertedFiles(_matrix(block, "nearby"), len(pivots.value[data.shape[1]][0]))
        depth = min(len(ids), -(-rerank_depth(total, k) * len(ids) // total))
        query_ids, names, found = asked["query_id"].to_numpy(), asked["query"].to_numpy(), []
        for n, (query_id, vector, order) in enumerate(zip(query_ids, _matrix(asked, "vector"), _matrix(asked, "nearby"))):
            agreement = files.agreement(order)
            agreement[ids == query_id] = -1  # takes no place from the others
            near = np.flatnonzero(agreement >= max(1, np.partition(agreement, -depth)[-depth]))
            if len(near) < k:
                near = np.flatnonzero(agreement >= 0)
            score = (data[near] * vector).sum(axis=1)
            if len(near) > k:
                best = score >= np.partition(score, -k)[-k]
                near, score = near[best], score[best]
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), n), ids[near[best]], score[best]))
        n, near, score = (np.concatenate(part) for part in zip(*found))
        return pa.table([query_ids[n], names[n], near, score], schema=result)

    asked = queries.select(F.col("id").alias("query_id"), F.xxhash64("vector").alias("query"), "vector", length)
    asked = asked.dropDuplicates(["query_id", "query"])
    counts = {r[0]: r[1] for r in asked.groupBy("length").count().collect()}
    parts = spark.createDataFrame([(size, -(-n // BLOCK_VECTORS), -(-counts.get(size, 1) // BLOCK_QUERIES))
                                   for size, (n, _) in stored.items()], "length INT, blocks INT, groups INT")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    deal = lambda n, *c: F.pmod(F.xxhash64(*c, F.lit("deal")), F.col(n)).cast("int")
    asked = asked.withColumn("nearby", _pivot_order(pivots, F.col("vector"), listed, True)).join(
        F.broadcast(parts), "length").select("query_id", "query", "vector", "nearby", "length",
                                             deal("groups", "query_id", "query").alias("g"), every("blocks").alias("b"))
    held = vectors.select("id", "vector", length, _pivot_order(pivots, F.col("vector"), listed, False).alias("nearby")).join(
        F.broadcast(parts), "length").select("id", F.col("vector").alias("vector"), "nearby", "length", deal("blocks", "id", "vector").alias("b"),
                                             every("groups").alias("g"))
    found = asked.groupBy("length", "g", "b").cogroup(held.groupBy("length", "g", "b")).applyInArrow(
        search, "query_id BIGINT, query BIGINT, id BIGINT, score DOUBLE")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
