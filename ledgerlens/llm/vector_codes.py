"""Vectors compressed to short codes by product quantization.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in its codebook. The nearest entry is found without measuring the
distance to all: for every coordinate a codebook keeps its entries in order,
with a bit mask of the entries up to each place. The best of the entries next to
the part on single coordinates gives a first radius. On each coordinate the
entries within the radius form a range, whose mask is the difference of two
prefix masks; the masks of all coordinates are intersected. What remains holds
every entry at least as near as the first guess, and is measured exactly.

Components are integers, so codes, codebooks and errors come out the same on any
cluster. The codebooks are the only thing all tasks share; their size depends on
the parameters and the length of a vector alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from ledgerlens.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Components are smaller than this, so sums of squares stay exact.
LARGEST = 2 ** 28

BLOCK = 2048


class Codebook:
    """The entries of one part, searchable by slices of their coordinates."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n, width = entries.shape
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.ascontiguousarray(np.take_along_axis(entries, self.order, axis=0).T)
        single = np.zeros((n, -(-n // 64)), np.uint64)
        single[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        self.everyone = np.bitwise_or.reduce(single, axis=0)
        self.masks = np.zeros((width, n + 1, single.shape[1]), np.uint64)
        for d in range(width):
            self.masks[d, 1:] = np.bitwise_or.accumulate(single[self.order[:, d]], axis=0)

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """For every part a mask of entries that holds all nearest ones."""
        n, width = self.entries.shape
        best = np.full(len(parts), np.iinfo(np.int64).max)
        for d in range(width):
            near = self.order[np.minimum(np.searchsorted(self.sorted[d], parts[:, d]), n - 1), d]
            best = np.minimum(best, ((parts - self.entries[near]) ** 2).sum(axis=1))
        radius = np.sqrt(best.astype(float)).astype(np.int64) + 1
        mask = np.repeat(self.everyone[None], len(parts), axis=0)
        for d in range(width):
            low = np.searchsorted(self.sorted[d], parts[:, d] - radius)
            high = np.searchsorted(self.sorted[d], parts[:, d] + radius, side="right")
            mask &= self.masks[d, high] ^ self.masks[d, low]
        return mask

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry; ties go to the lower number."""
        numbers, distances = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for at in range(0, len(parts), BLOCK):
            some = parts[at:at + BLOCK]
            mask = self.candidates(some)
            row, entry = np.nonzero(np.unpackbits(mask.astype("<u8").view("u1"), axis=1, bitorder="little"))
            measured = np.full((len(some), len(self.entries)), np.iinfo(np.int64).max)
            measured[row, entry] = ((some[row] - self.entries[entry]) ** 2).sum(axis=1)
            found = measured.argmin(axis=1)
            numbers[at:at + BLOCK] = found
            distances[at:at + BLOCK] = measured[np.arange(len(some)), found]
        return numbers, distances


@dataclass(frozen=True)
class VectorCode:
    """Codebooks by part: (entries, width) arrays of integers; ``length`` is that of a whole vector."""

    codebooks: list[np.ndarray]
    length: int


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, *also: str, scale: int = SCALE) -> DataFrame:
    """(id, also..., vector) with every component x as floor(scale * x), written once.

    Null vectors and those that hold null, infinite or not-a-number components
    are left out; repeated ids are not. A component of ``LARGEST`` / ``scale``
    or more is an error.
    """
    v = F.col(f"`{vector_col}`")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(whole, lambda x: F.abs(x) < LARGEST)
    checked = F.when(fits, whole).otherwise(F.raise_error(F.lit(f"a vector component reaches {LARGEST // scale}")))
    return materialize(table.filter(sound).select(F.col(f"`{id_col}`").cast("bigint").alias("id"), *also,
                                                  checked.alias("vector")), "integer-vectors")


def _matrix(column: pa.Array, length: int, parts: int) -> np.ndarray:
    """(rows, parts, width); a length that can't be cut evenly is filled up with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
    width = -(-length // parts)
    return np.pad(flat, ((0, 0), (0, parts * width - length))).reshape(len(column), parts, width)


def learn_code(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCode | None:
    """Codebooks for the vectors of the most frequent length (ties: the shortest); None without vectors.

    They start from the vectors with the smallest ids. Every round assigns all
    vectors and moves each entry to the mean of its parts, rounded down; an entry
    without parts stays. A task sends on one sum per entry and coordinate.
    """
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return None
    length = lengths["length"]
    same = vectors.filter(F.size("vector") == length)
    first = same.orderBy("id", "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    books = list(np.ascontiguousarray(_matrix(first, length, parts).transpose(1, 0, 2)))

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(books)

        def sums(batches):
            books = [Codebook(b) for b in shared.value]
            total = np.zeros((parts, len(books[0].entries), books[0].entries.shape[1] + 1), np.int64)
            for batch in batches:
                data = _matrix(batch.column(0), length, parts)
                for p, book in enumerate(books):
                    numbers, _ = book.nearest(data[:, p])
                    np.add.at(total[p], numbers, np.pad(data[:, p], ((0, 0), (0, 1)), constant_values=1))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["at", "n"])

        shape = (parts, *books[0].shape)
        total = np.zeros((shape[0], shape[1], shape[2] + 1), np.int64)
        for at, n in same.select("vector").mapInArrow(sums, "at BIGINT, n BIGINT").groupBy("at").agg(F.sum("n")).collect():
            total.ravel()[at] = n
        count = total[:, :, -1:]
        books = list(np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), np.array(books)))
        shared.unpersist()
    return VectorCode(books, length)


def encode_vectors(vectors: DataFrame, code: VectorCode) -> DataFrame:
    """``vectors`` with ``code``, the entry of each part, and ``error`` in place of the vector.

    The error is the squared distance to what the code stands for. Vectors of
    another length than the code's have neither (null).
    """
    shared = vectors.sparkSession.sparkContext.broadcast(code.codebooks)
    length = code.length
    kept = vectors.drop("vector")
    schema = StructType([*kept.schema.fields]).add("code", ArrayType(IntegerType())).add("error", LongType())

    def encode(batches):
        books = [Codebook(b) for b in shared.value]
        for batch in batches:
            data = _matrix(batch.column(batch.num_columns - 1), length, len(books))
            found = [book.nearest(data[:, p]) for p, book in enumerate(books)]
            numbers = np.column_stack([n for n, _ in found]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(data) + 1, dtype=np.int32) * len(books)), numbers.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, pa.array(sum(d for _, d in found))],
                                             names=schema.names)

    fitting = vectors.filter(F.size("vector") == length).select(*kept.columns, "vector").mapInArrow(encode, schema)
    others = vectors.filter(F.size("vector") != length)
    return fitting.union(others.select(*kept.columns, F.lit(None).cast("array<int>"), F.lit(None).cast("bigint")))


def decode_vectors(codes: DataFrame, code: VectorCode) -> DataFrame:
    """``codes`` with ``vector``: what each code stands for, as integers."""
    books = codes.sparkSession.createDataFrame([(p, book.tolist()) for p, book in enumerate(code.codebooks)],
                                               "part INT, entries ARRAY<ARRAY<BIGINT>>")
    shared = books.agg(F.sort_array(F.collect_list(F.struct("part", "entries"))).alias("_books"))
    parts = F.transform("code", lambda n, p: F.get(F.get("_books", p)["entries"], n))
    return codes.join(F.broadcast(shared)).withColumn("vector", F.slice(F.flatten(parts), 1, code.length)).drop("_books")
