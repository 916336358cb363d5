"""Cost-balanced packing of tokenized documents into training sequences.

A sequence costs ``tokens + attention * sum(piece ** 2)``: linear work for every
token plus attention within each document's piece. Documents go to sequences in
descending length, each to the cheapest sequence that can hold it; one that fits
nowhere is cut and fills the cheapest ones with room. Every sequence ends up
exactly full. What is left at the end of a task fills sequences whose lengths
are powers of two, so no padding is needed at all.

Each task packs its own rows in pools of bounded size. Nothing is shuffled, and
a lost task packs the same rows again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.token_pieces import library_encoder, read_vocabulary

PIECES_SCHEMA = ("doc_id BIGINT, start BIGINT, length BIGINT, token_ids BINARY, doc_tokens BIGINT, "
                 "sequence_id BIGINT, offset BIGINT")


def binary_digits(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << k for k in reversed(range(n.bit_length())) if n >> k & 1]


def assign(lengths: list[int], capacities: list[int], attention: float) -> list[tuple[int, int, int, int]]:
    """Place documents of these lengths; returns (document, start, length, sequence) pieces.

    ``capacities`` must add up to the documents' tokens; all are filled.
    """
    room = np.array(capacities, np.int64)
    cost = np.zeros(len(room))
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start, left = 0, lengths[doc]
        while left:
            fits = room >= left
            open_to = fits if fits.any() else room > 0
            seq = int(np.argmin(np.where(open_to, cost, np.inf)))
            n = min(left, int(room[seq]))
            pieces.append((doc, start, n, seq))
            room[seq] -= n
            cost[seq] += n + attention * n * n
            start, left = start + n, left - n
    return pieces


class Packer:
    """Packs one task's documents pool by pool."""

    def __init__(self, max_tokens: int, pool_sequences: int, attention: float, first_sequence: int):
        self.max_tokens, self.attention, self.next_sequence = max_tokens, attention, first_sequence
        self.pool_tokens = pool_sequences * max_tokens
        self.pool: list[tuple] = []  # (doc_id, ids, tokens of the document before ids, all its tokens)
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[dict]:
        whole = len(ids) // self.max_tokens * self.max_tokens
        for start in range(0, whole, self.max_tokens):  # long documents fill sequences of their own
            yield self._row(doc_id, ids[start:start + self.max_tokens], start, len(ids), self.next_sequence, 0)
            self.next_sequence += 1
        if len(ids) > whole:
            self.pool.append((doc_id, ids[whole:], whole, len(ids)))
            self.tokens += len(ids) - whole
        if self.tokens >= self.pool_tokens:
            yield from self.flush(last=False)

    def flush(self, last: bool) -> Iterator[dict]:
        """Pack the pool; unless ``last``, tokens beyond the full sequences stay for the next pool."""
        full, rest = divmod(self.tokens, self.max_tokens)
        capacities = [self.max_tokens] * full
        kept = []
        if last:
            capacities += binary_digits(rest)
        else:
            self.pool.sort(key=lambda d: -len(d[1]))
            while rest:
                doc_id, ids, start, total = self.pool.pop()
                n = min(rest, len(ids))
                kept.append((doc_id, ids[len(ids) - n:], start + len(ids) - n, total))
                if n < len(ids):
                    self.pool.append((doc_id, ids[:len(ids) - n], start, total))
                rest -= n
        filled = [0] * len(capacities)
        for doc, start, n, seq in assign([len(d[1]) for d in self.pool], capacities, self.attention):
            doc_id, ids, before, total = self.pool[doc]
            yield self._row(doc_id, ids[start:start + n], before + start, total, self.next_sequence + seq, filled[seq])
            filled[seq] += n
        self.next_sequence += len(capacities)
        self.pool, self.tokens = kept, sum(len(d[1]) for d in kept)

    @staticmethod
    def _row(doc_id, ids, start, total, sequence, offset) -> dict:
        return {"doc_id": doc_id, "start": start, "length": len(ids), "token_ids": ids.tobytes(),
                "doc_tokens": total, "sequence_id": sequence, "offset": offset}


_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   max_tokens: int = 4096, attention: float = 1 / 4096, pool_sequences: int = 256) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``max_tokens``.

    Returns one row per piece (``PIECES_SCHEMA``): ``start`` counts the
    document's tokens before the piece, ``offset`` the sequence's.
    ``token_ids`` are little-endian unsigned 32-bit integers. ``max_tokens``
    is a power of two. A null text is an empty one; a null id stays null;
    repeated rows are packed each for itself; other columns are ignored; no
    documents give no pieces.
    """
    if max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    file = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches):
        encode, end = library_encoder(file.value), np.array([end_id], "<u4").tobytes()
        packer = Packer(max_tokens, pool_sequences, attention, TaskContext.get().partitionId() << 36)
        rows, size = [], 0

        def full(new, least):
            nonlocal rows, size
            for row in new:
                rows.append(row)
                size += row["length"]
                if size >= least:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from full(packer.add(doc_id, np.frombuffer(encode(text.as_py()) + end, "<u4")), 1 << 21)
        yield from full(packer.flush(last=True), 1 << 21)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    columns = docs.select(F.col(id_col).cast("bigint").alias("i"), F.col(text_col).alias("t"))
    return columns.mapInArrow(run, PIECES_SCHEMA)
