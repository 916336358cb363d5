"""Token ids in files of patched frame-of-reference blocks.

The ids of a run of documents form a segment, cut into blocks of 4096 ids. A
block stores its minimum, then every id minus the minimum packed at the width
that holds most of them (a percentile); the high bits of the few that need more
are an exception list. The segment indexes where its blocks start, so any block
can be read alone.

A store is a folder with ``segments`` (Parquet, one segment of whole documents
per row) and ``parts`` (how many ids lie before each part). Spark's writer
commits the files, so a lost executor leaves no half-written segment, and the
store can lie wherever Spark can write.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.token_pieces import library_encoder, read_vocabulary

BLOCK = 4096
PERCENTILE = 98
SEGMENT_IDS = 1 << 19

SEGMENT_SCHEMA = ("part INT, segment INT, start BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, "
                  "block_starts ARRAY<BIGINT>, payload BINARY")
_ARROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("block_starts", pa.list_(pa.int64())), ("payload", pa.binary())])
_DOC_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("token_ids", pa.binary())])

# Block header: count, minimum, exceptions, width.
_HEADER = np.dtype([("n", "<u4"), ("low", "<u4"), ("exceptions", "<u4"), ("width", "u1")])


def encode_block(ids: np.ndarray) -> bytes:
    """One block of unsigned 32-bit ids as bytes."""
    low = ids.min()
    rest = ids - low
    rank = min(len(rest) - 1, len(rest) * PERCENTILE // 100)
    width = int(np.partition(rest, rank)[rank]).bit_length()
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    odd = np.flatnonzero(high)
    bits = np.unpackbits(rest.astype("<u4").view("u1").reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    header = np.array([(len(ids), low, len(odd), width)], _HEADER)
    return b"".join((header.tobytes(), odd.astype("<u2").tobytes(), high[odd].astype("<u4").tobytes(),
                     np.packbits(bits, bitorder="little").tobytes()))


def decode_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    n, low, exceptions, width = np.frombuffer(data, _HEADER, 1, at)[0].tolist()
    at += _HEADER.itemsize
    odd = np.frombuffer(data, "<u2", exceptions, at)
    high = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    packed = np.frombuffer(data, "u1", (n * width + 7) // 8, at + 6 * exceptions)
    bits = np.zeros((n, 32), "u1")
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    ids[odd] |= high << np.uint32(width)
    return ids + np.uint32(low)


def encode_segment(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The blocks of ``ids`` one after another, and the byte at which each starts."""
    blocks = [encode_block(ids[k:k + BLOCK]) for k in range(0, len(ids), BLOCK)]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks)])[:-1].tolist()


def decode_segment(payload: bytes, block_starts: list[int]) -> np.ndarray:
    return np.concatenate([np.zeros(0, "<u4"), *(decode_block(payload, at) for at in block_starts)])


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Tokenize every document, append ``end_id`` and store the ids in ascending id order.

    ``path`` must not exist. Null ids come first, rows that share an id follow
    each other in the order of their texts' hashes, a null text is an empty
    one, other columns are ignored, and no documents give an empty store.
    """
    spark = docs.sparkSession
    file = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches):
        encoder, end = library_encoder(file.value), np.array([end_id], "<u4").tobytes()
        part, segment, start, ids, doc_ids, lengths = TaskContext.get().partitionId(), 0, 0, [], [], []

        def close():
            tokens = np.frombuffer(b"".join(ids), "<u4")
            payload, block_starts = encode_segment(tokens)
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "start": start, "n_ids": len(tokens), "doc_ids": doc_ids,
                "doc_tokens": lengths, "block_starts": block_starts, "payload": payload}], _ARROW)

        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids.append(found + end)
                doc_ids.append(doc_id)
                lengths.append(len(ids[-1]) // 4)
                if sum(lengths) >= SEGMENT_IDS if len(lengths) % 64 == 0 or lengths[-1] > BLOCK else False:
                    yield close()
                    segment, start = segment + 1, start + sum(lengths)
                    ids, doc_ids, lengths = [], [], []
        if lengths:
            yield close()

    rows = docs.select(F.col(id_col).cast("bigint").alias("i"), F.col(text_col).alias("t"))
    order = [F.col("i").asc_nulls_first(), F.xxhash64("t")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SEGMENT_SCHEMA)
     .write.mode("errorifexists").parquet(f"{path}/segments"))
    per_part = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")  # one row per file
    per_part.select("part", before.alias("ids_before")).write.mode("errorifexists").parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, token_ids.

    ``token_ids`` are little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_segment(row["payload"], row["block_starts"]).tobytes()
                ends = np.cumsum(row["doc_tokens"]).tolist()
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["first"] + s for s in starts], pa.int64()),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([ids[4 * s:4 * e] for s, e in zip(starts, ends)], pa.binary())], schema=_DOC_ARROW)

    parts = spark.read.parquet(f"{path}/parts")
    segments = spark.read.parquet(f"{path}/segments").join(parts, "part")
    return segments.select((F.col("ids_before") + F.col("start")).alias("first"), "doc_ids", "doc_tokens",
                           "block_starts", "payload").mapInArrow(
        run, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY")
