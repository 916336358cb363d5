"""Text log probability from a probabilistic suffix tree.

A text is read as bytes: its words in lower case, single blanks between them,
and an end mark. The tree predicts every byte from the ones before it. Its
states are contexts of up to ``DEPTH`` bytes; a longer context is kept only if
its next-byte distribution diverges enough from that of the shorter one it
extends, and every distribution is smoothed with the shorter one's. Shorter
contexts count in how many longer ones a byte followed, not how often, since
they speak only where the longer ones are silent. A text is scored byte by byte from the longest kept context that ends there.

The work grows with the corpus, and so does what is counted, so no task ever
holds the whole tree. Documents are gathered in blocks of a few megabytes. A
block lists its distinct contexts with their counts (and its distinct words,
for a plain word-frequency baseline) in messages dealt out by a context's last
bytes. Whoever receives all messages of one such subtree sums the counts, tests
and smooths the contexts, and answers each block with the probabilities it
asked for. The blocks then score their documents. All three steps are written
to the shared folder, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

DEPTH = 5
# Nats that a context must gain over the shorter one, for each distinct next byte.
DIVERGENCE = 0.3
DISCOUNT = 0.8

BLOCK_BYTES = 6_000_000
BLOCK_DOCUMENTS = 2 ** 16

_END = b"\n"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BYTE = np.uint64(8)


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers, compressed by byte planes."""
    planes = np.ascontiguousarray(values.astype("<u8").view("u1").reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "u1").reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of anything but ASCII white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def contexts(lines: list[bytes]) -> np.ndarray:
    """For every byte of every line and its end mark: the bytes before it, latest first, then itself.

    Before a line stands an end mark, before that nothing (zero bytes).
    """
    stream = np.frombuffer(_END + _END.join(lines) + _END, "u1")
    starts = np.cumsum([0, *(len(line) + 1 for line in lines)])[:-1]
    codes = stream[1:].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        before = np.zeros(len(codes), np.uint64)
        before[back - 1:] = stream[:len(codes) - back + 1]
        for near in range(back - 1):  # the first bytes of a line have less before them
            before[starts[starts + near < len(codes)] + near] = 0
        codes |= before << np.uint64(8 * (DEPTH + 1 - back))
    return codes


def subtree(codes: np.ndarray, subtrees: int) -> np.ndarray:
    """Which subtree holds a context: depends on its last three bytes only."""
    last_three = codes >> np.uint64(8 * (DEPTH - 2))
    return ((last_three * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(subtrees)


def _smoothed(counts: np.ndarray, total: np.ndarray, types: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    kept = np.maximum(counts - DISCOUNT, 0) + DISCOUNT * types * shorter
    return np.where(total > 0, kept / np.maximum(total, 1), shorter)


class ShortContexts:
    """The tree's contexts of no more than two bytes, which all subtrees share.

    ``triples`` are two bytes, latest first, and the one that followed them, as
    sorted distinct numbers; ``counts`` says after how many different third
    bytes. There can't be more than 2^24 of them.
    """

    def __init__(self, triples: np.ndarray, counts: np.ndarray, divergence: float = DIVERGENCE):
        pairs = np.bincount(triples >> 16 << 8 | triples & 255, minlength=65536).reshape(256, 256)
        single = (pairs > 0).sum(axis=0)
        root = _smoothed(single, single.sum(), (single > 0).sum(), np.full(256, 1 / 256))
        self.single = _smoothed(pairs, pairs.sum(axis=1, keepdims=True), (pairs > 0).sum(axis=1, keepdims=True), root[None])
        shorter = self.single[triples >> 16, triples & 255]
        context = triples >> 8
        total, types = np.bincount(context, counts, 65536), np.bincount(context, minlength=65536)
        longer = _smoothed(counts, total[context], types[context], shorter)
        kept = np.bincount(context, counts * np.log(longer / shorter), 65536) > divergence * types
        self.triples, self.known = triples.astype(np.int32), np.where(kept[context], longer, shorter)
        self.unseen = np.where(kept, DISCOUNT * types / np.maximum(total, 1), 1)

    def probabilities(self, triples: np.ndarray) -> np.ndarray:
        """The probability of each last byte after the two before it."""
        p = self.single[triples >> 16, triples & 255] * self.unseen[triples >> 8]
        if len(self.triples):
            at = np.minimum(np.searchsorted(self.triples, triples.astype(np.int32)), len(self.triples) - 1)
            p = np.where(self.triples[at] == triples, self.known[at], p)
        return p


def tree_probabilities(codes: np.ndarray, counts: np.ndarray, short: ShortContexts,
                       divergence: float = DIVERGENCE) -> np.ndarray:
    """The probability of each code's last byte after its longest kept context.

    ``codes`` are the distinct ones of whole subtrees, sorted; ``counts`` may be zero.
    """
    levels, keys, n = [], codes, counts
    for _ in range(DEPTH - 2):  # drop the oldest byte of every context
        shorter, where = np.unique(keys >> np.uint64(16) << _BYTE | keys & np.uint64(255), return_inverse=True)
        levels.append((keys, n, where))
        keys, n = shorter, np.bincount(where, n > 0, len(shorter))
    p = short.probabilities(keys.astype(np.int64))
    for keys, n, where in reversed(levels):
        shorter = p[where]
        starts = _starts(keys >> _BYTE)
        sizes = np.diff(np.append(starts, len(keys)))
        total, types = np.add.reduceat(n, starts), np.add.reduceat((n > 0).astype(float), starts)
        longer = _smoothed(n, np.repeat(total, sizes), np.repeat(types, sizes), shorter)
        gain = np.add.reduceat(n * np.log(longer / shorter), starts)
        p = np.where(np.repeat(gain > divergence * types, sizes), longer, shorter)
    return p


_BLOCK_SCHEMA = ("block BIGINT, kind STRING, part INT, keys BINARY, counts BINARY, doc_ids ARRAY<BIGINT>, "
                 "train ARRAY<BOOLEAN>, text BINARY")
_BLOCK_ARROW = pa.schema([
    ("block", pa.int64()), ("kind", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())), ("text", pa.binary())])


def _starts(codes: np.ndarray) -> np.ndarray:
    """Where each stretch of equal codes begins; codes have less than 63 bits."""
    return np.flatnonzero(np.diff(codes, prepend=np.uint64(2 ** 63)))


def _word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _block_rows(block: int, doc_ids: list, train: list[bool], docs: list[list[bytes]], subtrees: int) -> list[dict]:
    """One block as rows: its documents, and its messages of kinds ``context`` and ``word``."""
    lines = [b" ".join(words) for words in docs]
    codes = contexts(lines)
    learned = np.repeat(np.array(train, np.uint64), [len(line) + 1 for line in lines])
    codes = np.sort(codes << np.uint64(1) | learned)
    starts = _starts(codes >> np.uint64(1))
    asked, counts = codes[starts] >> np.uint64(1), np.add.reduceat(codes & np.uint64(1), starts)
    text = zstandard.ZstdCompressor(level=1).compress(_END.join(lines))
    rows = [{"block": block, "kind": "documents", "doc_ids": doc_ids, "train": train, "text": text,
             "keys": pack_sorted(asked)}]
    part = subtree(asked, subtrees)
    for k in np.unique(part):
        rows.append({"block": block, "kind": "context", "part": int(k), "keys": pack_sorted(asked[part == k]),
                     "counts": pack(counts[part == k])})
    seen: Counter = Counter()
    for words, learn in zip(docs, train):
        if learn:
            seen.update(words)
            seen[_END] += 1
    every = list({_END}.union(*docs))
    keys = _word_keys(every)
    counts = np.fromiter((seen[w] for w in every), np.uint64, len(every))
    order = np.argsort(keys)
    part = keys[order] % np.uint64(subtrees)
    for k in np.unique(part):
        at = order[part == k]
        rows.append({"block": block, "kind": "word", "part": int(k), "keys": pack_sorted(keys[at]),
                     "counts": pack(counts[at])})
    return rows


def _gather(docs: DataFrame, subtrees: int) -> DataFrame:
    """Blocks of documents with their messages."""
    def run(batches):
        first, n = TaskContext.get().partitionId() << 32, 0
        ids, train, held, size = [], [], [], 0

        def close():
            return pa.RecordBatch.from_pylist(_block_rows(first + n, ids, train, held, subtrees), _BLOCK_ARROW)

        for batch in batches:
            for doc_id, text, learn in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids.append(doc_id)
                train.append(learn)
                text = text.as_py()
                held.append(words_of(text))
                size += len(text or "") + 1
                if size >= BLOCK_BYTES or len(ids) == BLOCK_DOCUMENTS:
                    yield close()
                    n, ids, train, held, size = n + 1, [], [], [], 0
        if ids:
            yield close()
    return docs.mapInArrow(run, _BLOCK_SCHEMA)


def _short_contexts(messages: DataFrame, divergence: float) -> ShortContexts:
    """Count after how many different bytes each three bytes stand; only these sums reach the driver."""
    def run(batches):
        for batch in batches:
            found = []
            for keys, counts in zip(batch.column(0), batch.column(1)):
                codes = unpack_sorted(keys.as_py())[unpack(counts.as_py()) > 0]
                found.append(codes >> np.uint64(8 * (DEPTH - 2)) << _BYTE | codes & np.uint64(255))
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)).astype(np.int64))], names=["four"])
    fours = messages.select("keys", "counts").mapInArrow(run, "four BIGINT").distinct()
    triple = F.expr("shiftright(four, 16) * 256 + (four & 255)")
    sums = fours.groupBy(triple.alias("triple")).count().orderBy("triple").toArrow()
    return ShortContexts(*[c.to_numpy() for c in sums.columns], divergence)


def _answer(messages: DataFrame, short: ShortContexts, divergence: float) -> DataFrame:
    """For every message the values it asked for, in its order: counts of words, log probabilities of contexts.

    ``types`` and ``tokens`` hold what a part of the words adds to the vocabulary and to the corpus.
    """
    shared = messages.sparkSession.sparkContext.broadcast(short)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack_sorted(k) for k in group["keys"]]
        keys, where = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(where, np.concatenate([unpack(c) for c in group["counts"]]), len(keys))
        bounds = np.cumsum([0, *map(len, asked)])
        words = group["kind"].iloc[0] == "word"
        values = counts if words else np.log10(tree_probabilities(keys, counts, shared.value, divergence))
        replies = [values[where[a:b]] for a, b in zip(bounds, bounds[1:])]
        out = group[["block", "kind", "part"]].copy()
        out["reply"] = [pack(r.astype(np.uint64)) if words else r.astype("<f4").tobytes()
                        for r in replies]
        out["types"], out["tokens"] = 0, 0
        if words:
            out.iloc[0, -2:] = [int((counts > 0).sum()), int(counts.sum())]
        return out
    return messages.select("block", "kind", "part", "keys", "counts").groupBy("kind", "part").applyInPandas(
        run, "block BIGINT, kind STRING, part INT, reply BINARY, types BIGINT, tokens BIGINT")


def _score(blocks: DataFrame, replies: DataFrame, types: int, tokens: int, subtrees: int) -> DataFrame:
    def run(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        lines = zstandard.ZstdDecompressor().decompress(row["text"]).split(_END)
        asked = unpack_sorted(row["keys"])
        part = subtree(asked, subtrees)
        logs = np.zeros(len(asked))
        known = {k: r for kind, k, r in zip(replies["kind"], replies["part"], replies["reply"]) if kind == "word"}
        for kind, k, reply in zip(replies["kind"], replies["part"], replies["reply"]):
            if kind == "context":
                logs[part == np.uint64(k)] = np.frombuffer(reply, "<f4")
        # one sort by context brings the codes into the order of ``asked``; the document rides in the free bits
        number = np.repeat(np.arange(len(lines), dtype=np.uint64), [len(line) + 1 for line in lines])
        codes = np.sort(contexts(lines) << np.uint64(16) | number)
        starts = _starts(codes >> np.uint64(16))
        scores = np.bincount(codes.astype(np.uint16), np.repeat(logs, np.diff(np.append(starts, len(codes)))), len(lines))

        docs = [line.split() for line in lines]
        every = list({_END}.union(*docs))
        keys = _word_keys(every)
        order = np.argsort(keys)
        part = keys[order] % np.uint64(subtrees)
        counts = np.zeros(len(every))
        for k, reply in known.items():
            counts[order[part == np.uint64(k)]] = unpack(reply)
        gain = dict(zip(every, np.log10(counts + 1).tolist()))
        new = {w for w, c in zip(every, counts) if not c}
        rest = np.log10(tokens + types + 1)
        sizes = [len(words) + 1 for words in docs]
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64"), "held_out": [not t for t in row["train"]], "n_tokens": sizes,
            "n_known": [n - sum(map(new.__contains__, words)) - (_END in new) for n, words in zip(sizes, docs)],
            "train_tokens": tokens,
            "base_score": [sum(map(gain.__getitem__, words)) + gain[_END] - n * rest for n, words in zip(sizes, docs)],
            "score": scores})
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(
        run, "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
             "base_score DOUBLE, score DOUBLE")


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                divergence: float = DIVERGENCE) -> DataFrame:
    """Log10 probability of every document under a tree learned from those where ``train`` holds.

    Returns doc_id, held_out (not learned from), n_tokens (words and one end),
    n_known (tokens that the learned documents have), train_tokens, base_score
    (add-one word frequencies) and score (the tree). A null text is an empty
    one, a null condition counts as held out, repeated rows are scored and
    learned from each for itself, other columns are ignored. Without learned
    documents every byte is equally likely.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("i"), F.col(text_col).alias("t"),
                       F.coalesce(train, F.lit(False)).alias("l"))
    # more data comes with more shuffle partitions, and so with smaller parts of the tree
    subtrees = max(64, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    gathered = materialize(_gather(rows, subtrees), "suffix-tree-blocks")
    messages = gathered.filter("kind <> 'documents'")
    short = _short_contexts(messages.filter("kind = 'context'"), divergence)
    replies = materialize(_answer(messages, short, divergence), "suffix-tree-replies")
    types, tokens = replies.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    blocks = gathered.filter("kind = 'documents'").select("block", "doc_ids", "train", "text", "keys")
    return _score(blocks, replies.select("block", "kind", "part", "reply"), types, tokens, subtrees)
