"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has one encoding, and so one last token. It is the
token that ends there and may follow the last token of the prefix before it: two
tokens may stand side by side if merging their bytes gives them back. The table
of last tokens therefore holds the encodings of all prefixes at once. Bytes can
be appended without touching what is there, and after an edit only the table
from the edit onward is computed anew.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.token_pieces import BYTE_PATTERN, PieceMemo, byte_pieces, joined_tokens, read_vocabulary
from ledgerlens.llm.worker import keep

# Verdicts on neighbouring tokens, and last tokens of words' prefixes, kept per Python worker.
MEMO_PAIRS = 300_000
MEMO_PREFIXES = 200_000
# Words of at most so many bytes share one table of prefixes.
SHARED_BYTES = 64


class PrefixTable:
    """Last tokens of all prefixes of one byte string."""

    def __init__(self, vocabulary: "ByteVocabulary", data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the string; earlier prefixes keep their encodings."""
        start, self.data = len(self.data), self.data + more
        ranks, follows, longest = self.vocabulary.ranks, self.vocabulary.follows, self.vocabulary.longest
        data, last = self.data, self.last
        for end in range(start + 1, len(data) + 1):
            for begin in range(max(0, end - longest), end):
                token = ranks.get(data[begin:end])
                if token is not None and follows(last[begin], token):
                    last.append(token)
                    break

    def replace(self, begin: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``begin`` to ``end``; the table before ``begin`` stays."""
        rest = new + self.data[end:]
        self.data = self.data[:begin]
        del self.last[begin + 1:]
        self.append(rest)

    def tokens(self) -> list[int]:
        """The encoding of the whole string."""
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at])
            at -= len(self.vocabulary.bytes_of[found[-1]])
        return found[::-1]


class ByteVocabulary:
    """Tokens by rank, with the test whether one may follow another."""

    def __init__(self, lines: str):
        self.ranks = read_ranks(lines)
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.allowed: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.last: dict[bytes, int] = {b"": -1}
        self.pattern = regex.compile(BYTE_PATTERN)
        self.memo = PieceMemo(self._piece)

    def merge(self, data: bytes, below: int = 1 << 40) -> list[int]:
        """Plain merging by ranks under ``below``: always the neighbouring pair of lowest rank first."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if no merge does."""
        if token not in self.halves:
            parts = self.merge(self.bytes_of[token], token)
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` may stand after ``before`` (-1: at the start)."""
        verdict = self.allowed.get((before, token))
        if verdict is None:
            if len(self.allowed) >= MEMO_PAIRS:
                self.allowed.clear()
            verdict = self.allowed[before, token] = self._apart(before, token)
        return verdict

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens never merges across their border.

        Goes back in time: the half made last is taken apart, and the tokens that
        then touched the border must not have had an earlier merge of their own.
        Of equal ranks, the one further left merges first.
        """
        size = self.bytes_of
        if any(t >= 0 and len(size[t]) > 1 and self.split(t) is None for t in (left, right)):
            return False
        if left < 0:
            return True
        until = 1 << 40
        while self.ranks.get(size[left] + size[right], until) >= until:
            made_left = left if len(size[left]) > 1 else -1
            made_right = right if len(size[right]) > 1 else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until, left = left, self.split(left)[1]
            else:
                until, right = right + 1, self.split(right)[0]
        return False

    def last_token(self, word: bytes) -> int:
        """The last token of a short word's encoding; fills the shared table as far as needed."""
        found = self.last.get(word)
        if found is None:
            ranks, allowed = self.ranks, self.allowed
            for begin in range(len(word)):
                found = ranks.get(word[begin:])
                if found is not None:
                    before = self.last_token(word[:begin])
                    verdict = allowed.get((before, found))
                    if self.follows(before, found) if verdict is None else verdict:
                        break
            self.last[word] = found
        return found

    def tokens(self, word: bytes) -> list[int]:
        """The encoding of one piece of text; a piece that is a token as a whole stays one."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        if len(word) > SHARED_BYTES:
            return PrefixTable(self, word).tokens()
        if len(self.last) >= MEMO_PREFIXES:
            self.last = {b"": -1}
        found = []
        while word:
            found.append(self.last_token(word))
            word = word[:-len(self.bytes_of[found[-1]])]
        return found[::-1]

    def _piece(self, piece: str) -> bytes:
        words = [piece] if piece.removeprefix(" ").isalpha() else self.pattern.findall(piece)
        return np.array([t for w in words for t in self.tokens(w.encode("utf-8", "replace"))], "<i4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` (None: empty) as little-endian 32-bit integers."""
        if not text:
            return b""
        pieces = byte_pieces(text)
        return b"".join(map(self.memo.__getitem__, self.pattern.findall(text) if pieces is None else pieces))


def read_ranks(lines: str) -> dict[bytes, int]:
    """Token -> rank from the lines of a rank file."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def tokens_by_rank(lines: str) -> pa.LargeBinaryArray:
    """The bytes of every token at the position of its rank."""
    tokens = {rank: token for token, rank in read_ranks(lines).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary())


def byte_vocabulary(lines: str) -> ByteVocabulary:
    """The worker's vocabulary object, made on first use."""
    return keep(f"ranks {hash(lines)}", lambda: ByteVocabulary(lines))


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids) of every document by the rank file ``vocabulary``, without special tokens.

    Null and empty texts have no tokens; repeated rows are encoded each for
    itself; other columns are ignored.
    """
    file = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches):
        words = byte_vocabulary(file.value)
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
                ids = [words.encode(t.as_py()) for t in part.column(1)]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))],
                    names=["doc_id", "token_ids"])
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id BIGINT, token_ids ARRAY<INT>")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to rows of (doc_id, token_ids)."""
    file = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches):
        tokens = keep(f"tokens {hash(file.value)}", lambda: tokens_by_rank(file.value))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, joined_tokens(tokens, batch.column(1))],
                                             names=["doc_id", "token_ids", "decoded"])
    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, "doc_id BIGINT, token_ids ARRAY<INT>, decoded BINARY")


def ids_text(token_ids: Column) -> Column:
    """Decimal ids joined by single blanks."""
    return F.array_join(token_ids.cast("array<string>"), " ")
