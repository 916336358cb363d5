"""Splitting texts into pieces that tokenize independently, with a bounded memo.

A tokenizer spends nearly all its time merging bytes of words it has seen
before. Both vocabularies used here first split a text by a pattern and never
merge across the split, so the ids of a text are the ids of its pieces, and
the ids of frequent pieces can be kept. Many texts at once are cut by comparing
neighbouring characters, and each distinct piece of them is looked up once.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.worker import keep

# The split pattern of the byte-level vocabulary.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Coarser pieces with boundaries only where BYTE_PATTERN has one. \x1c-\x1f
# are white space to Python, but ordinary characters to the tokenizers.
_BYTE_PIECES = re.compile(
    r"'(?:[stmd]|re|ve|ll)|[^\S\x1c-\x1f]*(?:[^\W_]+|(?:[^\w\s]|[_\x1c-\x1f])+)|[^\S\x1c-\x1f]+")
# White space other than a blank before an apostrophe moves a boundary.
_SPACED_APOSTROPHE = re.compile(r"[^\S ]'")

_WORD_PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W_]+|(?:[^\w\s]|[_\x1c-\x1f])+")

# Pieces kept per Python worker; about 150 bytes each.
MEMO_PIECES = 800_000
# Bytes of text cut at once; cutting needs about 15 times as much memory.
CUT_BYTES = 1 << 22


def _recent_letters(text: str) -> bool:
    """Whether ``text`` may hold letters that only one of Python and the tokenizers knows as such."""
    return not text.isascii() and len(text.encode("utf-16-le", "surrogatepass")) != 2 * len(text)


def byte_pieces(text: str) -> list[str] | None:
    """Pieces of ``text`` for the byte-level vocabulary; None if it must stay whole."""
    if "'" in text and _SPACED_APOSTROPHE.search(text) or _recent_letters(text):
        return None
    return _BYTE_PIECES.findall(text)


def word_pieces(text: str) -> list[str] | None:
    """Lower-cased pieces of ``text`` for the word-end vocabulary; None if it must stay whole.

    That vocabulary composes characters and lower-cases them one by one before
    it splits. Texts in which the order of these steps matters stay whole.
    """
    low = text.lower()
    if not text.isascii() and (_recent_letters(text) or "Σ" in text or "İ" in text
                               or not unicodedata.is_normalized("NFC", text) or not unicodedata.is_normalized("NFC", low)):
        return None
    return _WORD_PIECES.findall(low)


def _byte_kinds() -> np.ndarray:
    """What BYTE_PATTERN takes each character for, up to U+FFFF, and a last entry for all others.

    The low four bits have one bit for white space, letters, numbers and the
    rest; the high four say before which of these a token always ends. Zero is a
    character that is not in Python's tables: it stays with its neighbours.
    """
    kinds = np.zeros(0x10001, "u1")
    for code in range(0x10000):
        char, category = chr(code), unicodedata.category(chr(code))
        if category not in ("Cn", "Cs"):
            space = char.isspace() and not "\x1c" <= char <= "\x1f"
            kind = 1 if space else {"L": 2, "N": 4}.get(category[0], 8)
            ends_before = 0 if space else 1 if char == "'" else 15 - kind  # white space and 's go with what follows
            kinds[code] = ends_before << 4 | kind
    return kinds


def cut_texts(texts: list[str], kinds: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """Pieces of all texts for the byte-level vocabulary, and where each text begins and the last ends among them."""
    joined = "".join(texts)
    data, ends = joined.encode(), np.cumsum([0, *map(len, texts)])
    kind = kinds[np.minimum(np.frombuffer(joined.encode("utf-32-le"), "<u4"), len(kinds) - 1)]
    cut = np.ones(len(kind) + 1, bool)
    cut[1:-1] = kind[:-1] >> 4 & kind[1:]
    cut[ends] = True
    chars = np.flatnonzero(np.frombuffer(data + b" ", "u1") & 0xC0 != 0x80)  # their first bytes, and the end
    starts = chars[cut].astype("<i4")
    pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return pieces, np.searchsorted(starts, chars[ends])


def joined_tokens(tokens: pa.LargeBinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """The bytes of each list of positions in ``tokens``; taken one after another, they already lie joined in memory."""
    taken = tokens.take(ids.flatten())
    ends = np.frombuffer(taken.buffers()[1], "<i8", len(taken) + 1) if len(taken) else np.zeros(1, "<i8")
    last = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ids), [None, pa.py_buffer(ends[last].tobytes()), taken.buffers()[2]]).cast(pa.binary())


class PieceMemo(dict):
    """Piece -> little-endian uint32 ids, filled by ``encode`` on first use.

    Holds at most about ``limit`` pieces: when the younger half is full it
    becomes the older half, and older pieces not asked for since then go.
    """

    def __init__(self, encode, limit: int = MEMO_PIECES):
        super().__init__()
        self.encode, self.half, self.older = encode, limit // 2, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
            if len(piece) > 64:
                return ids
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


def _byte_alphabet() -> dict[int, int]:
    """Byte -> printable character of the byte-level vocabulary's files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = dict(zip(printable, printable))
    others = (b for b in range(256) if b not in table)
    return table | {b: 256 + n for n, b in enumerate(others)}


class LibraryEncoder:
    """Texts to token ids by a ``tokenizers`` file, exactly as that library encodes them whole."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = _byte_alphabet()
        self.split = word_pieces if self.model.end_of_word_suffix else byte_pieces
        self.memo = PieceMemo(self._piece)
        self.kinds = _byte_kinds()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        if (piece[1:] if piece[0] == " " else piece).isalpha():  # one word: nothing left to split
            tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
            return np.array([t.id for t in tokens], "<u4").tobytes()
        return self._whole(piece)

    def __call__(self, text: str | None) -> bytes:
        """Ids of ``text`` (None: empty) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        pieces = self.split(text)
        return self._whole(text) if pieces is None else b"".join(map(self.memo.__getitem__, pieces))

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as a call for it returns them."""
        if self.split is word_pieces:
            yield from map(self, texts.to_pylist())
            return
        part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype="i8") // CUT_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for begin, end in zip(bounds, bounds[1:]):
            pieces, ends = cut_texts([text or "" for text in texts[begin:end].to_pylist()], self.kinds)
            found = pieces.dictionary_encode()
            ids = pa.array(map(self.memo.__getitem__, found.dictionary.to_pylist()), pa.large_binary())
            yield from joined_tokens(ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.indices)).to_pylist()


def library_encoder(tokenizer_json: str) -> LibraryEncoder:
    """The worker's encoder for this vocabulary, made on first use."""
    return keep(f"encoder {hash(tokenizer_json)}", lambda: LibraryEncoder(tokenizer_json))


def read_vocabulary(path: str) -> str:
    """A vocabulary file's content; it has a fixed size and is shipped to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
