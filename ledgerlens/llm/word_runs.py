"""Stretches of a text in which the same few words repeat over and over.

A run of period q is a stretch of words in which every word equals the one q
words on, and which can't be made longer. One that spans at least four periods
covers four successive multiples of q, so for every period only the words on its
own grid are compared; all grids together have about n log n points. Where three
neighbours in a row agree, two questions give the whole run: how far do the texts
from here and from q words on agree, forwards and backwards?

``CommonWords`` answers them in constant time. It sorts only the suffixes that
begin at places of a difference cover: of any two places, both reach such a
place after the same few steps. Those few words are compared directly. How far
two sorted suffixes agree is the minimum over the agreements of the neighbours
between them, taken from a table of minima over powers of two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4

# Every difference modulo 13 occurs between two of these places.
COVER_PERIOD = 13
COVER = (0, 1, 3, 9)
# Grid points that are looked at together.
BLOCK_POINTS = 1_000_000

_COVERED = np.isin(np.arange(2 * COVER_PERIOD) % COVER_PERIOD, COVER)
# Steps after which places of these two remainders are both covered.
_STEPS = np.array([[next(s for s in range(COVER_PERIOD) if _COVERED[a + s] and _COVERED[b + s])
                    for b in range(COVER_PERIOD)] for a in range(COVER_PERIOD)])


class CommonWords:
    """How many words two suffixes of a sequence have in common from their beginnings."""

    def __init__(self, words: np.ndarray):
        n, v = len(words), COVER_PERIOD
        self.words = np.concatenate([words, np.full(2 * v, -1)])  # an end that no word equals
        places = np.flatnonzero(np.isin(np.arange(n + 1) % v, COVER))
        number = np.full(n + 1, -1)
        number[places] = np.arange(len(places))
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, v)[places]
        levels = [self._ranks(blocks.T[::-1])]
        # ranks by twice as many words follow from two ranks each
        step = v
        while levels[-1].max() + 1 < len(places):
            levels.append(self._ranks([self._rank_at(levels[-1], number, places + step), levels[-1]]))
            step *= 2
        order = np.argsort(levels[-1])
        a, b = places[order[:-1]], places[order[1:]]
        agree = np.zeros(len(a), np.int64)
        for level in reversed(levels):
            same = self._rank_at(level, number, a + agree)
            same = (same >= 0) & (same == self._rank_at(level, number, b + agree))
            agree += np.where(same, step, 0)
            step //= 2
        agree += self._direct(a + agree, b + agree, np.full(len(a), v))
        minima = [np.append(agree, 0)]
        while 2 ** len(minima) <= len(agree):
            half = 2 ** (len(minima) - 1)
            before = minima[-1]
            minima.append(np.minimum(before, np.append(before[half:], np.zeros(half, np.int64))))
        self.minima = np.array(minima)
        self.rank = np.full(n + 1, -1)
        self.rank[places[order]] = np.arange(len(places))

    @staticmethod
    def _ranks(keys) -> np.ndarray:
        """The rank of every column; the last key counts most, equal columns share a rank."""
        order = np.lexsort(keys)
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(new)
        return ranks

    @staticmethod
    def _rank_at(ranks: np.ndarray, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank at covered places, -1 beyond the end."""
        inside = at < len(number)
        return np.where(inside, ranks[number[np.where(inside, at, 0)]], -1)

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words from ``a`` and ``b``, at most ``most``, by comparing them."""
        agree, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        for s in range(int(most.max(initial=0))):
            open_ = open_[most[open_] > s]
            open_ = open_[self.words[a[open_] + s] == self.words[b[open_] + s]]
            agree[open_] += 1
        return agree

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from each place in ``a`` and the different one in ``b``."""
        steps = _STEPS[a % COVER_PERIOD, b % COVER_PERIOD]
        agree = self._direct(a, b, steps)
        on = np.flatnonzero(agree == steps)
        x, y = self.rank[a[on] + steps[on]], self.rank[b[on] + steps[on]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        agree[on] += np.minimum(self.minima[level, low], self.minima[level, high - (1 << level)])
        return agree


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """(start, length, period) of every run, by start and then period.

    ``words`` are integers, equal for equal words. A run has at least
    ``least_words`` words and ``least_periods`` (2 or more) periods; of all
    periods of a stretch only the smallest counts.
    """
    n = len(words)
    found, waiting, held = [np.zeros((0, 3), np.int64)], [], 0
    forwards = backwards = None

    def measure():
        nonlocal forwards, backwards
        if forwards is None:
            forwards, backwards = CommonWords(words), CommonWords(words[::-1])
        at = np.concatenate([i for i, _ in waiting])
        period = np.repeat([q for _, q in waiting], [len(i) for i, _ in waiting])
        start = at - backwards(n - at, n - at - period)
        length = at + period + forwards(at, at + period) - start
        long = length >= np.maximum(least_words, least_periods * period)
        found.append(np.unique(np.column_stack([start, length, period])[long], axis=0))

    for q in range(1, n // least_periods + 1):
        grid = words[::q]
        same = grid[1:] == grid[:-1]
        for _ in range(least_periods - 2):
            same = same[1:] & same[:-1]
        if same.any():
            waiting.append((np.flatnonzero(same) * q, q))
            held += len(waiting[-1][0])
            if held >= BLOCK_POINTS:
                measure()
                waiting, held = [], 0
    if waiting:
        measure()
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)  # a multiple of the smallest period gives the same stretch
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def outside_repeats(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words stay when every run is cut down to its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:n] == 0


def word_numbers(words: list[bytes]) -> np.ndarray:
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


_RUNS = "ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"


def with_word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs``.

    Words are what ASCII white space separates, numbered from 0; they are equal
    only if identical. ``runs`` lists the runs by start and then period.
    ``collapsed`` is the text without the repetitions: every run's first period
    stays, and single blanks stand between the words. A null or empty text has
    no runs and an empty collapsed text. Repeated rows and null ids stay, other
    columns are ignored. A document is handled as a whole, in memory that grows
    with its own length only.
    """
    fields = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]

    def run(batches):
        for batch in batches:
            ends, every, texts = [0], [], []
            for text in batch.column(1):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                runs = find_runs(word_numbers(words))
                if len(runs):
                    words = [words[i] for i in np.flatnonzero(outside_repeats(runs, len(words)))]
                every.append(runs)
                ends.append(ends[-1] + len(runs))
                texts.append(b" ".join(words))
            values = np.concatenate(every) if every else np.zeros((0, 3), np.int64)
            structs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in values.T], fields=fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        run, f"doc_id BIGINT, runs {_RUNS}, collapsed STRING")
