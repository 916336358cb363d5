"""Vector codes against plain product quantization in NumPy. All vectors are made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlens.llm import vector_codes

VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, code STRING"


def plain_nearest(parts, entries):
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def plain_code(vectors, entries, rounds):
    """Codebooks, codes and errors; ``vectors`` are integers in order of their ids."""
    cut = vectors.reshape(len(vectors), 4, -1)
    books = [cut[:entries, p].copy() for p in range(4)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            found, _ = plain_nearest(cut[:, p], book)
            for e in np.unique(found):
                book[e] = cut[found == e, p].sum(axis=0) // (found == e).sum()
    ends = [plain_nearest(cut[:, p], books[p]) for p in range(4)]
    return books, np.column_stack([f for f, _ in ends]), sum(d for _, d in ends)


@pytest.mark.parametrize("entries,width,spread", [(256, 16, 900), (70, 3, 4), (1, 2, 50), (64, 1, 3)])
def test_slices_find_the_nearest_entry(entries, width, spread):
    rng = np.random.default_rng(entries)
    book, parts = (rng.integers(-spread, spread + 1, (n, width)) for n in (entries, 5000))
    found, distance = vector_codes.Codebook(book).nearest(parts)
    want, least = plain_nearest(parts, book)
    assert (found == want).all() and (distance == least).all()


def test_codes_match_plain_quantization(spark):
    rng = np.random.default_rng(4)
    good = [(i, (rng.normal(size=12) / 4).astype("f4").tolist()) for i in rng.permutation(700).tolist()]
    good += [(i + 5000, v) for i, v in good[:50]] + [(9000, [0.0] * 12)]
    odd = [(9001, None), (9002, [None] + [0.5] * 11), (9003, [math.nan] * 12), (9004, [math.inf] + [0.0] * 11)]
    table = spark.createDataFrame([(i, v, "kept") for i, v in good + odd + [(9005, [1.0, 2.0]), (9006, [])]], VECTORS)
    vectors = vector_codes.integer_vectors(table, "vec_id", "embedding")
    code = vector_codes.learn_code(vectors, entries=64)
    good.sort()
    whole = np.array([[math.floor(1024 * x) for x in v] for _, v in good])
    books, codes, errors = plain_code(whole, 64, 4)
    assert all((a == b).all() for a, b in zip(code.codebooks, books))
    encoded = vector_codes.encode_vectors(vectors, code)
    rows = sorted(encoded.collect())
    assert [r.id for r in rows] == [i for i, _ in good] + [9005, 9006]
    assert [r.code for r in rows[:-2]] == codes.tolist() and [r.error for r in rows[:-2]] == errors.tolist()
    assert [(r.code, r.error) for r in rows[-2:]] == [(None, None)] * 2
    near = {r.id: r.vector for r in vector_codes.decode_vectors(encoded.filter("code IS NOT NULL"), code).collect()}
    assert [sum((a - b) ** 2 for a, b in zip(near[i], v)) for (i, _), v in zip(good, whole.tolist())] == errors.tolist()


def test_uneven_and_missing_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 5, None), (2, [0.25] * 5, None), (2, [0.5] * 5, None)], VECTORS)
    vectors = vector_codes.integer_vectors(table, "vec_id", "embedding")
    code = vector_codes.learn_code(vectors)
    rows = vector_codes.encode_vectors(vectors, code)
    assert sorted(r.error for r in rows.collect()) == [0, 0, 0]
    assert {len(r.vector) for r in vector_codes.decode_vectors(rows, code).collect()} == {5}
    assert vector_codes.learn_code(vectors.limit(0)) is None
    with pytest.raises(Exception, match="component reaches"):
        vector_codes.integer_vectors(spark.createDataFrame([(1, [1e30], None)], VECTORS), "vec_id", "embedding")
