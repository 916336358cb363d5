"""Exact copies against plain grouping. All rows are made up here."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import exact_copies


@pytest.fixture(scope="module")
def rows():
    texts = [f"text number {i}" for i in range(300)]
    out = [(i, t, i) for i, t in enumerate(texts)]
    out += [(1000 + i, "the same words", 0) for i in range(400)]  # more than half of all rows with a text of its own
    out += [(2000 + i, texts[i], 1) for i in range(0, 60, 3)] + [(3000 + i, texts[i] + " ", 1) for i in range(0, 60, 3)]
    out += [(-5, None, None), (-6, "", 3), (None, texts[7], 4), (None, "an id is missing", 5), (8, "rows twice", 6),
            (8, "rows twice", 6), (9, "x" * 200_000, 7), (10, "x" * 200_000, 7)]
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, kept INT")


def groups(rows):
    out = defaultdict(list)
    for doc_id, text, _ in rows:
        out[text or ""].append(doc_id)
    return out


def largest(ids):
    return max((i for i in ids if i is not None), default=None)


def test_copies_match_plain_grouping(spark, rows):
    got = exact_copies.find_copies(frame(spark, rows)).collect()
    want = [(str(i), str(largest(ids)), len(ids)) for ids in groups(rows).values() for i in ids]
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == sorted(want)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups(rows)) == len({bytes(r.digest) for r in got})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_only_one_row_of_each_text_stays_whole(spark, rows):
    docs = frame(spark, rows)
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    want = [(str(largest(ids)), text) for text, ids in groups(rows).items()]
    assert sorted((str(r.doc_id), r.text or "") for r in left.collect()) == sorted(want)
    assert exact_copies.drop_copies(docs.limit(0)).count() == exact_copies.find_copies(docs.limit(0)).count() == 0


def test_filter_misses_no_repeat_and_spares_single_rows(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id") % 19_000).alias("key"))
    marked = exact_copies.with_repeats_marked(keys, F.col("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bool_and("may_repeat").alias("marked"))
    assert marked.filter("n > 1 AND NOT marked").count() == 0
    assert marked.filter("n = 1 AND marked").count() < 0.04 * 18_000
