"""Every operator against a brute-force version, an exact round trip or held-out accuracy.

All rows are made up here: invented words, with null, empty, repeated and very
long texts, repeated and null ids, and extra columns named like results.
"""

from __future__ import annotations

import base64
import bisect
import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.functions import graphs as components
from ledgerlens.llm import (bottom_k, language_id, packing, pivot_search, prefix_bpe, queries, simhash, site_quality,
                            suffix_tree, token_pieces, token_store, url_rules)
from ledgerlens.llm.ranges import bounds_up_to

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, score STRING, fp INT, accepted STRING"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"aa": "ka lo mi ru te".split(), "bb": "sch zen pf ung ein".split()}


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = [(i, sentence(rng, "aabb"[i % 2 * 2:][:2], rng.randint(20, 90)), "aabb"[i % 2 * 2:][:2], f"s{i % 3}") for i in range(80)]
    out += [(100 + i, out[0][1] + f" tail{i}", "aa", None) for i in range(40)]  # near copies
    out += [(200, None, None, "s0"), (201, "", "aa", "s0"), (202, " \n\t", None, None), (None, out[3][1], "bb", "s1"),
            out[5], out[5], (7, "another text of a used id", "aa", "s2"), (203, "Don't  \n's É ½ 42_a! é 🎉", "aa", "s1"),
            (204, sentence(rng, "bb", 9000), "bb", "s2"), (205, "x" * 3000, "aa", "s1")]
    return [(*r, "kept", 1, "kept") for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(name):
    t = Tokenizer.from_file(vocabulary(name))
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


TRICKY = st.text(alphabet="ab'sSt re\n\t ,.1²½é́_<|endoftext|>\x1c\x85\xa0İΣßÀ", max_size=30)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encode, want = token_pieces.LibraryEncoder(token_pieces.read_vocabulary(vocabulary(name))), library(name)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.one_of(st.text(), TRICKY))
    def check(text):
        assert np.frombuffer(encode(text), "<u4").tolist() == want(text)
    check()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_columns_encode_like_whole_texts(name, monkeypatch):
    encoder, want = token_pieces.LibraryEncoder(token_pieces.read_vocabulary(vocabulary(name))), library(name)
    monkeypatch.setattr(token_pieces, "CUT_BYTES", 40)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.one_of(st.none(), st.text(), TRICKY), max_size=6))
    def check(texts):
        got = encoder.encode_column(pa.array(texts, pa.string()))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [want(text) for text in texts]
    check()


def test_a_column_looks_up_each_distinct_piece_once():
    encoder = token_pieces.LibraryEncoder(token_pieces.read_vocabulary(vocabulary("byte_bpe_50k.json")))
    asked = []

    class Memo(dict):
        def __getitem__(self, piece):
            asked.append(piece)
            return encoder._piece(piece)
    encoder.memo = Memo()
    list(encoder.encode_column(pa.array(["the cat and the dog", None, "", "the dog isn't the cat"] * 50)))
    assert sorted(asked) == sorted(["the", " cat", " and", " the", " dog", " isn", "'t"])


def test_piece_memo_stays_bounded():
    memo = token_pieces.PieceMemo(str.encode, limit=10)
    assert all(memo[str(i % 17)] == str(i % 17).encode() for i in range(200))
    assert len(memo) + len(memo.older) <= 10


def test_prefix_tables_append_and_edit():
    words = prefix_bpe.ByteVocabulary(token_pieces.read_vocabulary(vocabulary("byte_bpe_50k.tiktoken")))

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.binary(max_size=20), st.binary(max_size=20), st.integers(0, 20), st.integers(0, 20))
    def check(first, more, a, b):
        table = prefix_bpe.PrefixTable(words, first)
        table.append(more)
        assert table.tokens() == words.tokens(first + more) == words.merge(first + more)
        a, b = sorted((min(a, len(first)), min(b, len(first))))
        table.replace(a, b, more)
        assert table.tokens() == words.merge(first[:a] + more + (first + more)[b:])
    check()


def test_bpe_matches_tiktoken_and_decodes(docs, rows, none):
    file = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(file, "rb"))}
    whole = tiktoken.Encoding("own", pat_str=token_pieces.BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = prefix_bpe.decode_tokens(prefix_bpe.encode_texts(docs, file), file).collect()
    assert sorted((str(r[0]), r[1], bytes(r[2])) for r in got) == sorted(
        (str(r[0]), whole.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows)
    assert prefix_bpe.decode_tokens(prefix_bpe.encode_texts(none, file), file).count() == 0


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([7], [0, 2 ** 32 - 1], [5] * 5000, rng.integers(0, 50_000, 9000), rng.integers(0, 2 ** 32, 4096)):
        ids = np.array(ids, "<u4")
        assert (token_store.decode_segment(*token_store.encode_segment(ids)) == ids).all()
    packed, starts = token_store.encode_segment(rng.integers(0, 1000, 8192).astype("<u4"))
    assert len(packed) < 1.4 * 8192 and len(token_store.decode_block(packed, starts[1])) == 4096


def test_token_store_round_trip(spark, docs, rows, none, tmp_path):
    file, ids = vocabulary("byte_bpe_50k.json"), library("byte_bpe_50k.json")
    token_store.write_tokens(docs, f"{tmp_path}/a", file, 0)
    got = token_store.read_tokens(spark, f"{tmp_path}/a").orderBy("start").collect()
    at = 0
    for r in got:
        assert r["start"] == at
        at += r["n_tokens"]
    found = [(r["doc_id"], np.frombuffer(r["token_ids"], "<u4").tolist()) for r in got]
    assert sorted(map(str, found)) == sorted(str((r[0], ids(r[1]) + [0])) for r in rows)
    order = [-1 if i is None else i for i, _ in found]
    assert order == sorted(order)
    token_store.write_tokens(none, f"{tmp_path}/b", file, 0)
    assert token_store.read_tokens(spark, f"{tmp_path}/b").count() == 0


def test_packing_is_complete_and_unpadded(docs, rows, none):
    file, ids = vocabulary("word_bpe_49k.json"), library("word_bpe_49k.json")
    got = packing.pack_documents(docs.coalesce(2), file, 2, max_tokens=512, pool_sequences=4).collect()
    texts = collections.defaultdict(list)
    for r in rows:
        texts[r[0]].append(ids(r[1]) + [2])
    assert sum(r["length"] for r in got) == sum(len(x) for v in texts.values() for x in v)
    sequences = collections.defaultdict(list)
    for r in got:
        piece = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert any(x[r["start"]:r["start"] + r["length"]] == piece and len(x) == r["doc_tokens"] for x in texts[r["doc_id"]])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(none, file, 2).count() == 0


def test_assignment_balances_cost():
    lengths = [200] * 8 + [25] * 64
    cost = collections.Counter()
    for _, _, n, seq in packing.assign(lengths, [800] * 4, 1 / 64):
        cost[seq] += n + n * n / 64
    assert max(cost.values()) < 1.2 * min(cost.values())


def brute_fingerprint(text):
    words = WORD.findall(lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs, rows, none):
    prints = [brute_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    got = [(str(r["doc_id"]), r["fp"] % 2 ** 64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got) == sorted((str(r[0]), p, least[g]) for r, p, g in zip(rows, prints, group))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(least.values())
    assert simhash.near_duplicates(none).count() == simhash.keep_one_of_each(none).count() == 0


def test_crowded_grid_points_lose_no_link(spark):
    rng = random.Random(3)
    values = {0} | {1 << a | 1 << b for a in range(20) for b in range(20)} | {rng.getrandbits(63) for _ in range(200)}
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "fp BIGINT"))
    assert all((r["a"] ^ r["b"]).bit_count() <= 2 for r in edges.collect())
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    crowd = {v for v in values if v.bit_count() <= 2}
    assert {found[v] for v in crowd} == {0} and len([v for v in found if v not in crowd]) == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a BIGINT, b BIGINT")
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_url_rules_match_brute_force(spark):
    rules = [*queries.URL_RULES, ("b.example.net", "/", "block"), ("example.net", "/en/x", "block"), ("net", "/", "allow")]
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?y", "https://example.net", "ftp://xexample.net/en/",
            "http://b.example.net/en/", "http://example.org/fr/1#a", "x://y://net/", "http://example.com:80/de/", "a://org/fr/\n"]
    table = list(enumerate(urls * 30))
    got = url_rules.judge_urls(spark.createDataFrame(table, "row BIGINT, url STRING"),
                               spark.createDataFrame(rules, url_rules.RULE_SCHEMA), "row", "url").collect()

    def judge(url):
        rest = (url or "").split("://", 1)[1:]
        host = lower(re.match(r"[^/?#]*", rest[0])[0]) if rest else ""
        path = re.match(r"[^?#]*", rest[0][len(host):])[0] if rest else ""
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0]), len(r[1]), r[2]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [(i, *judge(u)) for i, u in table]
    none = spark.createDataFrame([], "row BIGINT, url STRING")
    assert url_rules.judge_urls(none, spark.createDataFrame(rules, url_rules.RULE_SCHEMA), "row", "url").count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 1.5, (3000, 1))
    data[7] = data[8]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    vectors = pivot_search.usable_vectors(table, "vec_id", "embedding")
    found = collections.defaultdict(list)
    for r in pivot_search.nearest(vectors, vectors.filter("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["id"], r["score"]))
    hits = 0
    for q, near in found.items():
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        hits += len(set(best) & {i for i, _ in near})
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and all(abs(scores[i] - s) < 1e-9 for i, s in near)
    assert len(found) == 150 and hits / 3000 >= 0.9
    few = vectors.filter("id < 5")
    assert pivot_search.nearest(few, few, 20).count() == 20
    assert pivot_search.nearest(few.filter("id < 0"), few, 20).count() == 0


def test_inverted_files_give_the_footrule_distance():
    rng = np.random.default_rng(4)
    orders = np.array([rng.permutation(30)[:8] for _ in range(200)], np.int16)
    files, query = pivot_search.InvertedFiles(orders, 30), rng.permutation(30)[:8].astype(np.int16)

    def footrule(a, b):
        place = lambda order, pivot: order.index(pivot) if pivot in order else len(order)
        return sum(abs(place(a, p) - place(b, p)) for p in set(a) | set(b))
    expected = [footrule(o.tolist(), query.tolist()) for o in orders]
    assert (8 * 9 - 2 * files.agreement(query) == expected).all()


def test_nearest_vectors_among_many_copies(spark):
    rng = np.random.default_rng(6)
    data = np.concatenate([np.repeat(rng.normal(size=(1, 16)), 9000, axis=0), rng.normal(size=(1000, 16))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id BIGINT, vector ARRAY<DOUBLE>")
    found = collections.defaultdict(list)
    for r in pivot_search.nearest(table, table.filter("id % 250 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["id"])
    best = {q: [i for i in np.lexsort((np.arange(len(data)), -(data * data[q]).sum(axis=1))) if i != q][:5] for q in found}
    assert len(found) == 40 and all(found[q] == best[q] for q in found if q < 9000)  # copies tie: smallest ids first
    assert sum(len(set(found[q]) & set(best[q])) for q in found) >= 0.9 * 5 * 40


def test_every_vector_of_an_id_can_be_found(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (2, [3.0, 0.0]), (3, [2.0, 2.0]), (4, [5.0]), (5, [2.0])],
                                  "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    vectors = pivot_search.usable_vectors(table, "vec_id", "embedding")
    got = pivot_search.nearest(vectors, vectors.filter("id <> 3"), 5).collect()
    assert sorted(map(tuple, got)) == [
        (1, 1, 2, 3.0), (1, 2, 3, 2.0), (1, 3, 2, 0.0), (2, 1, 3, 2.0), (2, 1, 3, 6.0), (2, 2, 1, 0.0), (2, 2, 1, 3.0),
        (4, 1, 5, 10.0), (5, 1, 4, 10.0)]


def test_languages_held_out(docs, rows, none):
    model = language_id.learn_languages(docs.filter("doc_id % 4 > 0"))
    got = language_id.predict_languages(docs, model)
    assert got.columns[-3:] == ["lang_pred", "score", "accepted"] and got.count() == len(rows)
    found = got.filter("doc_id < 80 and doc_id % 4 = 0 and length(text) > 40").select("lang", "lang_pred").collect()
    assert np.mean([a == b for a, b in found]) > 0.95
    assert {r[0] for r in got.filter("text is null or trim(text) = ''").select("lang_pred").collect()} == {"und"}
    nothing = language_id.learn_languages(none)
    assert {r["lang_pred"] for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}
    assert language_id.predict_languages(none, model).count() == 0


def test_a_rare_language_leaves_the_others_whole(spark):
    rng = random.Random(6)
    table = [(i, sentence(rng, "aabb"[i % 2 * 2:][:2], 60), "aabb"[i % 2 * 2:][:2]) for i in range(200)]
    common = spark.createDataFrame(table, "doc_id BIGINT, text STRING, lang STRING")
    rare = spark.createDataFrame([(900, "one short text", "a a")], common.schema)
    alone = language_id.learn_languages(common).dictionaries
    assert min(map(len, alone.values())) > 20_000
    assert language_id.learn_languages(common.union(rare)).dictionaries == alone | {"a a": b"one short text"}


def test_dictionaries_hold_whole_texts_of_the_frequent_languages(spark):
    rng = random.Random(6)
    late = "0 1 2 3 4 5 6 7 8 9 " * 150 + sentence(rng, "bb", 50)  # the language shows after 3,000 characters only
    table = [(i, late, "bb") for i in range(3)] + [(10 + i, "odd", f"stray {i:04}") for i in range(1000)]
    labelled = spark.createDataFrame(table, "doc_id BIGINT, text STRING, lang STRING")
    found = language_id.learn_languages(labelled).dictionaries
    assert len(found) == language_id.LANGUAGES and found["bb"] == "\n".join([late] * 3).encode()
    small = language_id.learn_languages(labelled, characters=10).dictionaries
    assert small["bb"] == late.encode()


def test_long_texts_keep_a_clear_language(spark, docs):
    rng = random.Random(7)
    table = [(i, sentence(rng, lang, 400_000), lang) for i, lang in enumerate(["aa", "bb"])]
    long = spark.createDataFrame(table, "doc_id BIGINT, text STRING, lang STRING")
    got = language_id.predict_languages(long, language_id.learn_languages(docs), columns=["lang"]).collect()
    assert all(r["lang_pred"] == r["lang"] and r["accepted"] and r["score"] > 0.6 for r in got)


def test_quality_separates_junk_and_follows_sites(spark):
    rng = random.Random(8)

    def text(good):
        words = sentence(rng, "aa", 60)
        return words + "." if good else " ".join(w.upper() + "!!" for w in words.split())
    table = [(i, text(i % 4 > 0), "good" if i % 4 else "bad", "p") for i in range(400)] + [(900, None, None, None), (901, "", "new", "")]
    docs = spark.createDataFrame(table, "doc_id BIGINT, text STRING, site STRING, path STRING")
    labels = docs.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 > 0).alias("good"))
    model = site_quality.learn_quality(docs, labels)
    got = {r["doc_id"]: r for r in site_quality.score_quality(docs, model, F.col("site"), F.col("path")).collect()}
    assert len(got) == len(table) and all(got[i]["accepted"] == (i % 4 > 0) for i in range(200, 400))
    assert got[1]["site"] > 0.9 > 0.2 > got[0]["site"]
    alone = site_quality.learn_quality(docs, labels.filter("good"))
    assert site_quality.score_quality(docs, alone, F.col("site"), F.col("path")).filter("accepted").count() == len(table)
    assert site_quality.score_quality(docs.limit(0), model, F.col("site"), F.col("path")).count() == 0


def test_site_posterior_leaves_out_the_document_itself(spark):
    table = [("h", "a", 0.9), ("h", "a", 0.8), ("h", "b", 0.1), ("alone", "x", 0.2), (None, None, 0.7), ("g", "a", 0.95), ("g", "a", 0.9)]
    rows = spark.createDataFrame(table, "host STRING, path STRING, evidence DOUBLE")
    _, share, host_prior, path_prior = site_quality.site_evidence(rows.na.fill("").withColumnRenamed("evidence", "good"))
    assert abs(share - sum(r[2] for r in table) / len(table)) < 1e-12
    got = site_quality.combine_with_sites(rows, F.col("host"), F.col("path")).collect()
    assert len(got) == len(table)
    for r in got:
        others = list(table)
        others.remove((r["host"], r["path"], r["evidence"]))
        on_host = [e for h, _, e in others if h == r["host"]]
        on_path = [e for h, p, e in others if (h, p) == (r["host"], r["path"])]
        above = (sum(on_host) + host_prior * share) / (len(on_host) + host_prior)
        site = (sum(on_path) + path_prior * above) / (len(on_path) + path_prior)
        assert abs(r["site"] - site) < 1e-9
        odds = r["evidence"] / (1 - r["evidence"]) * site / (1 - site) / share * (1 - share)
        assert abs(r["quality"] - odds / (1 + odds)) < 1e-9 and r["accepted"] == (odds >= 1)


def test_suffix_tree_probabilities_add_up():
    lines = [b"kalo miru", b"kaka lo", b""]
    codes, n = np.unique(suffix_tree.contexts(lines), return_counts=True)
    after = codes[5] >> np.uint64(8) << np.uint64(8)
    every = np.unique(np.concatenate([codes, after | np.arange(256, dtype=np.uint64)]))
    counts = np.zeros(len(every))
    counts[np.searchsorted(every, codes)] = n
    rng = np.random.default_rng(0)
    triples = np.unique(np.concatenate([rng.integers(0, 1 << 24, 100_000), (after >> np.uint64(32)).astype(int) << 8 | rng.integers(0, 256, 40)]))
    short = suffix_tree.ShortContexts(triples, rng.integers(1, 30, len(triples)))
    assert np.allclose(short.single.sum(axis=1), 1)
    contexts = np.append(rng.integers(0, 1 << 16, 50), int(after >> np.uint64(32)))
    sums = short.probabilities((contexts[:, None] << 8 | np.arange(256)).ravel()).reshape(-1, 256).sum(axis=1)
    assert np.allclose(sums, 1)
    p = suffix_tree.tree_probabilities(every, counts, short)
    assert math.isclose(p[every >> np.uint64(8) == after >> np.uint64(8)].sum(), 1, rel_tol=1e-9)


def test_text_scores(docs, rows, none):
    learn = queries.fold(F.col("doc_id"), 7) != 2
    got = suffix_tree.score_texts(docs, learn).collect()
    held = [zlib.crc32(("" if r[0] is None else str(r[0])).encode()) % 7 == 2 for r in rows]
    words = [[*WORD.findall(lower(r[1])), None] for r in rows]
    seen = collections.Counter(w for ws, h in zip(words, held) if not h for w in ws)
    n, v = sum(seen.values()), len(seen)
    want = sorted((str(r[0]), h, len(ws), sum(seen[w] > 0 for w in ws), n,
                   round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in ws), 5)) for r, h, ws in zip(rows, held, words))
    assert sorted((str(r[0]), *r[1:5], round(r[5], 5)) for r in got) == want
    fresh = [r for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 80]
    assert sum(r["score"] for r in fresh) > sum(r["base_score"] for r in fresh)
    assert suffix_tree.score_texts(none, learn).count() == 0
    assert suffix_tree.score_texts(docs, F.lit(False)).filter("n_known > 0 or score > 0").count() == 0


def scores_by_definition(texts, learned):
    """The log probability of each text from plain dictionaries, one per length of context."""
    def events(text):
        line = "\n" + " ".join(lower(text).split()) + "\n"
        return [((("\0" * 4 + line)[i + 4 - 5:i + 4] if i >= 1 else ""), line[i]) for i in range(1, len(line))]
    depth = 5
    levels = [collections.defaultdict(collections.Counter) for _ in range(depth + 1)]
    for text in learned:
        for context, byte in events(text):
            levels[depth][context][byte] += 1
    for d in range(depth, 0, -1):
        for context, following in levels[d].items():
            levels[d - 1][context[1:]].update(following.keys())
    known = {}

    def p(context, byte):
        if (context, byte) not in known:
            shorter = p(context[1:], byte) if context else 1 / 256
            following = levels[len(context)][context]
            total, types = sum(following.values()), len(following)

            def longer(b, n, less):
                return (max(n - 0.8, 0) + 0.8 * types * less) / total
            if total and len(context) > 1:
                gain = sum(n * math.log(longer(b, n, p(context[1:], b)) / p(context[1:], b)) for b, n in following.items())
            known[context, byte] = longer(byte, following[byte], shorter) if total and (
                len(context) < 2 or gain > 0.3 * types) else shorter
        return known[context, byte]
    return [sum(math.log10(p(*e)) for e in events(t)) for t in texts]


def test_tree_scores_match_their_definition(spark):
    rng = random.Random(9)
    texts = [sentence(rng, "aabb"[i % 2 * 2:][:2], rng.randint(1, 40)) for i in range(30)] + ["", "a", "Zoo"]
    docs = spark.createDataFrame([(i, t, i % 4 > 0) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, learn BOOLEAN")
    got = [r["score"] for r in suffix_tree.score_texts(docs, F.col("learn")).orderBy("doc_id").collect()]
    assert np.allclose(got, scores_by_definition(texts, [t for i, t in enumerate(texts) if i % 4]), rtol=1e-5)


def test_rare_byte_after_a_frequent_context(spark):
    table = [(1, "a" * 5_000_000, True), (2, "a" * 9, False), (3, "a" * 9 + "b", False)]
    docs = spark.createDataFrame(table, "doc_id BIGINT, text STRING, learn BOOLEAN")
    score = {r["doc_id"]: r["score"] for r in suffix_tree.score_texts(docs, F.col("learn")).collect()}
    assert score[3] < score[2] < -6 and score[3] < -8.5


def test_sketches_estimate_common_shingles(spark):
    rng = random.Random(4)
    a = sentence(rng, "aa", 900).split()
    b = a[:600] + sentence(rng, "bb", 300).split()
    texts = [(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(a).upper()), (4, None), (5, ""), (6, "two words")]
    rows = bottom_k.with_sketch(spark.createDataFrame(texts, "id INT, text STRING"), "text", "s")
    s = rows.select("id", "s").collect()
    assert s[0]["s"] == s[2]["s"] and len(s[0]["s"]) == 128 and s[3]["s"] == s[4]["s"] == [] and len(s[5]["s"]) == 1
    pair = rows.filter("id = 1").select(F.col("s").alias("a")).crossJoin(rows.filter("id = 2").select(F.col("s").alias("b")))
    shingles = [{tuple(x[k:k + 5]) for k in range(len(x) - 4)} for x in (a, b)]
    like, part, size = pair.select(bottom_k.resemblance(F.col("a"), F.col("b")), bottom_k.containment(F.col("a"), F.col("b")),
                                   bottom_k.distinct_shingles(F.col("a"))).first()
    common = len(shingles[0] & shingles[1])
    assert abs(like - common / len(shingles[0] | shingles[1])) < 0.15 and abs(part - common / len(shingles[0])) < 0.2
    assert abs(size / len(shingles[0]) - 1) < 0.3


def test_sketches_of_parts_merge_into_that_of_the_whole(spark):
    rng = random.Random(9)
    parts = [sentence(rng, "aabb"[n % 2 * 2:][:2], size).split() for n, size in enumerate([700, 300, 3, 0])]
    sketches = [r["s"] for r in bottom_k.with_sketch(
        spark.createDataFrame([(n, " ".join(p)) for n, p in enumerate(parts)], "id INT, text STRING"), "text", "s").orderBy("id").collect()]
    merged = F.lit(sketches[0])
    for s in sketches[1:]:
        merged = bottom_k.merge(merged, F.lit(s).cast("array<bigint>"))
    assert spark.range(1).select(merged).first()[0] == sorted(set().union(*sketches))[:bottom_k.SIZE]


@pytest.mark.parametrize("count", [0, 1, 7, 8, 2000])
def test_range_bounds_are_searched(spark, count):
    bounds = sorted(random.Random(count).choices(range(-5000, 5000), k=count))
    values = [*bounds[:40], *range(-5001, 5002, 97), None]
    frame = spark.createDataFrame([(v,) for v in values], "v BIGINT")
    got = frame.select("v", bounds_up_to(bounds, F.col("v"), "bigint"), bounds_up_to(bounds, F.col("v"), "bigint", False)).collect()
    assert [tuple(r) for r in got] == [(v, None, None) if v is None else (v, bisect.bisect_right(bounds, v), bisect.bisect_left(bounds, v))
                                       for v in values]


def test_next_documents_follow_in_descending_order(docs, rows, none):
    got = bottom_k.with_next(docs, "doc_id", "text").collect()
    assert len(got) == len(rows)
    texts = collections.defaultdict(set)
    for r in rows:
        texts[r[0]].add(r[1])
    ids = sorted({r[0] for r in rows if r[0] is not None}, reverse=True)
    follows = dict(zip(ids, [*ids[1:], None])) | {None: ids[0]}
    for r in got:
        assert r["next_text"] in texts[follows[r["id"]]] | texts[r["id"]]
    assert sorted(str(r["next_text"]) for r in got) == sorted(str(r[1]) for r in rows)  # each follows exactly one
    assert bottom_k.with_next(none, "doc_id", "text").count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    table = [(i, sentence(rng, "aabb"[i % 2 * 2:][:2], 60) + ".", "aabb"[i % 2 * 2:][:2], "s") for i in range(60)]
    table += [(100 + i, table[i][1], table[i][2], "s") for i in range(20)]  # copies
    table += [(200 + i, " ".join(w.upper() + "!!" for w in sentence(rng, "aa", 60).split()), "aa", "s") for i in range(20)]
    docs = spark.createDataFrame(table, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"), F.lit(0).alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(60))


def test_filter_stages_return_rows_as_they_came(spark, tmp_path):
    rng = random.Random(12)
    columns = ("doc_id BIGINT, text STRING, lang STRING, source STRING, quality STRING, site INT, score STRING, accepted STRING, "
               "evidence INT, host STRING, lang_pred INT, document_row STRING")
    own = ("own", 5, "own", "own", 7, "own", 9, "own")
    table = [(i, sentence(rng, "aabb"[i % 2 * 2:][:2], 60) + ".", "aabb"[i % 2 * 2:][:2], "s", *own) for i in range(60)]
    table += [table[4], (90, None, None, None, *own), (91, "", "aa", "s", *own), (None, table[6][1], "aa", "s", *own)]
    docs = spark.createDataFrame(table, columns)
    docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 9 == 0).cast("int").alias("toxic")).filter(
        "doc_id < 40").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_clear_language):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema
        left = collections.Counter(map(tuple, kept.collect()))
        assert sum(left.values()) > 40 and not left - collections.Counter(table)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
