"""Near-duplicate documents by 64-bit similarity fingerprints.

Two fingerprints link if they differ in at most ``DISTANCE`` bits. To find the
links without comparing all pairs, a fingerprint is cut into 16 segments and
embedded as the vector of their bit counts. The Manhattan distance of two such
vectors never exceeds the number of differing bits, so only vectors within
``DISTANCE`` of each other matter. The counts form a grid: every fingerprint is
posted to its own grid point and to those up to ``DISTANCE`` steps below it. Two
vectors lie within reach exactly if they share a point (their componentwise
minimum) and their steps to it add up to no more than that. Fingerprints that
meet at a point are then compared bit by bit.

A grid point crowded with variants of one text is not compared pairwise: its
fingerprints are linked through the values within one bit of them instead, since
two fingerprints share such a value exactly if they differ in at most two bits.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.graphs import connected_components
from ledgerlens.session import materialize

SHINGLE_WORDS = 3
DISTANCE = 2
SEGMENT_BITS = 4
# Fingerprints at one grid point up to which all are compared with each other.
CROWD = 32

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned integer: a bit is set if it is in over half the shingles' hashes."""
    words = _WORD.findall((text or "").encode("utf-8", "replace").translate(_LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    n = max(len(words) - shingle_words + 1, 1)
    stops = (ends[len(words) - n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        part = hashes[k:k + (1 << 16)].astype("<u8").view("u1").reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fp) of every document: a hash of its text, and its fingerprint as a signed integer."""
    def run(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.array(values, np.uint64).view(np.int64))],
                names=["doc_id", "text_key", "fp"])
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(text_col)).alias("text_key")).mapInArrow(
        run, "doc_id BIGINT, text_key BIGINT, fp BIGINT")


def _grid_posts(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, grid point and steps of every posting of these fingerprints."""
    segments = 64 // SEGMENT_BITS
    shifts = np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)
    parts = (values[:, None] >> shifts) & np.uint64(2 ** SEGMENT_BITS - 1)
    counts = np.bitwise_count(parts).astype(np.uint64)
    unit = np.uint64(1) << shifts  # a count takes the place of its segment
    point = (counts * unit).sum(axis=1, dtype=np.uint64)
    rows, points, steps = [np.arange(len(values))], [point], [np.zeros(len(values), np.int8)]
    # below[s]: points reached by s steps whose last one was in segment k or before
    frontier = [(np.arange(len(values)), point, counts, 0)]
    for s in range(1, distance + 1):
        following = []
        for row, at, left, first in frontier:
            for k in range(first, segments):
                ok = left[:, k] > 0
                after = left[ok].copy()
                after[:, k] -= np.uint64(1)
                following.append((row[ok], at[ok] - unit[k], after, k))
                rows.append(row[ok])
                points.append(at[ok] - unit[k])
                steps.append(np.full(int(ok.sum()), s, np.int8))
        frontier = following
    return np.concatenate(rows), np.concatenate(points), np.concatenate(steps)


def links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (a, b) that connect exactly the distinct values ``fp`` reachable over at most ``distance`` differing bits."""
    def post(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for k in range(0, len(values), 2000):
                part = values[k:k + 2000]
                row, point, steps = _grid_posts(part.view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(point.view(np.int64)), pa.array(part[row]), pa.array(steps)], names=["point", "fp", "steps"])

    if distance != 2:
        raise ValueError("crowded grid points are resolved for a distance of 2 bits")
    posts = fingerprints.select("fp").distinct().mapInArrow(post, "point BIGINT, fp BIGINT, steps TINYINT")
    met = materialize(posts.repartition("point").sortWithinPartitions("point").mapInArrow(
        lambda batches: _meet(batches, distance), "a BIGINT, b BIGINT"), "simhash-links")
    crowd = met.filter("a = b").select(F.col("a").alias("fp")).distinct()
    near = crowd.select("fp", F.explode(F.array(F.col("fp"), *[
        F.col("fp").bitwiseXOR(F.lit(1).cast("bigint") if k == 0 else F.shiftleft(F.lit(1).cast("bigint"), k))
        for k in range(64)])).alias("value"))
    first = near.groupBy("value").agg(F.min("fp").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return met.filter("a <> b").union(near.join(first, "value").filter("fp <> a").select("a", "fp")).distinct()


def _meet(batches, distance: int):
    """Pairs of fingerprints within ``distance`` that share a grid point.

    ``batches`` hold postings sorted by point. The members of a point with more
    than ``CROWD`` postings come as pairs with themselves.
    """
    def pairs(point, fp, steps):
        bounds = np.flatnonzero(np.diff(point)) + 1
        sizes = np.diff(np.concatenate([[0], bounds, [len(point)]]))
        crowded = np.repeat(sizes > CROWD, sizes)
        yield fp[crowded], fp[crowded]
        keep = np.repeat((sizes > 1) & (sizes <= CROWD), sizes)
        point, fp, steps = point[keep], fp[keep], steps[keep]
        for d in range(1, CROWD):
            same = np.flatnonzero(point[d:] == point[:-d])
            if not len(same):
                break
            same = same[steps[same] + steps[same + d] <= distance]
            a, b = fp[same], fp[same + d]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
            yield a[near], b[near]

    def table(found):
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int8)]
    crowded_point = None
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(new[0]):
            continue
        if crowded_point is not None:
            more = new[0] == crowded_point
            yield table([(new[1][more], new[1][more])])
            new = [c[~more] for c in new]
            if not len(new[0]):
                continue
        rows = [np.concatenate(x) for x in zip(held, new)]
        last = rows[0] == rows[0][-1]
        yield table(pairs(*(c[~last] for c in rows)))
        held, crowded_point = [c[last] for c in rows], None
        if len(held[0]) > CROWD:
            crowded_point = rows[0][-1]
            yield table([(held[1], held[1])])
            held = [c[:0] for c in held]
    if len(held[0]):
        yield table(pairs(*held))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, text_key, fp, group, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document
    itself included. ``group`` names the component by a fingerprint, which
    stays apart where repeated ids make two components share their smallest
    id. ``text_key`` is a hash of the text. Null and empty texts
    have the fingerprint zero and link like any other. Null ids are never the
    smallest unless a component has no other. Repeated rows stay, other columns
    are ignored, no documents give no rows.
    """
    rows = materialize(with_fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    groups = connected_components(links(rows, distance)).withColumnsRenamed({"node": "fp", "component": "group"})
    of_value = rows.groupBy("fp").agg(F.min("doc_id").alias("least")).join(groups, "fp", "left").select(
        "fp", "least", F.coalesce("group", "fp").alias("group"))
    of_group = of_value.groupBy("group").agg(F.min("least").alias("component_id"))
    members = materialize(of_value.join(of_group, "group").select("fp", "group", "component_id"), "simhash-groups")
    return rows.join(members, "fp").select("doc_id", "text_key", "fp", "group", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the smallest id.

    Of rows that share this id the one with the smallest text hash stays. All
    columns are kept.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, distance)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    rows = found.groupBy("group", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    first = rows.groupBy("group").agg(F.min(F.struct(*[order.alias("row"), F.col("copies")])).alias("first"))
    keep = materialize(first.select(F.col("first.row.doc_id").alias("_keep_id"), F.col("first.copies").alias("_copies"),
                                    F.col("first.row.text_key").alias("_keep_key")), "simhash-kept")
    match = F.col(f"`{id_col}`").cast("bigint").eqNullSafe(F.col("_keep_id")) & (
        F.xxhash64(F.col(f"`{text_col}`")) == F.col("_keep_key"))
    kept = docs.join(keep, match)
    if keep.filter("_copies > 1").isEmpty():
        return kept.select(docs.columns)
    once = kept.filter("_copies > 1").dropDuplicates(["_keep_id", "_keep_key"])
    return kept.filter("_copies = 1").union(once).select(docs.columns)
