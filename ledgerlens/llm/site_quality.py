"""Document quality, shrunk through the posteriors of its host and path.

A logistic model gives each document's own evidence, from how its text is
written and from words that mark unwanted documents. Grouped sums of this
evidence over all documents give every host and every path below it a posterior
share of good documents. A site with few
documents stays near the share of what lies above it: a path near its host's, a
host near the global one. How near follows from how much hosts and paths differ
at all. A document's final odds are its own, moved by those of its path.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
import operator
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# Bounds of what the document model is fitted on: labelled rows, and marking words.
SAMPLE_DOCUMENTS = 20_000
MARKING_WORDS = 200
# A marking word occurs in at least so many sampled documents, with odds raised by this factor.
WORD_DOCUMENTS = 8
WORD_ODDS = 8.0

KEEP_FROM = 0.5

_WORD = re.compile(r"\w+")
_LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_PLAIN = np.array([chr(b) in " .,;:'-\n" for b in range(128)] + [False] * 128)
FEATURES = ("upper_case", "digits", "symbols", "short_lines", "repeated_words", "distinct_words", "word_length", "length",
            "marking_words")


def text_features(text: str | None, marks: dict[str, float]) -> list[float]:
    """The values of ``FEATURES`` for one text; all zero for an empty or null one."""
    if not text:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), "u1"), minlength=256)
    size = int(counts.sum())
    letters = int(counts[_LETTERS].sum())
    digits = int(counts[48:58].sum())
    words = _WORD.findall(text.lower())
    distinct = set(words)
    n = len(words) or 1
    return [
        int(counts[65:91].sum()) / (letters or 1), digits / size,
        (size - letters - digits - int(counts[_PLAIN].sum())) / size, int(counts[10]) / n,
        sum(map(operator.eq, words, words[1:])) / n, len(distinct) / n ** 0.9, letters / n / 10, np.log10(size),
        min(sum(marks[w] for w in marks.keys() & distinct), 10.0)]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised features; ``share`` is the share of good documents it was fitted on."""

    share: float = 1.0
    marks: dict[str, float] = field(default_factory=dict)
    center: tuple = (0.0,) * len(FEATURES)
    scale: tuple = (1.0,) * len(FEATURES)
    weights: tuple = ()

    def probability(self, features: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(features), self.share)
        x = np.clip((features - self.center) / self.scale, -8, 8)
        odds = self.weights[0] + x @ np.array(self.weights[1:])
        return 1 / (1 + np.exp(-np.clip(odds, -15, 15)))


def _fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the intercept comes first and is not shrunk."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -15, 15)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit the document model on a bounded sample of documents with a label.

    ``labels`` has the documents' ids and ``good`` (boolean). The sample holds
    the ``SAMPLE_DOCUMENTS`` ids with the smallest hashes; an id with several
    labels is good if all are. Null labels teach nothing; with labels of one
    kind only, the model knows no more than their share.
    """
    known = labels.filter("good is not null").groupBy(F.col(id_col).alias("i")).agg(F.min("good").cast("int").alias("y"))
    sample = known.orderBy(F.xxhash64("i", F.lit("sample")), "i").limit(SAMPLE_DOCUMENTS)
    rows = materialize(docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("t")).join(F.broadcast(sample), "i"),
                       "quality-sample")
    n, positive = rows.agg(F.count("y"), F.sum("y")).first()
    if not n or positive in (0, n):
        return QualityModel(share=positive / n if n else 1.0)
    words = rows.select("y", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("t"), F.lit(r"(?U)(\w+)")))).alias("w"))
    seen = words.groupBy("w").agg(F.sum(1 - F.col("y")).alias("bad"), F.sum("y").alias("fine"))
    odds = (F.col("bad") + 0.5) / (F.col("fine") + 0.5) * (positive / (n - positive))
    marks = {w: float(np.log(o)) for w, o, _ in seen.filter(F.col("bad") >= WORD_DOCUMENTS).select(
        "w", odds.alias("odds"), "bad").filter(F.col("odds") >= WORD_ODDS).orderBy(
        F.desc(F.log("odds") * F.col("bad")), "w").limit(MARKING_WORDS).collect()}

    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: text_features(t, marks))
    found = rows.select("y", F.pandas_udf(features, "array<double>")("t")).collect()
    y, x = np.array([r[0] for r in found]), np.array([r[1] for r in found])
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = _fit_weights(np.clip((x - center) / scale, -8, 8), y)
    return QualityModel(positive / n, marks, tuple(center), tuple(scale), tuple(weights))


def document_evidence(model: QualityModel, text: Column) -> Column:
    """The document model's probability that a text is good."""
    def evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.probability(np.array([text_features(t, model.marks) for t in batch]).reshape(
                -1, len(FEATURES))))
    return F.pandas_udf(evidence, "double")(text)


def _strength(groups: DataFrame, mean: Column | float) -> float:
    """How many documents' worth of evidence the level above weighs, by the method of moments.

    Compares how far the groups' shares lie from ``mean`` with what chance alone gives.
    """
    m = mean if isinstance(mean, Column) else F.lit(mean)
    chance = m * (1 - m)
    spread, expected, weight = groups.filter("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - m, 2)), F.sum(chance), F.sum(F.col("n") * chance)).first()
    if not spread or not weight or spread <= expected:
        return 1000.0  # no more spread than chance: groups tell next to nothing
    return float(np.clip((weight - expected) / (spread - expected), 1.0, 1000.0))


def site_evidence(evidence: DataFrame) -> tuple[DataFrame, float, float, float]:
    """What every path and its host hold together, and how to shrink it.

    ``evidence`` has host, path and good (0 to 1) for every document. Returns
    (host, path, good, n, host_good, host_n), the global share of good documents,
    and how many documents this share weighs in a host's posterior and the
    host's posterior in a path's.
    """
    paths = materialize(evidence.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("good").alias("n")),
                        "quality-paths")
    good, n = paths.agg(F.sum("good"), F.sum("n")).first()
    share = float(np.clip(good / n, 0.001, 0.999)) if n else 0.5
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    host_prior = _strength(hosts, share)
    paths = paths.join(hosts.select("host", F.col("good").alias("host_good"), F.col("n").alias("host_n")), "host")
    above = (F.col("host_good") + host_prior * share) / (F.col("host_n") + host_prior)
    return paths, share, host_prior, _strength(paths, above)


def combine_with_sites(rows: DataFrame, host: Column, path: Column, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add site, quality (both 0 to 1) and accepted to ``rows``, which have a column evidence.

    ``site`` is the posterior share of good documents of the row's path as the
    other documents there and on the host show it: its own evidence counts
    once, not again as part of its site's. ``rows`` are read twice.
    """
    names = {"host": host, "path": path}
    site = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in names.items()]
    sites, share, host_prior, path_prior = site_evidence(rows.select(*site, F.col("evidence").alias("good")))
    own = F.col("evidence")
    above = (F.col("host_good") - own + host_prior * share) / (F.col("host_n") - 1 + host_prior)
    others = (F.col("good") - own + path_prior * above) / (F.col("n") - 1 + path_prior)
    bounded = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = lambda p: F.log(p / (1 - p))
    moved = odds(bounded(own)) + odds(F.col("site")) - float(np.log(share / (1 - share)))
    joined = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), *site, own).join(sites, ["host", "path"])
    return joined.select("row", "evidence", bounded(others).alias("site")).select(
        "row.*", "site", (1 / (1 + F.exp(-moved))).alias("quality")).withColumn("accepted", F.col("quality") >= keep_from)


def score_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, text_col: str = "text",
                  keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with evidence, site, quality (all 0 to 1) and accepted.

    A null or empty text has the evidence of a text without any feature; null
    hosts and paths are sites of their own. Columns of ``docs`` that carry one of
    the four names are replaced; repeated rows are scored each for itself. An
    empty table stays empty. The rows are written once with their evidence, so
    that no text is examined twice.
    """
    names = ("evidence", "site", "quality", "accepted")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    places = [host.alias("_host"), path.alias("_path")]
    rows = materialize(docs.select(*kept, *places, document_evidence(model, F.col(f"`{text_col}`")).alias("evidence")),
                       "quality-evidence")
    return combine_with_sites(rows, F.col("_host"), F.col("_path"), keep_from).drop("_host", "_path")
