"""Allow and block verdicts for URLs by nested prefix rules.

Hosts are written back to front (``www.example.net`` becomes ``net.example.www.``),
so a host's subdomains follow it directly in sorted order: a rule covers one
interval of keys. URLs and rules are cut into the same key ranges, each range is
sorted, and one sweep over it keeps the stack of rules whose interval is open.
Of these, the longest whose path starts the URL's path decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ranges import bounds_up_to

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"

# Rows whose keys are drawn to cut the ranges; this affects balance only.
RANGE_SAMPLE = 20_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels back to front, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches) -> Iterator[pa.RecordBatch]:
    """Verdicts for rows sorted by (part, key, kind); kind 0 is a rule, kind 1 a URL."""
    part, stack = None, []  # open rules: (key, path, rule, verdict), outermost first
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["part"] != part:
                part, stack = row["part"], []
            while stack and not row["key"].startswith(stack[-1][0]):
                stack.pop()
            if row["kind"] == 0:
                stack.append((row["key"], row["path"], row["host"] + row["path"], row["verdict"]))
                continue
            fits = [r for r in stack if row["path"].startswith(r[1])]
            best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
            out.append({"row": row["row"], "host": row["host"], "path": row["path"],
                        "rule": best and best[2], "verdict": best and best[3]})
        yield pa.RecordBatch.from_pylist(out, pa.schema(
            [("row", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()),
             ("verdict", pa.string())]))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str, url_col: str, default: str = "allow") -> DataFrame:
    """One row per row of ``urls``: its id, host, path, the deciding rule and the verdict.

    A rule (host, path, verdict) fits its host and all subdomains if the URL's
    path starts with the rule's path. The longest host wins, then the longest
    path; of rules that are equal in both, ``block`` wins. Without a fitting rule
    the rule is null and the verdict is ``default``. URLs that are null or have
    no ``://`` have an empty host and path. Rules without a host are left out.
    Repeated rows are judged each for itself; no URLs give no rows.
    """
    rows = urls.select(F.col(id_col).cast("bigint").alias("row"), url_host(F.col(url_col)).alias("host"),
                       url_path(F.col(url_col)).alias("path"))
    rows = rows.withColumn("key", host_key(F.col("host")))
    rules = (rules.filter("host <> ''").groupBy(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max("verdict").alias("verdict")).withColumn("key", host_key(F.col("host"))))

    # range bounds from a bounded, repeatable sample; a host that takes several ranges is dealt out among them
    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = [k for k, in rows.select("key", F.xxhash64("row", "path").alias("h")).orderBy("h").limit(RANGE_SAMPLE)
              .select("key").collect()]
    sample.sort()
    cuts = [sample[n * len(sample) // parts] for n in range(1, parts)] if sample else []
    low = bounds_up_to(cuts, F.col("key"), "string", inclusive=False)
    high = bounds_up_to(cuts, F.col("key"), "string")
    beyond = F.concat("key", F.lit("\U0010ffff"))  # after every key that starts with the rule's
    last = bounds_up_to(cuts, beyond, "string")

    urls_in = rows.withColumn("part", low + F.pmod(F.xxhash64("row", "path"), high - low + 1).cast("int"))
    rules_in = rules.withColumn("part", F.explode(F.sequence(low, last)))
    columns = ["part", "key", "kind", "host", "path", "row", "verdict"]
    both = urls_in.withColumns({"kind": F.lit(1), "verdict": F.lit(None).cast("string")}).select(columns).union(
        rules_in.withColumns({"kind": F.lit(0), "row": F.lit(None).cast("bigint")}).select(columns))
    judged = both.repartition(parts, "part").sortWithinPartitions("part", "key", "kind", "path").mapInArrow(
        _sweep, "row BIGINT, host STRING, path STRING, rule STRING, verdict STRING")
    return judged.select(F.col("row").alias(id_col), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))
