"""Giving every row the figures of its group when a few groups may hold most rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with more than one row in this many is large; so there are fewer large groups than this.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the other columns of ``groups``, which has one row per value of ``keys``.

    ``size`` names the column of ``groups`` that counts its rows. The large
    groups, of which there are few whatever the input, are broadcast, so their
    rows stay where they are; all others meet in an ordinary join. Null keys
    match each other.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    is_large = F.col(size) * LARGE_SHARE > total
    names = {k: f"_group_{k}" for k in keys}
    groups = groups.withColumnsRenamed(names)
    large = F.broadcast(groups.filter(is_large))
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(g)) for k, g in names.items()])
    held = rows.join(large, match)
    rest = rows.join(large.select(*names.values()), match, "left_anti").join(groups.filter(~is_large), match)
    return held.union(rest).drop(*names.values())
