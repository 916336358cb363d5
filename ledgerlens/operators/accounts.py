"""Accounts that belong to one person, found by equal usernames or emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.common import customers, trim_whitespace
from ledgerlens.functions.graphs import connected_components


def persons(users: DataFrame) -> DataFrame:
    """(user_id, person_id) of every customer account; a person is its smallest account id.

    Two accounts belong together if they share a username or an email, leaving
    aside case and outer white space, and so do all that are linked through
    others. Every account is linked to the smallest one with the same text, so a
    text that very many accounts share makes no pairs.
    """
    accounts = customers(users).select("id", *[F.lower(trim_whitespace(F.col(c))).alias(c) for c in ("username", "email")])
    named = accounts.select("id", F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("text"))
                                                     for c in ("username", "email")])).alias("name")).filter("name.text <> ''")
    first = named.groupBy("name").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = named.join(first, "name").filter("id <> a").select("a", F.col("id").alias("b"))
    found = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("person_id"))
    return accounts.select("id").join(found, "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("person_id", "id").alias("person_id"))


def merged_users(users: DataFrame, members: DataFrame) -> DataFrame:
    """``users`` without the accounts that another one of the same person stands for."""
    gone = members.filter("user_id <> person_id").select(F.col("user_id").alias("id"))
    return users.join(gone, "id", "left_anti").select(users.columns)


def under_one_account(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` of any table with ``user_id``, all of a person's under its ``person_id``."""
    moved = members.filter("user_id <> person_id")
    columns = [F.coalesce("person_id", c).alias(c) if c == "user_id" else F.col(c) for c in rows.columns]
    return rows.join(moved, "user_id", "left").select(columns)
