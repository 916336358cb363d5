"""Shared column expressions and business constants."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Role value that marks a customer; compared exactly (case and blanks matter).
CUSTOMER_ROLE = "customer"

# Default segments, by id: the names the segmentation model assigns.
DEFAULT_SEGMENTS = (
    (0, "Frugal Savers"),
    (1, "Average Spenders"),
    (2, "High-Value Transactors"),
    (3, "New/Infrequent Users"),
)

# Our own one-line descriptions for default segment rows we have to create.
DEFAULT_SEGMENT_DESCRIPTIONS = {
    0: "Keeps spending low and balances steady.",
    1: "Spends regularly on everyday needs.",
    2: "Moves large amounts often.",
    3: "Few or recent transactions.",
}

# Segment label used when a user has no segment, per consumer.
UNKNOWN_SEGMENT = "Unknown"
UNASSIGNED_SEGMENT = "Unassigned"
PENDING_SEGMENT = "Analyzing..."

# Spending categories of the segmentation features, spelled and cased exactly so.
FEATURE_CATEGORIES = ("Market", "Transport", "Coffe", "Restuarant", "Phone", "Health", "Learning")

# The 13 segmentation features, in vector order.
FEATURE_NAMES = (
    "recency",
    "frequency",
    "monetary",
    "avg_transaction",
    "balance_std",
    "weekday_ratio",
) + tuple(f"spending_{c.lower()}" for c in FEATURE_CATEGORIES)

# Reference time of recency when the caller gives none.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

MICROS_PER_DAY = 86_400_000_000


def customers(users: DataFrame) -> DataFrame:
    """Users whose role is exactly 'customer'."""
    return users.filter(F.col("role") == F.lit(CUSTOMER_ROLE))


def as_of_literal(as_of: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{as_of.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, read as wall-clock time.

    Built from the date and time fields, so no session time zone (and no
    daylight-saving shift) takes part.
    """
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * MICROS_PER_DAY + clock + seconds


def micros_between(start: Column, end: Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (TIMESTAMP_NTZ), zone-free."""
    return ntz_micros(end) - ntz_micros(start)


def whole_days_between(start: Column, end: Column) -> Column:
    """floor((end - start) / 24 h) on exact elapsed time, not calendar midnights."""
    return F.floor(micros_between(start, end) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def round_money(c: Column, places: int = 2) -> Column:
    """Round half away from zero (Spark's HALF_UP on the decimal form)."""
    return F.round(c, places)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def segment_defaults_frame(spark) -> DataFrame:
    """The default segment rows as a tiny DataFrame (id, name, description)."""
    rows = [(i, n, DEFAULT_SEGMENT_DESCRIPTIONS[i]) for i, n in DEFAULT_SEGMENTS]
    return spark.createDataFrame(rows, "id INT, name STRING, description STRING")


def default_segment_name(cluster_id: Column, otherwise: str) -> Column:
    """Fixed-list segment name for a cluster id; ``otherwise`` for any other id."""
    expr = F.lit(otherwise)
    for seg_id, name in reversed(DEFAULT_SEGMENTS):
        expr = F.when(cluster_id == F.lit(seg_id), F.lit(name)).otherwise(expr)
    return expr


def trim_whitespace(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (not only ASCII blanks)."""
    return F.regexp_replace(c, r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", "")
