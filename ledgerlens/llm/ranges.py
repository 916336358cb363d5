"""Finding the range that a value falls into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bounds_up_to(bounds: list, value: Column, type_name: str, inclusive: bool = True) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``; below it, if not ``inclusive``.

    Compares one bound for each binary digit of their number. Null for a null value.
    """
    held = F.array(*[F.lit(b) for b in bounds]).cast(f"array<{type_name}>")
    jumps = F.array(*[F.lit(1 << n) for n in reversed(range(len(bounds).bit_length()))]).cast("array<int>")

    def search(passed: Column, jump: Column) -> Column:
        bound = F.get(held, passed + jump - 1)  # null beyond the last one
        return F.when(bound <= value if inclusive else bound < value, passed + jump).otherwise(passed)
    return F.when(value.isNotNull(), F.aggregate(jumps, F.lit(0), search))
