"""Category sets, represented as sorted arrays without duplicates or nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_set(categories: Column | str) -> Column:
    return F.sort_array(F.array_except(categories, F.array(F.lit(None))))


def set_size(categories: Column | str) -> Column:
    return F.size(categories).cast("bigint")


def set_union(left: Column, right: Column) -> Column:
    return F.sort_array(F.array_union(left, right))


def bounded_union(left: Column, right: Column, limit: int) -> Column:
    """Union two sets, or return an input unchanged if its size already exceeds ``limit``.

    The result exceeds the limit if and only if the full union does, so the verdict is the same.
    """
    over_limit = (F.when(F.size(side) > limit, side) for side in (left, right))
    return F.coalesce(*over_limit, set_union(left, right))
