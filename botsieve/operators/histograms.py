"""Exact quantiles from value counts, which can be partially aggregated before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(histogram: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add each value's cumulative ``frequency`` (``at_or_below``) and its key's ``total``."""
    key_window = Window.partitionBy(key_col)
    return histogram.withColumns(
        {
            "at_or_below": F.sum("frequency").over(key_window.orderBy(value_col)),
            "total": F.sum("frequency").over(key_window),
        }
    )


def quantile(value_col: str, per_mille: int | str) -> Column:
    """Return an aggregate that computes the nearest-rank quantile from ``with_ranks`` output.

    A ``per_mille`` of 500 gives the median, or the lower middle value if the count is even.
    """
    return F.min(
        F.expr(f"if(at_or_below * 1000 >= total * {per_mille}, {value_col}, NULL)")
    )
