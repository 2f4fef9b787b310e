"""Skew-resistant time series operators that avoid sending all of a key's rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.clock import DAY, HOUR, floor_to
from botsieve.operators.joins import join_lookup
from botsieve.workspace import materialize

SLICE_ROWS = 200_000
_STEPS_PER_ARRAY = 10_000


def assign_time_blocks(df: DataFrame, time_col: str, lookback: int) -> DataFrame:
    """Add ``block``, a time bucket of at least a day, to partition window functions by key and block.

    Rows within ``lookback`` seconds of the next block are duplicated into it with ``is_own`` false.
    They provide lookback context for its first rows; drop them after the window function.
    """
    block_seconds = max(DAY, lookback)
    current_block = floor_to(time_col, block_seconds)
    overlap_block = floor_to(F.try_add(time_col, F.lit(lookback)), block_seconds)
    blocks = F.when(
        overlap_block > current_block, F.array(current_block, overlap_block)
    ).otherwise(F.array(current_block))
    return df.withColumn("block", F.explode(blocks)).withColumn(
        "is_own", F.equal_null("block", current_block)
    )


def sessionize(
    df: DataFrame, key_col: str, time_col: str, pause: int | Column, *aggregates: Column
) -> DataFrame:
    """Split each key's rows into sessions at gaps of ``pause`` seconds or more.

    Such a gap cannot occur within an aligned bucket of ``pause`` seconds, so rows are pre-aggregated
    per bucket and only the buckets are sorted. Returns one row per key and bucket (``stretch``),
    with the ``aggregates`` and the session's first and last times, ``run_first`` and ``run_last``.
    """
    buckets = df.groupBy(key_col, floor_to(time_col, pause).alias("stretch")).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at"), *aggregates
    )
    ordered_window = Window.partitionBy(key_col).orderBy("stretch")
    is_same_session = (
        F.try_subtract("first_at", F.lag("last_at").over(ordered_window)) < pause
    )
    return (
        buckets.withColumn(
            "opens_at", F.when(is_same_session, None).otherwise(F.col("first_at"))
        )
        .withColumn("run_first", F.max("opens_at").over(ordered_window))
        .withColumn(
            "run_last", F.max("last_at").over(Window.partitionBy(key_col, "run_first"))
        )
        .drop("first_at", "last_at", "opens_at")
    )


def _assign_slices(
    df: DataFrame, key_col: str, time_col: str, id_col: str, slice_rows: int
) -> DataFrame:
    """Deduplicate rows and add ``slice_start`` and ``slice_part``, which order a key's slices."""
    hourly = df.withColumn("hour", floor_to(time_col, HOUR))
    skewed_hours = (
        hourly.groupBy(key_col, "hour")
        .agg(
            F.ceil(F.count("*") / slice_rows).alias("cuts"),
            F.min(id_col).alias("lowest"),
            F.max(id_col).alias("highest"),
        )
        .filter("cuts > 1")
    )
    return join_lookup(
        hourly.distinct(), skewed_hours, [key_col, "hour"], "left"
    ).selectExpr(
        *df.columns,
        f"if(cuts IS NULL, hour, {time_col}) AS slice_start",
        f"width_bucket({id_col}, lowest, highest, cuts) AS slice_part",
    )


def pair_consecutive_rows(
    df: DataFrame,
    key_col: str,
    time_col: str,
    id_col: str,
    value_col: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Pair each row with the previous row for its key, ordered by ``time_col`` and ``id_col``.

    Returns the key and the (time, value) structs ``earlier`` and ``later``; duplicate rows count
    once. Rows are paired within slices, then across slice boundaries using each slice's first and
    last rows. A slice is one hour of one key; an hour with more than ``slice_rows`` rows is split
    by second and by ranges of ``id_col``.
    """
    slice_key = [key_col, "slice_start", "slice_part"]
    slice_window = Window.partitionBy(*slice_key).orderBy(time_col, id_col)
    boundary_window = Window.partitionBy(key_col).orderBy(
        "slice_start", "slice_part", "ends_slice"
    )
    sliced = _assign_slices(
        df.select(key_col, time_col, id_col, value_col),
        key_col,
        time_col,
        id_col,
        slice_rows,
    )
    pairs = materialize(
        sliced.select(
            *slice_key,
            F.lag(F.struct(time_col, value_col)).over(slice_window).alias("earlier"),
            F.struct(time_col, value_col).alias("later"),
            F.isnull(F.lead(id_col).over(slice_window)).alias("ends_slice"),
        )
    )
    boundary_pairs = (
        pairs.withColumn("starts_slice", F.isnull("earlier"))
        .filter("starts_slice OR ends_slice")
        .withColumn("earlier", F.lag("later").over(boundary_window))
        .filter("starts_slice")
    )
    output_cols = [key_col, "earlier", "later"]
    return (
        pairs.select(output_cols)
        .unionByName(boundary_pairs.select(output_cols))
        .filter("earlier IS NOT NULL")
    )


def explode_range(
    df: DataFrame, start_col: str, end_col: str, step: int, output_col: str
) -> DataFrame:
    """Explode the inclusive range ``start_col`` to ``end_col``, by ``step``, into ``output_col``.

    The range is exploded in two stages to bound the array size, even for decades of minutes.
    """
    chunk_span = step * _STEPS_PER_ARRAY
    return (
        df.filter(f"{start_col} <= {end_col}")
        .withColumn(
            "_from", F.expr(f"explode(sequence({start_col}, {end_col}, {chunk_span}))")
        )
        .withColumn(
            output_col,
            F.expr(
                f"explode(sequence(_from, least(_from + {chunk_span - step}, {end_col}), {step}))"
            ),
        )
        .drop("_from")
    )
