"""Rank unlabelled addresses by propagating analyst labels over the address-category graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.operators.joins import Lookup
from botsieve.session import get_shuffle_partitions
from botsieve.workspace import materialize


def _compute_category_means(partial_sums: DataFrame) -> Lookup:
    mean = F.expr("sum(total) / sum(visitors) AS category_score")
    return Lookup(partial_sums.groupBy("category_id").agg(mean))


def propagate_labels(
    events: DataFrame, labels: DataFrame, steps: int = 10
) -> DataFrame:
    """Compute a ``suspicion`` score between 0 and 1 for each address by label propagation.

    Labelled addresses are clamped to 1 (bot) or 0 (human); the rest start at 0. Each step sets
    every category to the mean score of its visitors, then every unlabelled address to the mean
    score of its categories.

    Only category scores are carried between steps. Labelled edges are aggregated once and
    unlabelled edges stay partitioned by address, so a step does not shuffle edges as long as the
    scores are small enough to broadcast.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    seeds = labels.selectExpr("ip", "double(is_bot) AS label")
    edges = materialize(
        events.select("ip", "category_id").distinct().join(seeds, "ip", "left")
    )
    category_totals = materialize(
        edges.groupBy("category_id").agg(
            F.expr("coalesce(sum(label), 0) AS total"),
            F.count("*").alias("visitors"),
            F.count("label").alias("labelled"),
        )
    )
    labelled_totals = category_totals.selectExpr(
        "category_id", "total", "labelled AS visitors"
    )
    unlabelled = (
        edges.filter("label IS NULL")
        .repartition(get_shuffle_partitions(events.sparkSession), "ip")
        .sortWithinPartitions("ip")
        .persist()
    )
    try:
        scores = _compute_category_means(category_totals)
        ip_score = F.avg("category_score").over(Window.partitionBy("ip")).alias("total")
        one = F.lit(1).alias("visitors")
        for _ in range(steps - 1):
            updates = scores.join(unlabelled, ["category_id"]).select(
                "category_id", ip_score, one
            )
            scores = _compute_category_means(updates.unionByName(labelled_totals))
    finally:
        unlabelled.unpersist()
    return (
        scores.join(edges, ["category_id"])
        .groupBy("ip")
        .agg(
            F.expr("count(label) > 0 AS is_labelled"),
            F.count("*").alias("category_count"),
            F.expr("coalesce(max(label), avg(category_score)) AS suspicion"),
        )
    )
