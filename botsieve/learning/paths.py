"""Markov model of human category transitions, used to detect crawlers by their unlikely paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import Lookup, join_lookup
from botsieve.operators.sequences import pair_consecutive_rows
from botsieve.settings import SESSION_GAP_SECONDS


def extract_category_transitions(
    events: DataFrame, pause: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per ``source`` to ``target`` category transition within an ``ip``'s sessions.

    Duplicate events are counted once.
    """
    return (
        pair_consecutive_rows(events, "ip", "unix_time", "event_id", "category_id")
        .filter(f"try_subtract(later.unix_time, earlier.unix_time) < {pause}")
        .selectExpr(
            "ip", "earlier.category_id AS source", "later.category_id AS target"
        )
    )


def compute_path_surprisal(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each address's mean transition surprisal and number of unseen transitions.

    Surprisal is negative log-probability, estimated on human-labelled data with add-one smoothing.
    """
    transitions = extract_category_transitions(events)
    by_pair = Lookup(
        join_lookup(
            transitions, labels.filter("NOT is_bot").select("ip"), ["ip"], "left_semi"
        )
        .groupBy("source", "target")
        .agg(F.count("*").alias("pair_moves"))
    )
    by_source = by_pair.rows.groupBy("source").agg(
        F.sum("pair_moves").alias("source_moves")
    )
    category_count = events.select(F.count_distinct("category_id")).scalar()
    return (
        join_lookup(transitions, by_source, ["source"], "left")
        .transform(by_pair.join, ["source", "target"], "left")
        .fillna(0, ["pair_moves", "source_moves"])
        .withColumn(
            "surprise",
            F.ln((F.col("source_moves") + category_count) / (F.col("pair_moves") + 1)),
        )
        .groupBy("ip")
        .agg(
            F.count("*").alias("move_count"),
            F.expr("count_if(pair_moves = 0) AS unseen_moves"),
            F.avg("surprise").alias("mean_surprise"),
        )
    )
