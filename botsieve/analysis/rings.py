"""Detection of click rings: addresses that synchronize clicks while each stays within limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.messages import is_click
from botsieve.operators.components import connected_components
from botsieve.operators.joins import join_lookup
from botsieve.workspace import materialize

_SLOT_KEY = ["unix_time", "category_id"]


@dataclass(frozen=True)
class RingCriteria:
    """Thresholds for ring detection. A *slot* is the (second, category) pair of a click.

    Slots with more than ``crowd_size`` addresses indicate popularity rather than coordination and
    are ignored. Two addresses are linked if they share at least ``min_shared_slots`` slots and
    these make up at least ``1 / one_slot_in`` of each address's slots.
    """

    crowd_size: int = 50
    min_shared_slots: int = 5
    one_slot_in: int = 10
    min_ring_size: int = 3


def _get_slot_visits(events: DataFrame, max_slot_size: int) -> DataFrame:
    """Return each slot's distinct addresses and ``visitors`` count, excluding oversized slots.

    ``max_slot_size + 1`` rows are enough to identify an oversized slot, so no task has to process
    all of its rows.
    """
    slot_window = Window.partitionBy(*_SLOT_KEY)
    return (
        events.filter(is_click())
        .select(*_SLOT_KEY, "ip")
        .distinct()
        .withColumn("place", F.row_number().over(slot_window.orderBy("ip")))
        .filter(F.col("place") <= max_slot_size + 1)
        .withColumn("visitors", F.count("*").over(slot_window))
        .filter(F.col("visitors") <= max_slot_size)
    )


def find_synchronized_pairs(
    events: DataFrame, criteria: RingCriteria = RingCriteria()
) -> DataFrame:
    """Find address pairs ``low`` < ``high`` with synchronized clicks.

    An address can only be linked if enough of its slots are shared. Filtering on this removes
    nearly all legitimate users before the self-join, where each visit matches fewer than
    ``crowd_size`` other addresses.
    """
    visits = materialize(_get_slot_visits(events, criteria.crowd_size))
    threshold = f"greatest({criteria.min_shared_slots}, ceil(count(*) / {criteria.one_slot_in}))"
    candidate_ips = (
        visits.groupBy("ip")
        .agg(
            F.expr(f"{threshold} AS needed"),
            F.expr("count_if(visitors > 1) AS accompanied"),
        )
        .filter("accompanied >= needed")
    )
    candidate_visits = join_lookup(visits.filter("visitors > 1"), candidate_ips, ["ip"])
    low = candidate_visits.selectExpr(*_SLOT_KEY, "ip AS low", "needed AS low_needs")
    high = candidate_visits.selectExpr(*_SLOT_KEY, "ip AS high", "needed AS high_needs")
    return (
        low.join(high, _SLOT_KEY)
        .filter("low < high")
        .groupBy("low", "high", F.greatest("low_needs", "high_needs").alias("needed"))
        .count()
        .filter("count >= needed")
        .select("low", "high")
    )


def find_rings(events: DataFrame, criteria: RingCriteria = RingCriteria()) -> DataFrame:
    """Return one row per ring member, identifying each ring by its smallest address."""
    edges = materialize(find_synchronized_pairs(events, criteria))
    members = connected_components(edges).selectExpr("node AS ip", "root AS ring_ip")
    rings = members.groupBy("ring_ip").agg(F.count("*").alias("ring_size"))
    degrees = (
        edges.selectExpr("explode(array(low, high)) AS ip")
        .groupBy("ip")
        .agg(F.count("*").alias("link_count"))
    )
    return (
        join_lookup(
            members,
            rings.filter(F.col("ring_size") >= criteria.min_ring_size),
            ["ring_ip"],
        )
        .join(degrees, "ip")
        .select("ip", "ring_ip", "ring_size", "link_count")
    )
