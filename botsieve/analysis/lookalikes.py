"""Detection of addresses with near-identical category sets, such as a crawler rotating IPs.

Candidates are generated with banded MinHash LSH (Broder, "On the Resemblance and Containment of
Documents", 1997) and then verified exactly, so there are no false positives. The false negative
rate is about 1 in 1,500 at a similarity of 0.8, and falls as similarity increases.

Sets that only share popular categories can produce skewed buckets. These are split by prefix
filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): similar
sets must share one of their rarest categories, so splitting does not reduce recall.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import Lookup, join_lookup
from botsieve.operators.stats import collect_categories
from botsieve.session import get_shuffle_partitions
from botsieve.workspace import materialize

MIN_SIMILARITY = Fraction(4, 5)
MAX_BUCKET_SIZE = 32

_ADDRESSES_PER_BLOCK = 64
_BANDS = 40
_HASHES_PER_BAND = 8


def _ceil_fraction_sql(count: str, ratio: Fraction) -> str:
    """Build a SQL expression for ``ceil(count * ratio)`` using integer arithmetic."""
    return f"(({ratio.numerator}L * ({count}) + {ratio.denominator - 1}) div {ratio.denominator})"


def _assign_lsh_buckets(sets: DataFrame) -> DataFrame:
    """Assign each set to one LSH ``bucket`` per band."""
    minhashes_sql = ", ".join(
        f"min(xxhash64(category_id, band * {_HASHES_PER_BAND} + {hash_index}))"
        for hash_index in range(_HASHES_PER_BAND)
    )
    return (
        # Hashing explodes the rows, so fix the partition count to stop Spark from coalescing.
        sets.repartition(get_shuffle_partitions(sets.sparkSession), "set_id")
        .withColumn("band", F.expr(f"explode(sequence(1, {_BANDS}))"))
        .withColumn("category_id", F.explode("categories"))
        .groupBy("set_id", "size", "band")
        .agg(F.expr(f"xxhash64({minhashes_sql}) AS bucket"))
        .drop("band")
    )


def _select_prefix_categories(sets: DataFrame) -> DataFrame:
    """Select each set's rarest categories as its prefix, one ``rare_id`` per row.

    Any similar set must share a prefix category. ``meets_larger`` marks the shorter prefix that
    is sufficient for matching against sets of equal or greater size.
    """
    set_categories = sets.selectExpr("set_id", "size", "explode(categories) AS rare_id")
    rarity_rank_sql = "row_number() OVER (PARTITION BY set_id ORDER BY count, rare_id)"
    min_overlap_with_larger = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    return (
        join_lookup(
            set_categories, set_categories.groupBy("rare_id").count(), ["rare_id"]
        )
        .withColumn("remaining", F.expr(f"size + 1 - {rarity_rank_sql}"))
        .filter(f"remaining >= {_ceil_fraction_sql('size', MIN_SIMILARITY)}")
        .selectExpr(
            "set_id",
            "rare_id",
            f"remaining >= {_ceil_fraction_sql('size', min_overlap_with_larger)} AS meets_larger",
        )
    )


def find_candidate_pairs(
    sets: DataFrame, crowd_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find pairs of similarly sized sets that share a bucket, or a sub-bucket of a skewed one."""
    buckets = materialize(_assign_lsh_buckets(sets))
    skewed = Lookup(
        buckets.groupBy("bucket").count().filter(F.col("count") > crowd_size)
    )
    unsplit = skewed.join(buckets, ["bucket"], "left_anti").withColumn(
        "meets_larger", F.lit(True)
    )
    split = (
        skewed.join(buckets, ["bucket"], "left_semi")
        .join(_select_prefix_categories(sets), "set_id")
        .withColumn("bucket", F.xxhash64("bucket", "rare_id"))
    )
    bucketed = unsplit.unionByName(split.drop("rare_id"))
    smaller = bucketed.filter("meets_larger").selectExpr(
        "bucket", "struct(size, set_id) AS smaller"
    )
    larger = bucketed.selectExpr("bucket", "struct(size, set_id) AS larger")
    return (
        smaller.join(larger.hint("merge"), "bucket")
        .filter(
            f"smaller < larger AND smaller.size >= {_ceil_fraction_sql('larger.size', MIN_SIMILARITY)}"
        )
        .selectExpr("smaller.set_id AS left_id", "larger.set_id AS right_id")
        .distinct()
    )


def _find_similar_sets(sets: DataFrame, crowd_size: int) -> DataFrame:
    """Find pairs of sets that meet the Jaccard similarity threshold, including self-pairs."""
    verified_pairs = (
        find_candidate_pairs(sets, crowd_size)
        .join(sets.selectExpr("set_id AS left_id", "categories AS left_set"), "left_id")
        .join(
            sets.selectExpr("set_id AS right_id", "categories AS right_set"), "right_id"
        )
        .withColumn("shared", F.expr("size(array_intersect(left_set, right_set))"))
        .selectExpr(
            "left_id",
            "right_id",
            "shared",
            "size(left_set) + size(right_set) - shared AS united",
        )
        .filter(f"shared >= {_ceil_fraction_sql('united', MIN_SIMILARITY)}")
    )
    self_pairs = sets.selectExpr(
        "set_id AS left_id", "set_id AS right_id", "size AS shared", "size AS united"
    )
    return verified_pairs.unionByName(self_pairs)


def _expand_to_address_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of sets into ``left_ip`` and ``right_ip``.

    To avoid skew when many addresses share a set, addresses are hashed into blocks and the block
    pairs are repartitioned across tasks before being exploded.
    """
    n_blocks = F.ceil(F.count("*") / _ADDRESSES_PER_BLOCK).alias("n_blocks")
    block_counts = Lookup(members.groupBy("set_id").agg(n_blocks))
    blocks = (
        block_counts.join(members, ["set_id"])
        .groupBy("set_id", F.pmod(F.xxhash64("ip"), "n_blocks"))
        .agg(F.collect_list("ip"))
    )
    pairs, partition_keys = set_pairs, []
    for side in ("left", "right"):
        pairs = pairs.join(
            block_counts.rows.toDF(f"{side}_id", f"{side}_blocks"), f"{side}_id"
        )
    for side in ("left", "right"):
        join_keys = [f"{side}_id", f"{side}_block"]
        partition_keys += join_keys
        pairs = pairs.withColumn(
            join_keys[1], F.expr(f"explode(sequence(0L, {side}_blocks - 1))")
        )
        pairs = pairs.join(blocks.toDF(*join_keys, f"{side}_ips"), join_keys)
    return (
        pairs.repartition(get_shuffle_partitions(pairs.sparkSession), *partition_keys)
        .withColumn("left_ip", F.explode("left_ips"))
        .withColumn("right_ip", F.explode("right_ips"))
    )


def find_similar_address_pairs(
    events: DataFrame, min_categories: int = 20, crowd_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find pairs ``ip_a`` < ``ip_b`` whose category sets have a Jaccard similarity of 0.8 or more.

    Identical sets are deduplicated before the search and expanded back to addresses afterwards.
    """
    address_sets = materialize(
        events.groupBy("ip")
        .agg(collect_categories())
        .withColumn("size", F.size("categories"))
        .filter(F.col("size") >= min_categories)
        .withColumn("set_id", F.expr("unhex(md5(string(categories)))"))
    )
    return (
        _find_similar_sets(address_sets.drop("ip").distinct(), crowd_size)
        .transform(_expand_to_address_pairs, address_sets.select("set_id", "ip"))
        .filter("left_id != right_id OR left_ip < right_ip")
        .selectExpr(
            "least(left_ip, right_ip) AS ip_a",
            "greatest(left_ip, right_ip) AS ip_b",
            "bigint(shared) AS shared_categories",
            "shared / united AS similarity",
        )
    )
