"""Set similarity self-join for finding near-duplicate sets.

Sets are bucketed by their rarest elements so that every similar pair shares a bucket
(prefix filtering: Chaudhuri, Ganti and Kaushik, 2006). Elements that many sets share sort last,
so they do not skew the buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, expr, size

from titlemart.operators.joins import lookup_join
from titlemart.operators.spreading import many_to_many_join, repartition_by_key
from titlemart.storage.scratch import materialize


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of distinct sets whose Jaccard similarity is at least ``threshold`` (above 0.5).

    ``sets`` has a ``set_id`` and the array ``elements``. The result has ``set_a`` < ``set_b``,
    the exact intersection size ``shared`` and the exact ``similarity``.
    """
    pairs = _find_candidate_pairs(
        materialize(_bucket_by_rarest_pairs(sets, threshold), "buckets"), threshold
    )
    for side in ("a", "b"):
        elements = sets.selectExpr(f"set_id as set_{side}", f"elements as {side}")
        pairs = lookup_join(pairs, elements, f"set_{side}")
    intersection_size = size(array_intersect("a", "b"))
    similarity = intersection_size / (size("a") + size("b") - intersection_size)
    scored_pairs = pairs.withColumns(
        {"shared": intersection_size, "similarity": similarity}
    )
    similar_pairs = scored_pairs.where(col("similarity") >= threshold)
    return similar_pairs.select("set_a", "set_b", "shared", "similarity")


def _with_signatures(sets: DataFrame) -> DataFrame:
    """Compute each set's ``size``, element ``hashes`` and a 64-bit ``mask`` with a bit set per hash."""
    hashed = sets.selectExpr(
        "set_id", "transform(elements, element -> xxhash64(element)) hashes"
    )
    mask = "aggregate(hashes, 0L, (mask, hash) -> mask | shiftleft(1L, int(hash & 63)))"
    return hashed.selectExpr(
        "set_id", "size(hashes) as size", f"{mask} as mask", "hashes"
    )


def _bucket_by_rarest_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign sets to buckets so that every similar pair shares at least one bucket.

    If a set can have n unmatched elements and still meet the threshold, the two rarest elements
    that it shares with any similar set are among its own n + 2 rarest.
    """
    elements = sets.selectExpr("set_id", "explode(elements) as element")
    sorted_by_frequency = (
        lookup_join(elements, elements.groupBy("element").count(), "element")
        .groupBy("set_id")
        .agg(
            expr("sort_array(collect_list(struct(count, element))).element as elements")
        )
    )
    max_unmatched = f"int(size * {1 - threshold + 1e-9}d)"
    prefix_elements = (
        _with_signatures(sorted_by_frequency)
        .withColumn("rarest", expr(f"slice(hashes, 1, {max_unmatched} + 2)"))
        .selectExpr(
            "set_id", "size", "mask", "rarest", "posexplode(rarest) as (place, first)"
        )
    )
    return (
        repartition_by_key(prefix_elements, "set_id", "place")
        .withColumn("second", expr("explode(slice(rarest, place + 2, size))"))
        .selectExpr("set_id", "size", "mask", "xxhash64(first, second) as bucket")
    )


def _find_candidate_pairs(bucketed_sets: DataFrame, threshold: float) -> DataFrame:
    """Find pairs that share a bucket and pass the size and bitmask filters.

    The Hamming distance between two masks is a lower bound on the size of their sets' symmetric
    difference, so it prunes most pairs.
    """

    def select_side(suffix: str) -> DataFrame:
        columns = (
            f"set_id as set_{suffix}",
            f"size as size_{suffix}",
            f"mask as mask_{suffix}",
        )
        return bucketed_sets.selectExpr("bucket", *columns)

    max_distance = f"(size_a + size_b) * {(1 - threshold) / (1 + threshold) + 1e-9}d"
    distance_lower_bound = "greatest(bit_count(mask_a ^ mask_b), abs(size_a - size_b))"
    return (
        many_to_many_join(select_side("a"), select_side("b"), "bucket")
        .where(f"set_a < set_b and {distance_lower_bound} <= {max_distance}")
        .select("set_a", "set_b")
        .distinct()
    )
