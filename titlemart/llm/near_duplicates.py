"""Near-duplicate detection by the weighted Jaccard similarity of word shingles.

1. Exact duplicates collapse into one node, whose BagMinHash signature is split into LSH bands.
2. Each member of an LSH bucket is verified against one pivot by exact multiset overlap. This is
   linear in the bucket size and resolves any bucket whose members end up in a single group.
3. Members of unresolved buckets go through an exact similarity search, so no candidate is dropped.

Groups are the connected components of the verified edges. For most texts only the signature is
shuffled; a text is read again only if it shares a bucket with another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    md5,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from titlemart.functions.base import alias_columns
from titlemart.llm.arrays import to_list_array, sizes_to_offsets
from titlemart.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from titlemart.llm.frames import size_aware_join, unique_column_name, text_or_empty
from titlemart.llm.overlap_search import is_similar, find_cross_group_edges
from titlemart.llm.workers import map_texts
from titlemart.operators.graph import connected_components
from titlemart.operators.joins import lookup_join
from titlemart.storage.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_size) ** bands``:
    by default 6 in 100,000 at 0.8, and 3 in 10^11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and the sizes must be positive."
            )

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return the LSH band keys of each text, or an empty list if it has no words."""
        bags = build_shingle_bags(texts, self.shingle_words)
        has_words = bags.totals() > 0
        keys = compute_band_keys(
            compute_signatures(bags, self.bands * self.band_size)[has_words], self.bands
        )
        return to_list_array(keys.ravel(), sizes_to_offsets(has_words * self.bands))

    def units(self, texts: pa.Array) -> pa.Array:
        """Return a distinct hash for each shingle occurrence in each text."""
        bags = build_shingle_bags(texts, self.shingle_words)
        return to_list_array(
            bags.units().view(np.int64), sizes_to_offsets(bags.totals())
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the lowest id in its group) and ``class_size``.

    Words are compared in lowercase, ignoring ASCII punctuation. A text shorter than the shingle
    size forms a single shingle. A text with no words is grouped only with its exact duplicates,
    and null is treated as empty. The threshold is inclusive. Grouping uses only ``text``, so null
    and duplicate ids are preserved and every duplicate row is counted. Other columns are ignored.
    """
    sketches = _compute_sketches(docs, config)
    classes = _build_duplicate_classes(docs, sketches, config)
    return lookup_join(sketches, classes, "text_key", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) as class_id",
        "coalesce(class_size, 1L) as class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the lowest ``doc_id`` from each ``group_near_duplicates`` group.

    Null ids sort last. Ties on id are broken by a hash of the row's content.
    """
    join_key = unique_column_name(docs, "text_key")
    class_col = unique_column_name(docs, "verdict")
    classes = _build_duplicate_classes(
        docs, _compute_sketches(docs, config), config
    ).select(
        col("text_key").alias(join_key), struct("class_id", "is_first").alias(class_col)
    )
    joined = size_aware_join(
        docs.withColumn(join_key, _text_hash()), classes, join_key, "left"
    )
    unique_docs = joined.where(col(class_col).isNull()).drop(join_key, class_col)
    candidates = joined.where(
        f"{class_col}.is_first and {class_col}.class_id <=> doc_id"
    ).drop(class_col)
    row = struct("*")
    representatives = candidates.groupBy(join_key).agg(
        min_by(row, xxhash64(to_json(row))).alias("row")
    )
    return unique_docs.union(representatives.select("row.*").drop(join_key))


def _text_hash() -> Column:
    return unhex(md5(text_or_empty()))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's text hash and LSH buckets, materialized to keep ``node`` ids stable."""
    sketch_cols = alias_columns(
        node=monotonically_increasing_id(),
        text_key=_text_hash(),
        buckets=map_texts(docs, config.buckets, "array<long>"),
    )
    return materialize(docs.select("doc_id", *sketch_cols), "sketches")


def _build_duplicate_classes(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each distinct text in a multi-row group to its class, flagging the representative."""
    agg_exprs = alias_columns(
        node=F.min("node"),
        doc_id=F.min("doc_id"),
        copies=count("*"),
        buckets=first("buckets"),
    )
    distinct_texts = materialize(sketches.groupBy("text_key").agg(*agg_exprs), "texts")
    grouped = (
        distinct_texts.drop("buckets")
        .join(_cluster_nodes(docs, distinct_texts, config), "node", "left")
        .where("copies > 1 or group is not null")
        .withColumn("group", coalesce("group", "node"))
    )
    grouped = materialize(grouped, "grouped-texts")
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "text_key"))
    groups = grouped.groupBy("group").agg(
        *alias_columns(first=representative, class_size=F.sum("copies"))
    )
    return lookup_join(grouped, groups, "group").selectExpr(
        "text_key",
        "first.doc_id as class_id",
        "class_size",
        "text_key = first.text_key as is_first",
    )


def _cluster_nodes(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``group`` of each ``node`` that has a near duplicate."""
    bucket_entries = texts.select("node", explode("buckets").alias("bucket"))
    pivots = bucket_entries.groupBy("bucket").agg(
        *alias_columns(pivot=F.min("node"), members=count("*"))
    )
    candidate_pairs = lookup_join(
        bucket_entries, pivots.where("members > 1"), "bucket"
    ).where("node != pivot")
    candidate_pairs = materialize(candidate_pairs, "followers")
    candidate_nodes = candidate_pairs.selectExpr(
        "explode(array(node, pivot)) as node"
    ).distinct()
    sets = _build_shingle_sets(
        docs, texts.select("node", "text_key").join(candidate_nodes, "node"), config
    )

    groups = _groups(_verify_candidate_pairs(candidate_pairs, sets, config.threshold))
    unresolved_sets = materialize(
        size_aware_join(sets, _find_unresolved_nodes(candidate_pairs, groups), "node"),
        "unsettled-sets",
    )
    merged = _groups(find_cross_group_edges(unresolved_sets, config.threshold))

    regrouped = lookup_join(groups, merged.toDF("group", "merged"), "group", "left")
    return (
        regrouped.selectExpr("node", "coalesce(merged, group) as group")
        .union(merged)
        .distinct()
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    keyed_docs = docs.select("text", _text_hash().alias("text_key"))
    texts = (
        size_aware_join(keyed_docs, nodes, "text_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_hashes = map_texts(texts, config.units, "array<long>")
    return materialize(texts.select("node", shingle_hashes.alias("units")), "unit-sets")


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = lookup_join(
        candidate_pairs.select("node", "pivot").distinct(), sets, "node"
    )
    pairs = lookup_join(pairs, sets.toDF("pivot", "pivot_units"), "pivot")
    overlap = size(array_intersect("units", "pivot_units"))
    meets_threshold = is_similar(
        overlap, size("units") + size("pivot_units"), threshold
    )
    return pairs.where(meets_threshold).selectExpr("node as a", "pivot as b")


def _groups(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    return materialize(components.selectExpr("node", "component as group"), "groups")


def _find_unresolved_nodes(candidate_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return non-pivot nodes that share a bucket across groups, with their group and its size."""
    assignments = lookup_join(
        candidate_pairs.where("members > 2"), groups, "node", "left"
    )
    assignments = assignments.withColumn("group", coalesce("group", "node"))
    bucket_flags = assignments.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    nodes = (
        lookup_join(assignments, bucket_flags.where("mixed"), "bucket")
        .select("node", "group")
        .distinct()
    )
    group_sizes = groups.groupBy("group").agg(count("*").alias("group_size"))
    return lookup_join(nodes, group_sizes, "group", "left").fillna(1, "group_size")
