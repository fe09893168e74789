"""Exact top-k search by inner product, with a KD-tree per shard.

Candidates are partitioned round-robin into shards, and queries into blocks. Each shard's tree is
built once, and the trees are grouped into lanes. A task searches one block against one lane,
reusing each query's k-th best score as a bound, so later trees are pruned from the root. A task
emits at most ``k`` rows per query.

Every tree is shuffled once per block, so blocks are large and are searched in small batches.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    transform,
    when,
)

from titlemart.functions.base import alias_columns
from titlemart.llm.arrays import enumerate_runs
from titlemart.llm.frames import round_robin_bucket
from titlemart.llm.kd_tree import NO_SCORE, KdTree, TopKResults
from titlemart.llm.workers import prepare_workers
from titlemart.operators.ranking import top_n_per_group
from titlemart.storage.scratch import materialize

BLOCK_COMPONENTS = 1 << 21
QUERIES_PER_PASS = 2048


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component; null if any is null, non-finite or overflows int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    is_valid = forall(vector, lambda value: quantize_component(value).isNotNull())
    return when(is_valid, transform(vector, quantize_component))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    queries_per_block: int | None = None,
    trees_per_lane: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and a ``vector`` of integers; other columns are ignored.
    Candidates with the query's own id are excluded, and ties are broken by the smaller id. Rows
    with a null id, vector or component are dropped, and shorter vectors are zero-padded. Inputs are
    not deduplicated, so a duplicate candidate may be returned twice, and queries with the same id
    share one ranking. Raises ``OverflowError`` if scores might not fit in 64 bits. By default a
    block holds 16 MB of query vectors.
    """
    if min(k, shard_rows, trees_per_lane) < 1 or (
        queries_per_block is not None and queries_per_block < 1
    ):
        raise ValueError("k and the sizes must be positive.")
    prepare_workers(candidates.sparkSession)
    candidates, n_candidates, n_dims, max_abs_candidate = _prepare_vectors(candidates)
    queries, n_queries, _, max_abs_query = _prepare_vectors(queries)
    if max_abs_candidate * max_abs_query * n_dims >= 2**62:
        raise OverflowError("The components are too large for 64-bit inner products.")
    n_shards = max(1, ceil(n_candidates / shard_rows))
    queries_per_block = queries_per_block or ceil(BLOCK_COMPONENTS / n_dims)
    n_blocks = max(1, ceil(n_queries / queries_per_block))
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_lanes = min(
        n_shards, max(ceil(n_shards / trees_per_lane), parallelism // n_blocks)
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = KdTree.build(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims)
        )
        return pa.table(
            {"lane": [shard["shard"][0].as_py() % n_lanes], "tree": [tree.to_bytes()]}
        )

    def search_trees(block: pa.Table, lane: pa.Table) -> pa.Table:
        results = TopKResults(block["vec_id"].to_numpy(), k)
        vectors = _to_matrix(block["vector"], n_dims)
        batches = [
            slice(i, i + QUERIES_PER_PASS)
            for i in range(0, len(block), QUERIES_PER_PASS)
        ]
        for serialized_tree in lane["tree"]:
            tree = KdTree.from_bytes(serialized_tree.as_py())
            for batch in batches:
                tree.search(vectors[batch], results[batch])
        indices = np.nonzero(results.scores > NO_SCORE)
        columns = [
            results.query_ids[indices[0]],
            results.ids[indices],
            results.scores[indices],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    shard_groups = candidates.withColumn("shard", round_robin_bucket(n_shards)).groupBy(
        "shard"
    )
    trees = shard_groups.applyInArrow(build_tree, "lane long, tree binary")
    tree_groups = trees.withColumn("block", _explode_range(n_blocks)).groupBy(
        "block", "lane"
    )
    query_blocks = queries.withColumn("block", round_robin_bucket(n_blocks))
    query_groups = query_blocks.withColumn("lane", _explode_range(n_lanes)).groupBy(
        "block", "lane"
    )
    cogrouped = query_groups.cogroup(tree_groups)
    matches = cogrouped.applyInArrow(
        search_trees, "query_id long, vec_id long, score long"
    )
    top_matches = top_n_per_group(
        matches, ["query_id"], [desc("score"), col("vec_id")], k
    )
    return top_matches.selectExpr("query_id", "position as rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int, int, float]:
    """Materialize valid rows; return them with their count, max dimension and max absolute value."""
    vectors = df.select(
        *alias_columns(
            vec_id=col("vec_id").cast("long"), vector=col("vector").cast("array<long>")
        )
    )
    valid_df = vectors.where(
        "vec_id is not null and forall(vector, x -> x is not null)"
    )
    materialized_df = materialize(valid_df, "vectors")
    count, n_dims, max_abs = materialized_df.selectExpr(
        "count(*)",
        "greatest(max(size(vector)), 1)",
        "greatest(max(array_max(vector)), -double(min(array_min(vector))), 0)",
    ).first()
    return materialized_df, count, n_dims, max_abs


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    row_idx, col_idx = enumerate_runs(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), max(n_dims, col_idx.max(initial=0) + 1)), np.int64)
    matrix[row_idx, col_idx] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]
