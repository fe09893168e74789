"""Exact set similarity search for candidates that LSH left unresolved.

Dissimilar sets that share boilerplate collide in the same buckets, so this search uses prefix and
positional filtering (Xiao et al., 2008) instead of pairing sets within a bucket. Each set keeps a
prefix of its rarest elements (``units``), long enough that similar sets must share one, and that
element's position bounds their overlap. Elements that occur in exactly the same sets collapse into
one ``passage``. The sets are partitioned into blocks of bounded size, and each probe set is
compared with a whole block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    element_at,
    explode,
    expr,
    get,
    pmod,
    struct,
    transform,
    xxhash64,
)

from titlemart.functions.base import alias_columns
from titlemart.llm.arrays import enumerate_runs
from titlemart.llm.workers import prepare_workers
from titlemart.operators.joins import lookup_join
from titlemart.storage.scratch import materialize

BLOCK_UNITS = 200_000
PROBES_PER_BLOCK = 2048
# Tolerance so that floating-point error does not reject a similarity equal to the threshold.
EPSILON = 1e-9

_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def is_similar(overlap, total_size, threshold: float):
    """Return whether the Jaccard similarity meets the threshold. Accepts columns or arrays."""
    min_similarity = threshold - EPSILON
    return overlap >= min_similarity / (1 + min_similarity) * total_size


def find_cross_group_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges ``(a, b)`` between different groups with at least one pair of similar sets.

    ``sets`` is a materialized table of ``node``, its distinct ``units``, its ``group`` and that
    group's ``group_size``. Only the smaller of two groups probes the other, so a large group of
    near duplicates is never compared with itself.
    """
    prefixes = materialize(_find_shared_prefixes(sets, threshold), "prefixes")
    block_assignments = materialize(_assign_blocks(prefixes), "blocks")
    search_input = _build_search_input(
        block_assignments, materialize(_generate_probes(block_assignments), "probes")
    )
    prepare_workers(sets.sparkSession)
    return (
        lookup_join(search_input, sets, "node")
        .select(*_SetEntry._fields)
        .repartition("block")
        .sortWithinPartitions("block", "is_probe")
        .mapInArrow(
            lambda batches: _search_blocks(batches, threshold), "a long, b long"
        )
    )


def _find_shared_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix passages that also occur in another set, dropping sets with none.

    A passage's ``reach`` is the maximum size of a similar set that shares no rarer passage.
    """
    rank = struct("group_size", "group")
    units = sets.select(
        "node", *alias_columns(rank=rank, size=F.size("units"), unit=explode("units"))
    )
    agg_exprs = alias_columns(holders=count("*"), passage=bit_xor(xxhash64("node")))
    shared_units = units.groupBy("unit").agg(*agg_exprs).where("holders > 1")
    passages_by_frequency = expr(
        "sort_array(collect_list(struct(holders, passage))).passage as shared"
    )
    ordered_sets = (
        lookup_join(units, shared_units, "unit")
        .groupBy("node", "rank", "size")
        .agg(passages_by_frequency)
    )
    min_similarity = threshold - EPSILON
    size = col("size")

    def with_size_bound(passage: Column, position: Column) -> Column:
        max_match_size = (F.size("shared") - position) * (
            1 + min_similarity
        ) / min_similarity - size
        return struct(*alias_columns(passage=passage, reach=max_match_size))

    def starts_in_prefix(entry: Column, position: Column) -> Column:
        is_passage_start = ~entry["passage"].eqNullSafe(get("shared", position - 1))
        return is_passage_start & (entry["reach"] >= min_similarity * size)

    prefix = F.filter(transform("shared", with_size_bound), starts_in_prefix)
    candidate_sets = ordered_sets.where(F.size("shared") >= min_similarity * size)
    return candidate_sets.withColumn("prefix", prefix).drop("shared")


def _assign_blocks(prefixes: DataFrame) -> DataFrame:
    """Partition sets into bounded-size blocks by last prefix passage, to co-locate similar sets."""
    keyed_prefixes = prefixes.withColumn("home", element_at("prefix.passage", -1))
    block_counts = keyed_prefixes.groupBy("home").agg(
        ceil(F.sum("size") / BLOCK_UNITS).alias("blocks")
    )
    block_id = xxhash64("home", pmod(xxhash64("node"), "blocks"))
    return (
        lookup_join(keyed_prefixes, block_counts, "home")
        .withColumn("block", block_id)
        .drop("home", "blocks")
    )


def _generate_probes(block_assignments: DataFrame) -> DataFrame:
    """Pair each ``node`` with every ``block`` that may hold a similar set from a larger group."""
    entries = block_assignments.selectExpr(
        "node", "rank", "size", "block", "inline(prefix)"
    )
    bounds = alias_columns(
        top_rank=F.max("rank"), least_size=F.min("size"), top_reach=F.max("reach")
    )
    may_match = "rank < top_rank and least_size <= reach and size <= top_reach"
    candidates = lookup_join(
        entries, entries.groupBy("passage").agg(*bounds), "passage"
    ).where(may_match)
    probe_entries = candidates.select("node", "rank", "size", "passage", "reach")
    candidate_blocks = lookup_join(
        probe_entries, entries.groupBy("passage", "block").agg(*bounds), "passage"
    )
    return candidate_blocks.where(may_match).select("node", "block").distinct()


def _build_search_input(block_assignments: DataFrame, probes: DataFrame) -> DataFrame:
    """Union each probed block's members and probes, salting heavily probed blocks to limit skew."""
    replica_counts = probes.groupBy("block").agg(
        ceil(count("*") / PROBES_PER_BLOCK).alias("copies")
    )
    members = lookup_join(block_assignments, replica_counts, "block").selectExpr(
        "node",
        "block",
        "explode(sequence(0L, copies - 1)) as copy",
        "false as is_probe",
    )
    salted_probes = lookup_join(probes, replica_counts, "block").selectExpr(
        "node",
        "block",
        "pmod(xxhash64(block, node), copies) as copy",
        "true as is_probe",
    )
    return members.union(salted_probes).withColumn("block", xxhash64("block", "copy"))


class _SetEntry(NamedTuple):
    block: int
    is_probe: bool
    group: int
    units: np.ndarray


class _BlockIndex:
    """An inverted index of a block's sets."""

    def __init__(self, members: list[_SetEntry]):
        self._groups = np.array([member.group for member in members])
        self._sizes = np.array([len(member.units) for member in members])
        units = np.concatenate([member.units for member in members])
        order = units.argsort()
        self._units, self._holders = units[order], enumerate_runs(self._sizes)[0][order]

    def similar_groups(self, units: np.ndarray, threshold: float) -> set[int]:
        starts = self._units.searchsorted(units)
        unit_indices, offsets = enumerate_runs(
            self._units.searchsorted(units, "right") - starts
        )
        overlaps = np.bincount(
            self._holders[starts[unit_indices] + offsets], minlength=len(self._sizes)
        )
        return set(
            self._groups[
                is_similar(overlaps, self._sizes + len(units), threshold)
            ].tolist()
        )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Index each block's members, then stream its probes against them. Members must sort first."""
    entries = (
        _SetEntry(
            block.as_py(), is_probe.as_py(), group.as_py(), units.values.to_numpy()
        )
        for batch in batches
        for block, is_probe, group, units in zip(*batch.columns)
    )
    for (_, is_probe), block_entries in groupby(
        entries, attrgetter("block", "is_probe")
    ):
        if not is_probe:
            block_index = _BlockIndex(list(block_entries))
            continue
        edges = {
            (probe.group, other_group)
            for probe in block_entries
            for other_group in block_index.similar_groups(probe.units, threshold)
            - {probe.group}
        }
        yield pa.RecordBatch.from_pylist(
            [{"a": a, "b": b} for a, b in edges], _EDGE_SCHEMA
        )
