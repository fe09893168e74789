"""Graph algorithms implemented with joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from titlemart.operators.joins import lookup_join
from titlemart.storage.scratch import materialize

# Each hop is one join over all edges, so hops are much cheaper after the first contraction.
FIRST_HOPS, LATER_HOPS = 3, 6


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component`` representative.

    The graph is contracted until no edges remain: each node is labelled with the lowest-hash node
    within a few hops, and nodes with the same label are merged. The hash seed changes on each
    iteration, so the graph is expected to shrink by a constant factor regardless of topology, and
    even a path graph needs only a logarithmic number of contractions.
    """
    label_mappings = []
    edges_df = materialize(edges_df.select("a", "b"), "edges")
    for seed in count():
        hops = LATER_HOPS if seed else FIRST_HOPS
        labels_df = materialize(
            _propagate_min_labels(edges_df, hops, seed), "node-names"
        )
        label_mappings.append(labels_df)
        for endpoint in ("a", "b"):
            labelled_df = lookup_join(
                edges_df, labels_df.withColumnRenamed("node", endpoint), endpoint
            )
            edges_df = labelled_df.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        contracted_df = edges_df.where("a != b").selectExpr(
            "least(a, b) as a", "greatest(a, b) as b"
        )
        edges_df = materialize(contracted_df.distinct(), "edges")
        if edges_df.isEmpty():
            break

    components_df = label_mappings.pop()
    for labels_df in reversed(label_mappings):
        final_labels_df = components_df.selectExpr(
            "node as component", "component as final"
        )
        components_df = lookup_join(
            labels_df, final_labels_df, "component", "left"
        ).selectExpr("node", "coalesce(final, component) as component")
    return components_df


def aggregate_by_component(
    nodes_df: DataFrame, edges_df: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Compute ``agg_exprs`` per connected component and join the results back to ``nodes_df``.

    An isolated ``node`` forms its own component.
    """
    labelled_df = nodes_df.join(connected_components(edges_df), "node", "left")
    component_label = coalesce("component", "node")
    members_df = materialize(
        labelled_df.withColumn("component", component_label), "components"
    )
    return lookup_join(
        members_df, members_df.groupBy("component").agg(*agg_exprs), "component"
    )


def _propagate_min_labels(edges_df: DataFrame, hops: int, seed: int) -> DataFrame:
    def select_min_label(candidates_df: DataFrame) -> DataFrame:
        min_label = min_by("component", xxhash64(lit(seed), "component"))
        return candidates_df.groupBy("node").agg(min_label.alias("component"))

    def explode_endpoints(labelled_edges_df: DataFrame) -> DataFrame:
        return labelled_edges_df.selectExpr(
            "explode(array(node, neighbour)) as node", "component"
        )

    directed_edges_df = edges_df.selectExpr(
        "inline(array(named_struct('node', a, 'neighbour', b),"
        " named_struct('node', b, 'neighbour', a)))"
    )
    labels_df = select_min_label(
        explode_endpoints(directed_edges_df.withColumn("component", col("node")))
    )
    for _ in range(hops - 1):
        labels_df = select_min_label(
            explode_endpoints(lookup_join(directed_edges_df, labels_df, "node"))
        )
    return labels_df
