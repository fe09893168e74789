"""Co-occurrence graphs in which every pair of members of a group (``roster``) is connected.

Identical groups are deduplicated and weighted by their count. Only small groups are expanded into
edges. Large groups stay membership lists, which give exact results without enumerating all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, size, sort_array

from titlemart.functions.base import alias_columns
from titlemart.operators.joins import lookup_join
from titlemart.operators.sets import union_all
from titlemart.operators.spreading import many_to_many_join
from titlemart.operators.surrogate_keys import assign_ids
from titlemart.storage.scratch import materialize

SMALL_GROUP_SIZE = 16
CHECKPOINT_INTERVAL = 5


class CooccurrenceGraph:
    """A graph built from groups, each with a unique non-negative ``roster`` id and distinct ``names``.

    ``nodes`` has one row per ``name`` with its ``node`` id, its number of groups (``rosters``) and
    its weighted degree (``strength``): the number of other members, summed over those groups.
    """

    def __init__(self, rosters: DataFrame):
        distinct_groups = rosters.groupBy(sort_array("names").alias("names")).agg(
            *alias_columns(roster=F.min("roster"), weight=count("*"))
        )
        groups = materialize(
            distinct_groups.withColumn("size", size("names")), "rosters"
        )
        memberships = groups.selectExpr(
            "roster", "size", "weight", "explode(names) as name"
        )
        nodes = memberships.groupBy("name").agg(
            *alias_columns(
                rosters=F.sum("weight"), strength=expr("sum(weight * (size - 1))")
            )
        )
        self.nodes = materialize(assign_ids(nodes, [], "name", "node"), "nodes")

        shared_memberships = lookup_join(
            memberships.where("size > 1"), self.nodes.drop("rosters"), "name"
        )
        self._seats = materialize(shared_memberships.drop("name"), "seats")
        self._large_seats = self._seats.where(col("size") > SMALL_GROUP_SIZE)
        self._has_large_rosters = not self._large_seats.isEmpty()

    def spanning_edges(self) -> DataFrame:
        """Return edges ``(a, b)`` from each group's lowest node id to the rest, preserving connectivity."""
        roots = self._seats.groupBy("roster").agg(F.min("node").alias("a"))
        return (
            lookup_join(self._seats, roots, "roster")
            .selectExpr("a", "node as b")
            .where("a != b")
        )

    def partner_counts(self) -> DataFrame:
        """Count the distinct neighbours (``partners``) of each non-isolated ``node``."""
        edges = self._small_pairs().select("node", "partner").distinct()
        partial_counts = []
        if self._has_large_rosters:
            cohorts, cohort_pairs = self._cohorts()
            cohort_degrees = cohort_pairs.groupBy("cohort").agg(
                expr("sum(other_size) - 1 as partners")
            )
            partial_counts.append(
                lookup_join(cohorts, cohort_degrees, "cohort").drop("cohort")
            )
            edges = lookup_join(edges, cohorts, "node", "left")
            edges = lookup_join(
                edges, cohorts.toDF("partner", "other"), "partner", "left"
            )
            edges = lookup_join(edges, cohort_pairs, ["cohort", "other"], "left_anti")
        partial_counts.append(edges.selectExpr("node", "1L as partners"))
        return (
            union_all(partial_counts)
            .groupBy("node")
            .agg(F.sum("partners").alias("partners"))
        )

    def page_rank(self, damping: float, iterations: int) -> DataFrame:
        """Return ``nodes`` with their PageRank ``score``, weighting edges by the number of shared groups.

        Isolated nodes distribute their score uniformly and receive only the uniform contribution.
        They therefore share one base score, which every other node gets on top of its inflow.
        """
        node_count, isolated_count = self.nodes.selectExpr(
            "count(*)", "count_if(strength = 0)"
        ).first()
        node_count = max(node_count, 1)
        steps = self._flow_steps()
        base_score = 1 / node_count
        scores = self.nodes.where("strength > 0").select(
            "node", lit(base_score).alias("score")
        )
        for iteration in range(1, iterations + 1):
            for transitions in steps:
                contribs = lookup_join(transitions, scores, "node").selectExpr(
                    "partner as node", "share", "score"
                )
                scores = contribs.groupBy("node").agg(
                    expr("sum(share * score) as score")
                )
            base_score = (
                1 - damping + damping * isolated_count * base_score
            ) / node_count
            scores = scores.withColumn("score", base_score + damping * col("score"))
            if iteration % CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores, "scores")
        return self.nodes.join(scores, "node", "left").fillna({"score": base_score})

    def _small_pairs(self) -> DataFrame:
        """Pair each member of a small group with every other member (``partner``) of that group."""
        memberships = self._seats.where(col("size") <= SMALL_GROUP_SIZE)
        neighbours = memberships.selectExpr("roster", "node as partner")
        return memberships.join(neighbours, "roster").where("node != partner")

    def _cohorts(self) -> tuple[DataFrame, DataFrame]:
        """Return each node's ``cohort`` and the ``(cohort, other)`` pairs that share a large group.

        Nodes in exactly the same large groups form a cohort, identified by a 128-bit fingerprint of
        those groups. They have the same neighbours there, so only cohorts need to be paired.
        """
        hashes = [expr(f"bit_xor(xxhash64({seed}, roster))") for seed in (1, 2)]
        cohorts = self._large_seats.groupBy("node").agg(array(*hashes).alias("cohort"))
        group_cohorts = (
            lookup_join(self._large_seats, cohorts, "node")
            .groupBy("roster", "cohort")
            .count()
        )
        group_cohorts = materialize(group_cohorts, "seated-cohorts")
        cohort_pairs = many_to_many_join(
            group_cohorts, group_cohorts.toDF("roster", "other", "other_size"), "roster"
        )
        return cohorts, materialize(
            cohort_pairs.drop("roster", "count").distinct(), "meetings"
        )

    def _flow_steps(self) -> list[DataFrame]:
        """Return the transition weights (``share``) from ``node`` to ``partner`` per step of an iteration.

        A large group is modelled as a hub node with a negative id: members send to it once, and a
        second step relays the sum to every member. A self-loop with negative weight cancels each
        member's own contribution.
        """
        edge_dfs, relay_steps = [self._small_pairs()], []
        if self._has_large_rosters:
            memberships = self._large_seats.withColumn("hub", expr("-1 - roster"))
            edge_dfs += [
                memberships.selectExpr("node", "hub as partner", "weight", "strength"),
                memberships.selectExpr(
                    "node", "node as partner", "-weight as weight", "strength"
                ),
            ]
            self_loops = self.nodes.where("strength > 0").selectExpr(
                "node", "node as partner"
            )
            hub_edges = memberships.selectExpr("hub as node", "node as partner")
            relay_steps = [
                hub_edges.unionByName(self_loops).withColumn("share", lit(1.0))
            ]
        share = expr("sum(weight) / max(strength) as share")
        transitions = union_all(edge_dfs).groupBy("node", "partner").agg(share)
        return [materialize(step, "flows") for step in (transitions, *relay_steps)]
