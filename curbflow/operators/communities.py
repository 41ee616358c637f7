"""Community detection using the Louvain method (Blondel et al., 2008) with parallel node moves."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from curbflow.operators.graphs import symmetrize_edges, relabel
from curbflow.sources.scratch import materialize

# The initial passes build coarse communities. Merging them is much faster than moving nodes individually.
INITIAL_PASSES = 2


def find_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return each ``node`` with its ``community`` (labelled by its smallest node) and ``degree``.

    Edges must have a positive ``weight`` and are treated as undirected. In the result, neither moving
    a single node nor merging two communities increases modularity by more than ``tolerance``.
    """
    undirected_edges = _sum_edge_weights(symmetrize_edges(edges))
    search = _CommunitySearch(
        undirected_edges.agg(F.sum("weight")).first()[0] or 1, tolerance
    )
    members, _ = search.settle(
        undirected_edges, _init_singleton_communities(undirected_edges), INITIAL_PASSES
    )
    members, _ = search.merge(undirected_edges, members)
    merged = True
    while merged:
        members, _ = search.settle(undirected_edges, members)
        members, merged = search.merge(undirected_edges, members)
    labels = members.groupBy("community").agg(F.min("node"))
    return relabel(members, labels, "community").select("node", "community", "degree")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", F.col("node"))


@dataclass(frozen=True)
class _CandidateMoves:
    """The best move for each node, with summary statistics per direction (upward or not).

    A move is upward if the target community is larger than the node's current community.
    """

    nodes: DataFrame
    directions: list[Row]

    @property
    def quality(self) -> float:
        """The current modularity, minus a graph-dependent constant."""
        return sum(direction.home_worth for direction in self.directions) / 2

    def members_after(self, should_move: Column) -> DataFrame:
        community = F.when(should_move, F.col("target")).otherwise(F.col("community"))
        return self.nodes.select("node", "degree", community.alias("community"))


@dataclass(frozen=True)
class _CommunitySearch:
    total_weight: float
    tolerance: float

    def settle(
        self, edges: DataFrame, members: DataFrame, max_passes: float = math.inf
    ) -> tuple[DataFrame, bool]:
        """Run up to ``max_passes`` of local moves. Return the memberships and whether any node moved.

        Each pass applies all improving moves in one direction, which prevents nodes from swapping. If they
        conflict, only the best is applied. Every pass thus increases modularity, so the search terminates.
        """
        candidates = self._offers(edges, members)
        passes = 0
        while passes < max_passes:
            improving = [
                stats
                for stats in candidates.directions
                if (stats.best_gain or 0) > self.tolerance
            ]
            if not improving:
                break
            best_direction = max(improving, key=lambda direction: direction.summed_gain)
            should_move = (F.col("gain") > 0) & (
                F.col("upward") == best_direction.upward
            )
            trial = self._offers(edges, candidates.members_after(should_move))
            if trial.quality < candidates.quality + self.tolerance / 2:
                trial = self._offers(
                    edges,
                    candidates.members_after(F.col("node") == best_direction.best_node),
                )
            candidates = trial
            passes += 1
        return candidates.members_after(F.lit(False)), passes > 0

    def merge(self, edges: DataFrame, members: DataFrame) -> tuple[DataFrame, bool]:
        """Run local moves on the community graph. Return the memberships and whether any communities merged."""
        community_edges = _sum_edge_weights(
            relabel(edges, members.select("node", "community"), "src", "dst")
        )
        groups, merged = self.settle(
            community_edges, _init_singleton_communities(community_edges)
        )
        if merged:
            members = materialize(
                relabel(members, groups.select("node", "community"), "community")
            )
        return members, merged

    def _worth(self, weight: Column, volume: Column) -> Column:
        """Return a node's modularity gain from joining a community of ``volume``, linked to it by ``weight``."""
        return (
            2
            * (weight - F.col("degree") / self.total_weight * volume)
            / self.total_weight
        )

    def _offers(self, edges: DataFrame, members: DataFrame) -> _CandidateMoves:
        volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
        members_with_volume = members.join(volumes, "community")
        neighbours = members_with_volume.select("node", "community", "volume").toDF(
            "dst", "target", "target_volume"
        )
        target_weights = (
            edges.filter(F.col("src") != F.col("dst"))
            .join(neighbours, "dst")
            .groupBy(F.col("src").alias("node"), "target", "target_volume")
            .agg(F.sum("weight").alias("weight"))
        )

        is_current = F.col("target") == F.col("community")
        target_gain = self._worth(F.col("weight"), F.col("target_volume")).alias(
            "worth"
        )
        best_targets = (
            members_with_volume.join(target_weights, "node", "left")
            .groupBy("node", "degree", "community", "volume")
            .agg(
                F.sum(F.when(is_current, F.col("weight")).otherwise(0)).alias(
                    "home_weight"
                ),
                F.max(
                    F.when(
                        ~is_current, F.struct(target_gain, "target_volume", "target")
                    )
                ).alias("away"),
            )
        )

        current_gain = self._worth(
            F.col("home_weight"), F.col("volume") - F.col("degree")
        )
        is_upward = F.struct("away.target_volume", "away.target") > F.struct(
            "volume", "community"
        )
        move_cols = {
            "target": F.col("away.target"),
            "gain": F.col("away.worth") - current_gain,
            "upward": is_upward,
        }
        nodes = materialize(
            best_targets.withColumns({**move_cols, "home_worth": current_gain}).drop(
                "away"
            )
        )
        directions = nodes.groupBy("upward").agg(
            F.sum("home_worth").alias("home_worth"),
            F.sum(F.greatest("gain", F.lit(0))).alias("summed_gain"),
            F.max("gain").alias("best_gain"),
            F.max_by("node", "gain").alias("best_node"),
        )
        return _CandidateMoves(nodes, directions.collect())
