"""Verify candidate pairs from a similarity join's posting lists and compute their connected components.

An *entry* assigns a set of a given ``size`` to a posting ``list``, on the probe side or the index side. Any two
similar sets share a list in which the larger is the probe and both entries' ``shared`` is at least their overlap.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.batches import map_batches
from curbflow.llm.components import find_connected_components
from curbflow.llm.segments import Similarity
from curbflow.operators.joins import broadcast_if_small, salted_join
from curbflow.sources.scratch import materialize


class _PendingCandidates(NamedTuple):
    """The ``entries`` of posting lists that still contain probe-index ``pairs`` spanning two components."""

    entries: DataFrame
    pairs: int
    pairs_per_entry: float


class CandidateVerifier:
    """Verifies each candidate pair at most once against ``texts``, a materialized ``doc_id``/``text`` table."""

    def __init__(
        self, texts: DataFrame, entries: DataFrame, similarity: Similarity, folder: str
    ):
        self.similarity, self.folder = similarity, folder
        self.tested: DataFrame | None = None
        self._texts = texts.select("doc_id", "text")
        self._entries = entries.withColumn("component", F.col("doc_id"))

    def links(self) -> DataFrame:
        """Return all similar pairs, with ``src`` < ``dst``."""
        return self._verify(self._pairs_across_components(self._entries))

    def components(self) -> DataFrame:
        """Return the ``doc_id`` and ``component`` of every set with at least one link.

        Links within a component are redundant, so a cluster's pairs are never enumerated. Each set is first
        compared with a single *pivot* (the ``head`` of one of its lists), which connects nearly every cluster.

        Sets just below the threshold for a large cluster remain candidates for all its members. If there are many
        such pairs, they are pruned by prefix filtering, and more pivots are tried while the count drops enough.
        Finally, every candidate pair that still spans two components is verified.
        """
        labels, pending = self._link_to_heads(self._entries, attempt=0)
        if pending.pairs_per_entry > 0.1:
            pending = self._still_open(self._by_rarest_tokens(pending.entries))
        for attempt in count(1):
            if pending.pairs_per_entry <= 4:
                break
            previous, (labels, pending) = pending, self._link_to_heads(
                self._store(pending.entries), attempt
            )
            if pending.pairs > 0.75 * previous.pairs:
                break
        if pending.pairs:
            return self._labels(
                self._verify(
                    self._pairs_across_components(self._store(pending.entries))
                )
            )
        return labels

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.folder)

    def _labels(self, links: DataFrame) -> DataFrame:
        return self._store(find_connected_components(links).toDF("doc_id", "component"))

    def _may_link(self) -> Column:
        max_overlap = F.least("shared", "other_shared")
        is_cross_component = F.col("component") != F.col("other_component")
        return is_cross_component & self.similarity.overlap_suffices(
            max_overlap, F.col("size"), F.col("other_size")
        )

    def _link_to_heads(
        self, entries: DataFrame, attempt: int
    ) -> tuple[DataFrame, _PendingCandidates]:
        """Verify each set against its most frequent pivot. Return the component labels and pending candidates.

        The first attempt picks pivots with the lowest fraction of exclusive tokens, which is typical of the
        original in a cluster of near-duplicates. Later attempts pick pivots at random.
        """
        exclusive_ratio = F.lit(0) if attempt else 1 - F.col("shared") / F.col("size")
        sort_key = F.struct(
            exclusive_ratio.alias("own_share"),
            F.xxhash64(F.lit(attempt), "doc_id").alias("lot"),
        )
        pivots = (
            entries.groupBy("list")
            .agg(F.min_by(F.struct("*"), sort_key).alias("head"))
            .select("head.*")
        )
        by_pair = (
            entries.join(_with_other_prefix(pivots), "list")
            .filter(self._may_link())
            .groupBy("doc_id", "other_doc_id")
        )
        best_pivots = (
            by_pair.count()
            .groupBy("doc_id")
            .agg(F.max(F.struct("count", "other_doc_id")).alias("best"))
        )
        labels = self._labels(
            self._verify(best_pivots.select("doc_id", "best.other_doc_id"))
        )

        relabelled = entries.drop("component").join(
            broadcast_if_small(labels), "doc_id", "left"
        )
        return labels, self._still_open(
            relabelled.withColumn("component", F.coalesce("component", "doc_id"))
        )

    def _still_open(self, entries: DataFrame) -> _PendingCandidates:
        component_counts = entries.groupBy("list", "component").agg(
            F.count_if("is_probe").alias("probes"),
            F.count_if(~F.col("is_probe")).alias("indexed"),
        )
        list_counts = component_counts.groupBy("list").agg(
            F.expr(
                "sum(probes::DECIMAL(18)) * sum(indexed) - sum(probes::DECIMAL(18) * indexed)"
            ).alias("pairs"),
            F.expr("sum(probes + indexed)").alias("entries"),
        )
        list_counts = self._store(list_counts.filter("pairs > 0"))
        n_pairs, n_entries = (
            int(total or 0)
            for total in list_counts.agg(F.sum("pairs"), F.sum("entries")).first()
        )
        pending_entries = entries.join(
            broadcast_if_small(list_counts.select("list")), "list", "left_semi"
        )
        return _PendingCandidates(pending_entries, n_pairs, n_pairs / max(n_entries, 1))

    def _by_rarest_tokens(self, entries: DataFrame) -> DataFrame:
        """Reindex the sets by single tokens, using prefix filtering to separate clusters from their near misses.

        With tokens sorted from rare to common, the overlap of two sets is bounded by each set's suffix length
        from their first common token. A set is therefore listed only under tokens with a long enough suffix.
        """
        sets = self._store(entries.select("doc_id", "size", "component").distinct())
        texts = self._texts.join(
            broadcast_if_small(sets.select("doc_id")), "doc_id", "left_semi"
        )
        tokens = map_batches(
            texts, self.similarity.tokens, "doc_id long, keys array<long>"
        )
        tokens = tokens.select("doc_id", F.explode("keys").alias("key"))
        shared_tokens = tokens.join(
            tokens.groupBy("key").count().filter("count > 1"), "key"
        )

        frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "key")
        ranked = shared_tokens.withColumn(
            "shared", F.row_number().over(frequency_window).cast("long")
        ).join(sets, "doc_id")
        size = F.col("size")
        shared = F.col("shared")
        overlap_suffices = self.similarity.overlap_suffices
        roles = F.array(
            F.when(overlap_suffices(shared, size, shared), True),
            F.when(overlap_suffices(shared, size, size), False),
        )
        is_probe = F.explode(F.array_compact(roles)).alias("is_probe")
        return self._store(
            ranked.select(F.col("key").alias("list"), *sets.columns, "shared", is_probe)
        )

    def _pairs_across_components(self, entries: DataFrame) -> DataFrame:
        """Pair each probe with the sets of equal or smaller size in its lists, skipping groups that cannot link."""
        index = _with_other_prefix(entries.filter("NOT is_probe"))
        group_cols = ["list", "other_component", "other_size"]
        index_groups = index.groupBy(group_cols).agg(
            F.max("other_shared").alias("other_shared")
        )
        size_filter = F.col("other_size") <= F.col("size")
        matched_groups = (
            entries.filter("is_probe")
            .join(index_groups, "list")
            .filter(self._may_link() & size_filter)
        )
        return (
            matched_groups.drop("other_shared")
            .join(index, group_cols)
            .filter(self._may_link())
            .select("doc_id", "other_doc_id")
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Verify new candidate pairs, add them to :attr:`tested`, and return all links found so far."""
        id_cols = candidates.columns
        pairs = candidates.select(
            F.least(*id_cols).alias("src"), F.greatest(*id_cols).alias("dst")
        ).distinct()
        if self.tested is not None:
            pairs = pairs.join(self.tested, ["src", "dst"], "left_anti")
        # Salt the first join: id-only rows are too small to trigger skew detection. The second is split by size.
        pairs = salted_join(
            self._store(pairs), self._texts.toDF("src", "text"), ["src"], "dst"
        )
        pairs = pairs.join(self._texts.toDF("dst", "other_text"), "dst").select(
            "src", "dst", "text", "other_text"
        )
        verified = self._store(
            map_batches(
                pairs, self.similarity.verify, "src long, dst long, is_link boolean"
            )
        )
        self.tested = verified if self.tested is None else self.tested.union(verified)
        return self.tested.filter("is_link").drop("is_link")


def _with_other_prefix(entries: DataFrame) -> DataFrame:
    columns = ("doc_id", "size", "shared", "component")
    return entries.select(
        "list", *(F.col(name).alias(f"other_{name}") for name in columns)
    )
