"""Exact Jaccard similarity self-join of documents on their word shingles.

Signatures come from :mod:`curbflow.llm.segments`. None of the steps introduces false negatives:

1. Deduplicate documents with identical shingle sets, keeping one *representative*.
2. Index all segments. A set with more exclusive segments than the maximum allowed difference cannot match.
   This prunes most of a corpus before any deletion signatures are generated, leaving the *candidates*.
3. Index the candidates with their one-deletion neighbourhoods. Each allocates its probe levels to the segments
   with the shortest posting lists, which avoids passages that many documents share.
4. Verify candidate pairs against their words with :mod:`curbflow.llm.linking`.

Each step is materialized in the shared folder, so losing an executor recomputes only part of one step.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.llm.batches import Batches, map_batches
from curbflow.llm.linking import CandidateVerifier
from curbflow.llm.segments import Similarity
from curbflow.llm.words import text_or_empty, select_texts
from curbflow.operators.joins import broadcast_if_small, join_lookup
from curbflow.sources.dataset import read_table
from curbflow.sources.scratch import materialize, create_temp_folder, temporary_folder

NEAR_DUPLICATE_SIMILARITY = Similarity()

_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]


class JaccardJoin:
    """Indexes ``docs`` on construction and exposes the results as :meth:`links` or :meth:`components`.

    Null text is treated as empty. Rows with no words or a null id never match. Rows with the same id are
    treated as one document; if their texts differ, the text with the largest hash is used.
    """

    def __init__(
        self, docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
    ):
        self.similarity = similarity
        self._folder = create_temp_folder(docs.sparkSession)
        texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
        summary_schema = (
            "size long, digest binary, band array<long>, most_differing array<long>"
        )
        self._sets = self._store(_map_texts(texts, similarity.describe, summary_schema))
        with temporary_folder(docs.sparkSession) as scratch_dir:
            self._members = self._store(self._fold_equal_sets(scratch_dir))
            candidates = self._store(self._screen(texts, scratch_dir))
            entries = self._store(self._index_and_probe(candidates, scratch_dir))
        self.linker = CandidateVerifier(candidates, entries, similarity, self._folder)

    def members(self) -> DataFrame:
        """Map each ``doc_id`` with words to its ``representative``, the smallest id with the same shingle set."""
        return self._members.select("doc_id", "representative")

    def links(self) -> DataFrame:
        """Return every pair of similar representatives, with ``src`` < ``dst``.

        A cluster of n near-duplicates has about n^2 / 2 links. For clustering, :meth:`components` needs only n.
        """
        return self.linker.links()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        return self._labelled_rows().select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id"
        )

    def first_of_each_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the indexed ``docs``, keeping one smallest-id row per component and all null-id rows."""
        grouped = (
            self._labelled_rows()
            .dropna(subset="doc_id")
            .groupBy("doc_id", "component_id")
        )
        doc_counts = self._store(
            grouped.agg(
                F.count("*").alias("rows"), F.max("text_hash").alias("text_hash")
            )
        )
        is_first = F.col("doc_id") == F.col("component_id")
        has_duplicate_id = F.col("rows") > 1
        excluded_ids = broadcast_if_small(
            doc_counts.filter(~is_first | has_duplicate_id).select("doc_id")
        )
        dedup_keys = broadcast_if_small(
            doc_counts.filter(is_first & has_duplicate_id).select(*_TEXT_KEY_COLUMNS)
        )

        keyed_docs = docs.select(
            "doc_id",
            F.xxhash64(text_or_empty()).alias("text_hash"),
            F.struct("*").alias("row"),
        )
        result = keyed_docs.join(excluded_ids, "doc_id", "left_anti")
        if not dedup_keys.isEmpty():
            result = result.unionByName(
                keyed_docs.join(
                    dedup_keys, _TEXT_KEY_COLUMNS, "left_semi"
                ).dropDuplicates(["doc_id"])
            )
        return result.select("row.*")

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df, self._folder)

    def _fold_equal_sets(self, scratch_dir: str) -> DataFrame:
        max_hash_row = F.max_by(F.struct("*"), "text_hash").alias("chosen")
        sets = (
            self._sets.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(max_hash_row)
            .select("chosen.*")
        )
        sets = materialize(sets.filter("size > 0"), scratch_dir)
        digest_groups = sets.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("copies")
        )
        duplicate_groups = materialize(
            digest_groups.filter("copies > 1").drop("copies"), scratch_dir
        )
        members = join_lookup(
            sets, duplicate_groups, ["digest"], "doc_id", "left"
        ).drop("digest")
        return members.withColumn(
            "representative", F.coalesce("representative", "doc_id")
        )

    def _screen(self, texts: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the ``doc_id``, ``size`` and ``text`` of representatives that may have a match in some band."""
        representatives = self._members.filter("doc_id = representative")
        distinct_texts = texts.join(
            broadcast_if_small(representatives.select(*_TEXT_KEY_COLUMNS)),
            _TEXT_KEY_COLUMNS,
            "left_semi",
        )
        segments = _map_texts(
            distinct_texts,
            self.similarity.filled_segments,
            "band long, keys array<long>",
        )
        doc_bands = representatives.select(
            *_TEXT_KEY_COLUMNS, "size", F.inline(F.arrays_zip("band", "most_differing"))
        )
        exclusive_counts = doc_bands.join(
            _count_exclusive_keys(segments, "doc_id", "band"),
            ["doc_id", "band"],
            "left",
        )
        candidates = (
            exclusive_counts.filter("coalesce(own, 0) <= most_differing")
            .select(*_TEXT_KEY_COLUMNS, "size")
            .distinct()
        )
        candidate_texts = texts.join(
            broadcast_if_small(materialize(candidates, scratch_dir)), _TEXT_KEY_COLUMNS
        )
        return candidate_texts.select("doc_id", "size", "text").dropDuplicates(
            ["doc_id"]
        )

    def _index_and_probe(self, candidates: DataFrame, scratch_dir: str) -> DataFrame:
        """Build the probe entries and index entries of each posting ``list``.

        ``shared`` counts a set's tokens that occur in any other candidate, an upper bound on its overlaps. The
        larger set of a pair is the probe, so only sets that can be the smaller one are indexed.
        """
        size = F.col("size")
        shared = F.col("shared")
        overlap_suffices = self.similarity.overlap_suffices
        exclusive_counts = _count_exclusive_keys(
            _map_texts(candidates, self.similarity.tokens, "keys array<long>"), "doc_id"
        )
        with_bounds = candidates.join(exclusive_counts, "doc_id", "left").withColumn(
            "shared", F.expr("size - coalesce(own, 0)")
        )
        eligible = with_bounds.filter(overlap_suffices(shared, size, shared)).drop(
            "own"
        )
        eligible = materialize(
            eligible.withColumn("is_indexed", overlap_suffices(shared, size, size)),
            scratch_dir,
        )

        signature_schema = "band long, spare long, segment long, is_deletion boolean, is_blank boolean, key long"
        signatures = _map_texts(eligible, self.similarity.signatures, signature_schema)
        matched = materialize(_with_posting_list_lengths(signatures), scratch_dir)
        probes = materialize(_select_cheapest_probes(matched), scratch_dir)
        list_key = (
            F.when(F.col("is_deletion"), _deletion_list_key())
            .otherwise(F.col("key"))
            .alias("list")
        )
        index = matched.filter("is_indexed").select(
            "doc_id", "size", "shared", list_key
        )
        index = index.join(probes.select("list").distinct(), "list", "left_semi")
        return probes.withColumn("is_probe", F.lit(True)).unionByName(
            index.withColumn("is_probe", F.lit(False))
        )

    def _labelled_rows(self) -> DataFrame:
        labels = self.linker.components().toDF("representative", "component")
        members = join_lookup(
            self.members(), labels, ["representative"], "doc_id", "left"
        )
        component = F.coalesce("component", "representative", "doc_id")
        return self._sets.join(members, "doc_id", "left").withColumn(
            "component_id", component
        )


def _map_texts(
    texts: DataFrame, func: Callable[[Batches], Batches], new_fields: str
) -> DataFrame:
    passthrough_fields = (
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    return map_batches(texts, func, ", ".join([*passthrough_fields, new_fields]))


def _count_exclusive_keys(df: DataFrame, id_col: str, *group_cols: str) -> DataFrame:
    """Count the ``keys`` exclusive to each id within its group, as ``own``. Ids with none are omitted."""
    by_key = df.select(id_col, *group_cols, F.explode("keys").alias("key")).groupBy(
        "key", *group_cols
    )
    exclusive_keys = by_key.agg(
        F.count("*").alias("holders"), F.max(id_col).alias(id_col)
    ).filter("holders = 1")
    return exclusive_keys.groupBy(id_col, *group_cols).agg(F.count("*").alias("own"))


def _deletion_list_key() -> Column:
    """Return the posting list key for segments with one extra token. Exact matches use ``key`` itself."""
    return F.bitwise_not("key")


def _with_posting_list_lengths(signatures: DataFrame) -> DataFrame:
    """Keep signatures that match another, adding the counts of indexed ``wholes`` and ``deletions`` per key."""
    is_indexed = F.col("is_indexed")
    is_deletion = F.col("is_deletion")
    lengths = signatures.groupBy("key").agg(
        F.count_if(is_indexed & ~is_deletion).alias("wholes"),
        F.count_if(is_indexed & is_deletion).alias("deletions"),
        ((F.count("*") > 1) & ~F.every(is_deletion)).alias("is_met"),
    )
    return signatures.join(
        lengths.filter("is_met AND wholes + deletions > 0").drop("is_met"), "key"
    )


def _select_cheapest_probes(signatures: DataFrame) -> DataFrame:
    """Select the posting lists each set probes, using greedy cost-based allocation of levels to its segments.

    Level 1 reads the segment's exact-match list. Level 2 also reads segments with one token more or fewer.
    Each level increment costs the length of the lists it reads. Starting with every segment at level 2, the
    ``spare`` most expensive increments are dropped; a segment's second is always dropped before its first.

    Sets in a blank key's list match the probe without a common token, whereas those in other lists are mostly
    its near-duplicates, which one pivot comparison resolves. Blank keys therefore get the highest cost.
    """
    partition_cols = ["doc_id", "band"]
    segment_cols = ["size", "shared", "spare", "segment"]
    is_deletion = F.col("is_deletion")
    key = F.col("key")
    exact_count = F.when(
        ~is_deletion, F.col("wholes") - F.col("is_indexed").cast("long")
    ).otherwise(0)
    near_count = F.when(is_deletion, F.col("wholes")).otherwise(F.col("deletions"))
    cost_weight = F.when(F.col("is_blank"), 1e12).otherwise(1.0)
    segments = signatures.repartition(*partition_cols).groupBy(
        *partition_cols, *segment_cols
    )
    segments = segments.agg(
        F.sum(cost_weight * exact_count).alias("cost1"),
        F.greatest(
            F.sum(cost_weight * exact_count), F.sum(cost_weight * near_count)
        ).alias("cost2"),
        F.collect_list(F.when(exact_count > 0, key)).alias("lists1"),
        F.collect_list(
            F.when(
                near_count > 0, F.when(is_deletion, key).otherwise(_deletion_list_key())
            )
        ).alias("lists2"),
    )
    increments = segments.selectExpr(
        *partition_cols,
        *segment_cols,
        "stack(2, 1, cost1, lists1, 2, cost2, lists2) AS (level, cost, lists)",
    )
    cost_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("cost"), "segment", F.desc("level")
    )
    selected = increments.withColumn("place", F.row_number().over(cost_window)).filter(
        "place > spare"
    )
    return selected.select("doc_id", "size", "shared", F.explode("lists").alias("list"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, leaving its row unchanged."""
    return JaccardJoin(docs, similarity).first_of_each_component(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()
