"""Language-model scoring with Stupid Backoff (Brants et al., 2007), implemented with count tables and joins.

A word's score is count(context + word) / count(context) for the longest matching context, multiplied by
0.4 for each context word dropped. The model has one count table per order, covering every n-gram in the
corpus, so it is never broadcast. Tables and exploded n-grams are co-partitioned by ranges of the
n-grams' 64-bit hashes and joined per shard. The counts are then joined back and aggregated per document.

N-grams are deduplicated within each chunk, so frequent ones don't skew the shards. Orders are joined one at a time.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.batches import map_batches
from curbflow.llm.ngram_blocks import (
    BLOCK_SCHEMA,
    CHUNK_SCHEMA,
    SHARD_BITS,
    Chunk,
    explode,
    flatten_column,
    packed,
    tokenize,
    unpack_counts,
)
from curbflow.llm.words import select_texts
from curbflow.session import temporary_settings
from curbflow.sources.dataset import read_table
from curbflow.sources.scratch import MATERIALIZE_SETTINGS, materialize, temporary_folder

ORDER = 3
BACKOFF = 0.4

# A task holds one chunk or one shard at a time, so these bound its memory.
CHUNK_WORDS = 1_000_000
SHARD_WORDS = 1_000_000

_COUNTS_SCHEMA = "gram long, count long"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backoffs long, log10_score double"
)


@dataclass(frozen=True)
class Corpus:
    """Documents tokenized once and materialized. Words are split on ASCII whitespace and are case-sensitive."""

    chunks: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, docs: DataFrame, folder: str | None = None, chunk_words: int = CHUNK_WORDS
    ) -> "Corpus":
        chunks = map_batches(
            select_texts(docs), partial(tokenize, chunk_words=chunk_words), CHUNK_SCHEMA
        )
        chunks = materialize(chunks, folder)
        return cls(chunks, chunks.agg(F.sum("n_words")).first()[0] or 0)

    def exploded(self, n: int, shards: int) -> DataFrame:
        return map_batches(
            self.chunks, partial(explode, n=n, shards=shards), BLOCK_SCHEMA
        )


class BackoffModel:
    """N-gram count tables stored at ``path``, with one folder of ``gram`` and ``count`` rows per order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.order, self.n_words, self.min_count = spark.read.parquet(
            f"{path}/summary"
        ).first()

    @classmethod
    def train(
        cls, corpus: Corpus, path: str, order: int = ORDER, min_count: int = 1
    ) -> "BackoffModel":
        """Count within-document n-grams up to ``order``, and write those seen at least ``min_count`` times."""
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = corpus.chunks.sparkSession
        with temporary_settings(spark, MATERIALIZE_SETTINGS):
            for n in range(1, order + 1):
                ngrams_df = corpus.exploded(n, _get_num_shards(spark, corpus.n_words))
                build_count_table(ngrams_df, min_count).write.parquet(
                    f"{path}/counts/n={n}"
                )
        summary = {"order": order, "n_words": corpus.n_words, "min_count": min_count}
        summary_df = spark.range(1, numPartitions=1).select(
            *(F.lit(summary[name]).alias(name) for name in summary)
        )
        summary_df.write.parquet(f"{path}/summary")
        return cls(spark, path)

    def counts(self, n: int) -> DataFrame:
        return self.spark.read.schema(_COUNTS_SCHEMA).parquet(
            f"{self.path}/counts/n={n}"
        )

    def score(self, corpus: Corpus, leave_own_out: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``n_words``, total ``log10_score`` and per-word ``perplexity``.

        A document's first words use the shorter contexts available. A word without context scores its unigram
        relative frequency. An out-of-vocabulary word backs off once more, to 1 / total words; ``n_unseen``
        counts those words, and ``n_backoffs`` counts all backoff steps. Text that is null or has no words
        scores 0, with null perplexity. Rows are scored separately even if their ids are null or duplicated.

        With ``leave_own_out``, ``corpus`` must be the training corpus, and each document is scored using only
        the other documents' counts. Otherwise its own n-grams would inflate its score.
        """
        if leave_own_out and (corpus.n_words != self.n_words or self.min_count > 2):
            raise ValueError(
                "leaving documents out needs their own corpus, with a min_count of 1 or 2"
            )
        shards = _get_num_shards(self.spark, max(self.n_words, corpus.n_words))
        counts_by_order = {
            n: materialize(
                join_counts(corpus.exploded(n, shards), self.counts(n), shards)
            )
            for n in range(1, self.order + 1)
        }
        return _aggregate_document_scores(
            corpus, counts_by_order, self.n_words, leave_own_out
        )


def build_count_table(ngrams_df: DataFrame, min_count: int = 1) -> DataFrame:
    """Return each ``gram`` that occurs at least ``min_count`` times, with its ``count``."""

    def sum_shard_counts(blocks: pa.Table) -> pa.Table:
        codes, grams = pd.factorize(flatten_column(blocks, "grams"))
        counts = np.bincount(codes, flatten_column(blocks, "counts")).astype(np.int64)
        return pa.table({"gram": grams, "count": counts}).filter(counts >= min_count)

    return ngrams_df.groupBy("shard").applyInArrow(sum_shard_counts, _COUNTS_SCHEMA)


def join_counts(ngrams_df: DataFrame, counts_df: DataFrame, shards: int) -> DataFrame:
    """Left-join exploded n-grams to a count table. A block's packed ``counts`` keep the order of its n-grams."""

    def join_shard(blocks: pa.Table, count_table: pa.Table) -> pa.Table:
        indices = pd.Index(count_table["gram"].to_numpy()).get_indexer(
            flatten_column(blocks, "grams")
        )
        sizes = pc.list_value_length(blocks["grams"]).cast(pa.int64())
        counts = np.split(
            np.append(count_table["count"].to_numpy(), 0)[indices],
            np.cumsum(sizes.to_numpy())[:-1],
        )
        block_metadata = blocks.select(["chunk", "shard"]).append_column("size", sizes)
        return block_metadata.append_column(
            "counts", pa.array(map(packed, counts[: len(blocks)]), pa.binary())
        )

    shard = F.shiftright(
        F.shiftrightunsigned("gram", 64 - SHARD_BITS) * shards, SHARD_BITS
    )
    by_shard = ngrams_df.groupBy("shard").cogroup(
        counts_df.withColumn("shard", shard).groupBy("shard")
    )
    return by_shard.applyInArrow(
        join_shard, "chunk long, shard long, size long, counts binary"
    )


def _aggregate_document_scores(
    corpus: Corpus,
    counts_by_order: dict[int, DataFrame],
    n_words: int,
    leave_own_out: bool,
) -> DataFrame:
    order = len(counts_by_order)

    def score_group(chunk: pa.Table, count_blocks: pa.Table) -> pa.Table:
        return _score_chunk(
            Chunk.from_row(chunk, 0), count_blocks, order, n_words, leave_own_out
        )

    counts_df = reduce(
        DataFrame.union,
        (blocks.withColumn("n", F.lit(n)) for n, blocks in counts_by_order.items()),
    )
    scores_df = (
        corpus.chunks.groupBy("chunk")
        .cogroup(counts_df.groupBy("chunk"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _get_num_shards(spark: SparkSession, n_words: int) -> int:
    return max(
        math.ceil(n_words / SHARD_WORDS),
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _score_chunk(
    chunk: Chunk, count_blocks: pa.Table, order: int, n_words: int, leave_own_out: bool
) -> pa.Table:
    doc_indices = chunk.documents()
    context_counts = np.maximum(n_words - leave_own_out * chunk.lengths, 1)[doc_indices]
    ratio = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int16)
    for n, (is_end, grams) in zip(range(1, order + 1), chunk.ngrams()):
        counts = np.zeros(len(doc_indices), np.int64)
        gram_indices = np.unique(grams, return_inverse=True)[1]
        counts[is_end] = unpack_counts(
            count_blocks.filter(pc.equal(count_blocks["n"], n)).sort_by("shard")
        )[gram_indices]
        if leave_own_out:
            counts[is_end] -= _count_occurrences(
                doc_indices[is_end] << 32 | gram_indices
            )
        is_seen = (counts > 0) & (context_counts > 0)
        ratio[is_seen], matched_order[is_seen] = (
            counts[is_seen] / context_counts[is_seen],
            n,
        )
        context_counts = np.roll(counts, 1)

    backoffs = np.minimum(chunk.places + 1, order) - matched_order
    sum_by_doc = partial(np.bincount, doc_indices, minlength=len(chunk.lengths))
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_words": chunk.lengths,
            "n_unseen": sum_by_doc(matched_order == 0).astype(np.int64),
            "n_backoffs": sum_by_doc(backoffs).astype(np.int64),
            "log10_score": sum_by_doc(
                np.log10(ratio) + backoffs * math.log10(BACKOFF)
            ).astype(np.float64),
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in ``values``."""
    codes = pd.factorize(values)[0]
    return np.bincount(codes)[codes]


def score_leave_one_out(
    docs: DataFrame, order: int = ORDER, chunk_words: int = CHUNK_WORDS
) -> DataFrame:
    """Score each document as :meth:`BackoffModel.score` does, using the counts from all other documents.

    An n-gram that occurs once can't appear in another document, so pruning it doesn't affect any score.
    Counting and joining share one shuffle. The highest order is the largest, so it runs before any other
    order is materialized.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    with temporary_folder(docs.sparkSession) as temp_dir:
        corpus = Corpus.of(docs, temp_dir, chunk_words)
        counts_by_order = {}
        shards = _get_num_shards(docs.sparkSession, corpus.n_words)
        for n in range(order, 0, -1):
            ngrams_df = corpus.exploded(n, shards)
            counts_by_order[n] = materialize(
                join_counts(
                    ngrams_df, build_count_table(ngrams_df, min_count=2), shards
                ),
                temp_dir,
            )
        return materialize(
            _aggregate_document_scores(
                corpus, counts_by_order, corpus.n_words, leave_own_out=True
            )
        )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram model built from all other documents."""
    return score_leave_one_out(read_table(spark, data_dir, "documents"))
