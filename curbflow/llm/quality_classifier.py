"""Train a byte-level network on document quality labels and use it to score a corpus.

The network has about 8,000 weights, so a bounded sample of the labelled texts is enough to train it.
Scoring then reads each full text within its existing partition, without a shuffle.
"""

from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.batches import (
    Batches,
    to_bytes_and_offsets,
    map_batches,
    prepare_executors,
    slice_by_size,
)
from curbflow.llm.byte_network import ByteNetwork, fit
from curbflow.llm.words import text_or_empty, select_texts
from curbflow.operators.running import with_preceding_aggregates
from curbflow.sources.dataset import read_tables
from curbflow.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
SAMPLE_ROWS = 5000
SAMPLE_BYTES = 32 * 1024 * 1024
TRAINING_STEPS = 300


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the holdout fold, which is excluded from training. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(False)
    )


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = SAMPLE_ROWS,
    text_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return the full ``text`` and ``label`` of the labelled documents with the lowest random sort key (``lot``).

    The sample has at most ``rows`` documents and ``text_bytes`` of text, and doesn't depend on partitioning.
    Null ids and labels are ignored. Duplicate ids use the mean ``quality`` label and the maximum text value.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = (
        mean_labels.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("lot")
        .limit(rows)
    )
    texts = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "label")
    )
    byte_length = F.octet_length("text")
    texts = materialize(
        texts.agg(F.max("text").alias("text")).filter(byte_length <= text_bytes)
    )
    running_totals = with_preceding_aggregates(
        texts, [], ["lot"], F.shiftright("lot", 56), {"bytes_before": byte_length}
    )
    return running_totals.filter(
        F.col("bytes_before") + byte_length <= text_bytes
    ).drop("bytes_before")


def train_classifier(
    sample: DataFrame, steps: int = TRAINING_STEPS, seed: int = 0
) -> ByteNetwork:
    """Fit a network to the output of :func:`sample_training_data` in a single task, collecting only the weights.

    Unless both classes are present, every text scores the smoothed label mean, or 0.5 if there are no labels.
    """

    def train(batches: Batches) -> Batches:
        rows = sorted(
            (row for batch in batches for row in batch.to_pylist()),
            key=itemgetter("lot"),
        )
        texts, labels = ([row[name] for row in rows] for name in ("text", "label"))
        network = fit(pa.array(texts, pa.string()), np.array(labels), steps, seed=seed)
        yield pa.record_batch({"network": [network.to_bytes()]})

    for model_row in map_batches(
        sample.repartition(1), train, "network binary"
    ).collect():
        return ByteNetwork.from_bytes(model_row["network"])
    return ByteNetwork.untrained(0.5, np.random.default_rng(seed))


def quality_score(spark: SparkSession, network: ByteNetwork) -> Column:
    """Return the probability of label 1, based only on the full ``text``. Null text is scored as empty."""
    prepare_executors(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch_scores = [
            network.probabilities(texts[rows])
            for rows in slice_by_size(to_bytes_and_offsets(texts)[1])
        ]
        return pa.chunked_array(batch_scores, pa.float64()).combine_chunks()

    return score(text_or_empty())


def filter_by_quality_score(
    docs: DataFrame, network: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. Duplicate rows and null ids get no special handling."""
    return docs.filter(quality_score(docs.sparkSession, network) >= threshold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the labels and score every document, flagging the 20% holdout set."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    network = train_classifier(
        sample_training_data(docs, labels.filter(~is_held_out()))
    )
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality_score(spark, network).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
