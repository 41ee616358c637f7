"""Convert raw documents to training tokens: quality filtering, deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in the
shared folder and read back, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from curbflow.llm.bpe import Tokenizer, encode_texts, round_trip_digests
from curbflow.llm.exact_dedup import drop_exact_duplicates
from curbflow.llm.jaccard_join import drop_near_duplicates
from curbflow.llm.mixing import mix_documents
from curbflow.llm.quality_classifier import (
    is_held_out,
    filter_by_quality_score,
    train_classifier,
    sample_training_data,
)
from curbflow.sources.dataset import read_table
from curbflow.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's labels.

    Null text is scored as empty. If there are no labels, all documents are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality_score(
        docs, train_classifier(sample_training_data(docs, labels))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows without words or an id are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including null, reaches its target share of words."""
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and the decoded text. Null text has no tokens."""
    encoded_df = encode_texts(
        docs, Tokenizer.from_file(), with_offsets=False, with_decoded=True
    )
    return encoded_df.select("doc_id", *round_trip_digests(), "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the dataset folder ``sf_dir``. Empty input yields no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
