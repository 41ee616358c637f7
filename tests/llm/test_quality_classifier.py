import zlib

import numpy as np
import pyarrow as pa
import pytest

from curbflow.llm import quality_classifier as classifier
from curbflow.llm.byte_network import CHUNK_STEP, ByteNetwork, chunk_texts
from curbflow.sources.dataset import read_table
from tests.helpers import assert_rows, get_executed_plan
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def random_network():
    rng = np.random.default_rng(0)
    return ByteNetwork(
        *(
            rng.normal(0, 0.2, weight.shape)
            for weight in ByteNetwork.untrained(0.5, rng).weights
        )
    )


def test_held_out_labels_are_predicted_without_a_shuffle(spark, city):
    scores = classifier.quality_scores(spark, city)
    rows = scores.collect()
    assert "Exchange" not in get_executed_plan(scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    quality = dict(
        read_table(spark, city, "labels").select("doc_id", "quality").collect()
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and quality.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_gradients_match_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    texts = pa.array([generate_text(1, 3000), "", "la la la é"])
    labels = np.array([1.0, 0.0, 0.25])

    def compute_loss():
        probabilities = network.probabilities(texts)
        return -np.mean(
            labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
        )

    for weight, gradient in zip(network.weights, network.gradients(texts, labels)):
        baseline_loss = compute_loss()
        step = rng.normal(0, 1e-7, weight.shape)
        weight += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_chunks_overlap_and_cover_every_byte():
    texts = [generate_text(1, 500), "", "é", "x" * CHUNK_STEP]
    chunks = chunk_texts(pa.array(texts))
    for index, text in enumerate(texts):
        symbols = chunks.symbols[chunks.text == index]
        assert (
            bytes(
                symbol % 256
                for symbol in symbols[:, :CHUNK_STEP].ravel()
                if symbol < 512
            )
            == text.encode()
        )
        assert (symbols[:-1, CHUNK_STEP:] == symbols[1:, :-CHUNK_STEP]).all()


def test_score_depends_on_text_suffix_but_not_on_other_texts_in_batch():
    network, texts = random_network(), [
        "la la",
        "la",
        generate_text(1, 5000),
        generate_text(1, 5000) + " ###",
    ]
    batch_scores = network.probabilities(pa.array(texts))
    assert batch_scores == pytest.approx(
        [network.probabilities(pa.array([text]))[0] for text in texts]
    )
    assert batch_scores[2] != batch_scores[3]


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(id_, f"{id_:10}") for id_ in range(100)])
    labels = make_labels_df(spark, [(id_, id_ % 2) for id_ in range(300)])
    sample = sorted(classifier.sample_training_data(docs, labels, rows=30).collect())
    assert len(set(sample)) == 30
    assert_rows(
        classifier.sample_training_data(docs.repartition(3), labels, text_bytes=125),
        sample[:12],
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    labels = make_labels_df(
        spark, [(1, 0), (4, 1), (4, 1), (6, 0), (-5, 1), (-5, None), (None, 0), (99, 1)]
    )
    network = classifier.train_classifier(
        classifier.sample_training_data(docs, labels), steps=60
    )
    scores = dict(
        docs.select("text", classifier.quality_score(spark, network)).collect()
    )
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[None] == scores[""] < scores["one"]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_filter_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs = documents(spark, rows)
    network = classifier.train_classifier(
        classifier.sample_training_data(docs, make_labels_df(spark, []))
    )
    assert_rows(classifier.filter_by_quality_score(docs, network), docs.collect())
