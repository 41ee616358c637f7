import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from curbflow.sources.dataset import read_table
from curbflow.sources.scratch import materialize
from tests.helpers import assert_rows
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, dataset, documents
from tests.llm.test_jaccard_join import expected_components


def run_stage_by_stage(spark, data_dir):
    """Return the output rows of each stage before tokenization, and check that tokens decode to the mixed texts."""
    docs = read_table(spark, data_dir, "documents")
    stage_outputs = []
    *stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in stages:
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
        assert docs.dtypes == input_df.dtypes
        assert set(stage_outputs[-1]) <= set(input_df.collect())
    digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in stage_outputs[-1]
    ]
    assert_rows(
        encode(spark, docs, data_dir).select("doc_id", "decoded_sha256"), digests
    )
    return stage_outputs


def write_unlabelled_dataset(spark, data_dir, rows):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    return dataset(data_dir, documents=documents(spark, rows), labels=labels)


def test_each_stage_processes_previous_stage_output(spark, city):
    filtered, exact_deduped, near_deduped, mixed = run_stage_by_stage(spark, city)
    quality = dict(
        read_table(spark, city, "labels").select("doc_id", "quality").collect()
    )
    retained_counts = Counter(quality.get(row.doc_id) for row in filtered)
    label_counts = Counter(quality.values())
    assert (
        retained_counts[1] >= 0.99 * label_counts[1]
        and retained_counts[0] <= 0.05 * label_counts[0]
    )

    min_id_by_text = {
        re.sub(r"[ \t-\r]+", " ", row.text): row.doc_id
        for row in sorted(filtered, reverse=True)
    }
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        min_id_by_text.values()
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {row[2] for row in expected_components(exact_deduped)}
    )
    copies = Counter(row.doc_id for row in mixed)
    assert {copies[row.doc_id] for row in near_deduped} == {0, 1, 2}


def test_all_stages_handle_edge_case_documents(spark, tmp_path):
    filtered, exact_deduped, near_deduped, mixed = run_stage_by_stage(
        spark, write_unlabelled_dataset(spark, tmp_path, EDGE_CASE_DOCUMENTS)
    )
    assert len(filtered) == len(EDGE_CASE_DOCUMENTS)
    assert Counter(row.doc_id for row in exact_deduped) == Counter(
        [1, 3, 4, None, -5, 6, 7, 2**62]
    )
    assert set(near_deduped) == set(exact_deduped) and mixed


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "wordless"])
def test_corpus_without_words_produces_no_tokens(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(
            spark, write_unlabelled_dataset(spark, tmp_path, rows)
        ).collect()
        == []
    )
