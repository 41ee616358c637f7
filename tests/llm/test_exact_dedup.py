import os

import pytest
from pyspark.errors import StreamingQueryException

from curbflow.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    exact_duplicates,
)
from curbflow.llm.exact_dedup_sql import EXACT_DUPLICATES
from curbflow.operators.joins import BROADCAST_LIMIT_SETTING
from curbflow.session import temporary_settings
from curbflow.sources.dataset import table_path
from tests.helpers import assert_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    dataset,
    documents,
)


def test_exact_duplicates_match_reference_sql(spark, city):
    assert_matches_sql(
        exact_duplicates(spark, city), EXACT_DUPLICATES, city, "documents"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_documents_match_reference_sql(spark, tmp_path, rows):
    data_dir = dataset(tmp_path / "a folder", documents=documents(spark, rows))
    assert_matches_sql(
        exact_duplicates(spark, data_dir), EXACT_DUPLICATES, data_dir, "documents"
    )


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    docs = documents(
        spark, [(3, "a b"), (2, "a \r\n\tb"), (2, "a \r\n\tb"), (4, " a b"), (5, "A b")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(deduped_df, docs.filter("doc_id <> 3").distinct().collect())


def test_handles_hash_collisions_and_late_smaller_ids_across_restarts(spark, tmp_path):
    source_dir = table_path(tmp_path, "documents")
    job_dir = str(tmp_path / "job")
    for ids in (range(500, 900), range(500)):
        documents(spark, [(id_, f"text {id_ % 600}") for id_ in ids]).write.mode(
            "append"
        ).parquet(source_dir)
        if 0 in ids:
            for name in os.listdir(source_dir):
                os.utime(f"{source_dir}/{name}", (1e9, 1e9))
        with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
            decisions = (
                StreamingDeduplicator(spark, source_dir, job_dir, key_bytes=1)
                .catch_up()
                .decisions()
            )
        assert_matches_sql(decisions, EXACT_DUPLICATES, tmp_path, "documents")

    assert list((tmp_path / "job/progress/state/state").rglob("*.sst"))
    checks = spark.read.parquet(f"{job_dir}/checks")
    assert checks.count() == checks.select("file", "row").distinct().count()


def test_retry_of_partially_written_batch_is_idempotent(spark, tmp_path, monkeypatch):
    data_dir = dataset(
        tmp_path,
        documents=documents(spark, [(id_, "abc"[id_ % 3]) for id_ in range(9)]),
    )
    job = StreamingDeduplicator(
        spark, table_path(data_dir, "documents"), f"{data_dir}/job", batch_bytes=15_000
    )
    original_store = job._store

    def store_then_fail(df, name, batch_id):
        original_store(df, name, batch_id)
        assert name != "checks"

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "_store", store_then_fail)
        job.catch_up()
    assert_matches_sql(
        job.catch_up().decisions(), EXACT_DUPLICATES, data_dir, "documents"
    )
