import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from curbflow.llm import mixing
from curbflow.operators.joins import BROADCAST_LIMIT_SETTING
from curbflow.session import temporary_settings
from curbflow.sources.dataset import read_table
from tests.helpers import assert_rows
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, dataset, documents, split_words


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_valid_mix(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").collect()
    rows = mixing.source_mix(spark, data_dir).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter(
        (d.doc_id, len(split_words(d.text))) for d in docs
    )
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )
    return rows


def test_each_source_is_within_half_a_document_of_target_size(spark, city):
    rows = assert_valid_mix(spark, city)
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        mixed_df = mixing.mix_documents(
            read_table(spark, city, "documents").repartition(5)
        )
    assert_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in rows for _ in range(row.copies)],
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS, [(1, None, None)], []],
    ids=["odd", "wordless", "empty"],
)
def test_mixes_edge_case_documents_and_preserves_schema(spark, tmp_path, rows):
    docs = documents(spark, rows)
    mix_plan = assert_valid_mix(spark, dataset(tmp_path, documents=docs))
    mixed_df = mixing.mix_documents(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert set(sampled_rows := mixed_df.collect()) <= set(docs.collect())
    assert len(sampled_rows) == sum(row.copies for row in mix_plan)


def test_pareto_cutoff_selects_lowest_ranks_for_unit_sizes(spark):
    ranks = sorted(random.Random(seed).expovariate(1) for seed in range(500))
    ranked_df = spark.createDataFrame(
        [("s", rank, 1, 123.0, 0.5, 500) for rank in ranks],
        ["source", "rank", "size", "quota", "odds_scale", "source_docs"],
    )
    assert_rows(mixing.pareto_cutoffs(ranked_df), [("s", ranks[122])])


def test_inclusion_odds_follow_priority_and_unweighted_sources_are_excluded(spark):
    docs = documents(
        spark, [(id_, "word", "s") for id_ in range(6000)] + [(-2, "word", "unwanted")]
    )
    weights = spark.createDataFrame([("s", 1)], ["source", "weight"])
    mixed_df = mixing.mix_documents(
        docs, weights, 3000 / 6001, priority=1 + 8 * (F.col("doc_id") % 2)
    )
    counts_by_parity = Counter(
        row.doc_id % 2 for row in mixed_df.filter("source = 's'").collect()
    )
    assert counts_by_parity.total() == mixed_df.count() == 3000
    assert counts_by_parity[1] / 3000 == pytest.approx(0.75, abs=0.025)
