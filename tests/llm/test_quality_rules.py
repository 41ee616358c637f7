from functools import reduce
from operator import and_, or_

import pytest

from curbflow.llm import quality_rules as rules
from curbflow.llm.quality_rules_sql import QUALITY_LEDGER
from curbflow.sources.dataset import read_table
from tests.helpers import assert_rows, get_executed_plan
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    dataset,
    documents,
)


def test_quality_metrics_match_hand_computed_values(spark):
    metrics_df = rules.compute_quality_metrics(
        documents(spark, [(1, "a b c\n \n \na b c\nD# <é>"), (2, "x x x x"), (3, None)])
    )
    assert_rows(
        metrics_df,
        [(1, 8, 11, 3, 1, 6, 3, 8, 1), (2, 4, 4, 0, 0, 4, 1, 4, 0), (3, *[0] * 8)],
    )


def test_quality_metrics_split_each_text_once_without_python_udf_or_shuffle(
    spark, city
):
    plan = get_executed_plan(
        rules.compute_quality_metrics(read_table(spark, city, "documents"))
    )
    assert plan.count("regexp_extract_all(text") == 2
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_quality_ledger_matches_reference_sql(spark, city):
    assert_matches_sql(
        rules.quality_ledger(spark, city), QUALITY_LEDGER, city, "documents"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_documents_match_reference_sql(spark, tmp_path, rows):
    data_dir = dataset(tmp_path, documents=documents(spark, rows))
    assert_matches_sql(
        rules.quality_ledger(spark, data_dir), QUALITY_LEDGER, data_dir, "documents"
    )


def test_standard_policy_drops_low_quality_and_keeps_high_quality_documents(
    spark, city
):
    labelled_df = rules.quality_ledger(spark, city).join(
        read_table(spark, city, "labels"), "doc_id"
    )
    assert labelled_df.filter("NOT base_failed AND kept <> (quality = 1)").count() == 0


def test_ablations_match_rerunning_policy_without_each_rule(spark, city, tmp_path):
    ledger = rules.write_ledger(
        read_table(spark, city, "documents"), str(tmp_path / "ledger")
    )
    rows = ledger.select("fail_bits", "n_words").collect()
    policy = rules.STANDARD_POLICY

    def passes_policy(bits):
        return (
            not bits & policy.fatal
            and (bits & policy.warnings).bit_count() <= policy.tolerated
        )

    expected = []
    for rule in rules.RULES:
        flag = 1 << rule.bit
        failed = [(bits, n_words) for bits, n_words in rows if bits & flag]
        recovered = [
            n_words
            for bits, n_words in failed
            if passes_policy(bits ^ flag) and not passes_policy(bits)
        ]
        other_fail_bits = [bits ^ flag for bits, _ in failed] or [None]
        tolerated_count = sum(passes_policy(bits) for bits, _ in failed)
        masks = reduce(and_, other_fail_bits), reduce(or_, other_fail_bits)
        expected.append(
            (
                rule.name,
                len(failed),
                len(recovered),
                sum(recovered),
                tolerated_count,
                *masks,
            )
        )
    assert_rows(rules.ablate_rules(ledger), expected)

    retained_counts = [
        rules.apply_policy(ledger, preset).filter("kept").count()
        for preset in (rules.BASE_POLICY, policy, rules.STRICT_POLICY)
    ]
    assert retained_counts[0] > retained_counts[1] > retained_counts[2] > 0


def test_rejects_duplicate_rule_bits(spark, tmp_path):
    with pytest.raises(ValueError, match="bit of its own"):
        rules.write_ledger(
            documents(spark, []), str(tmp_path), [rules.RULES[0], rules.RULES[0]]
        )
