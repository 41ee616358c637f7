import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from curbflow.llm.components import find_connected_components
from curbflow.llm.jaccard_join import JaccardJoin, drop_near_duplicates, near_duplicates
from curbflow.llm.segments import Similarity
from curbflow.operators.joins import BROADCAST_LIMIT_SETTING
from curbflow.session import temporary_settings
from curbflow.sources.dataset import read_table
from tests.helpers import assert_rows
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words


def shingles(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold=Fraction(3, 4)):
    pairs = combinations(sorted(id_ for id_ in sets if sets[id_]), 2)
    return [
        (a, b)
        for a, b in pairs
        if not sets[a].isdisjoint(sets[b])
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def find_component_min_ids(nodes, edges):
    neighbours, min_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in min_ids:
                min_ids[node] = start
                stack += neighbours[node]
    return min_ids


def expected_components(rows, threshold=Fraction(3, 4), width=5):
    shingle_sets = {
        row[0]: shingles(row[1], width) for row in rows if row[0] is not None
    }
    min_ids = find_component_min_ids(
        shingle_sets, find_similar_pairs(shingle_sets, threshold)
    )
    return [(row[0], len(shingles(row[1], width)), min_ids.get(row[0])) for row in rows]


def generate_near_duplicate_texts(seed):
    """Generate clusters of texts a few edits apart, so many pairs lie near the threshold and band boundaries."""
    rng, texts = random.Random(seed), []
    for cluster in range(40):
        words = generate_text(
            (seed, cluster).__repr__(),
            rng.choice([3, 6, 9, 16, 20, 33, 36, 66, 130]),
            300,
        ).split()
        for _ in range(10):
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                index = rng.choice([len(words), rng.randint(0, len(words))])
                words[index : index + rng.randint(0, 2)] = generate_text(
                    rng.random(), rng.randint(0, 3), 300
                ).split()
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicates_match_brute_force(spark, city):
    rows = read_table(spark, city, "documents").select("doc_id", "text").collect()
    assert_rows(near_duplicates(spark, city), expected_components(rows))


@pytest.mark.parametrize(
    ("threshold", "width"),
    [(Fraction(3, 4), 5), (Fraction(2, 5), 1), (Fraction(9, 10), 1)],
)
def test_edges_and_components_near_threshold_match_brute_force(spark, threshold, width):
    rows = generate_near_duplicate_texts(width)
    with temporary_settings(
        spark, {BROADCAST_LIMIT_SETTING: "0"} if width == 5 else {}
    ):
        join = JaccardJoin(documents(spark, rows), Similarity(threshold, width))
        assert_rows(join.components(), expected_components(rows, threshold, width))

    shingle_sets = {id_: frozenset(shingles(text, width)) for id_, text in rows if text}
    canonical_ids = {tokens: id_ for id_, tokens in reversed(shingle_sets.items())}
    assert_rows(
        join.members(),
        [(id_, canonical_ids[tokens]) for id_, tokens in shingle_sets.items()],
    )
    assert_rows(
        join.links(),
        find_similar_pairs(
            {id_: shingle_sets[id_] for id_ in canonical_ids.values()}, threshold
        ),
    )


def test_comparison_count_is_bounded_for_large_sparse_clusters_and_shared_passages(
    spark,
):
    passage = generate_text(0, 100)
    rng = random.Random(0)
    texts = [
        f"{passage} {generate_text(seed, rng.randint(17, 40), 10**9)}"
        for seed in range(1, 400)
    ]
    texts += [
        generate_text(seed, word_count)
        for seed in range(2000, 2100)
        for word_count in (110, 112)
    ]
    for copy_index in range(800):
        words = generate_text(1000, 120).split()
        for _ in range(copy_index % 8):
            words[rng.randrange(120)] = f"edit{rng.randrange(100)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    join = JaccardJoin(documents(spark, rows))
    assert_rows(join.components(), expected_components(rows))
    assert join.linker.tested.count() <= 2 * len(rows)


def test_edge_case_documents_deduplicate_to_one_row_per_component(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (8, "ONE", None),
        (9, generate_text(7, 59_000), None),
        (10, "no id here", None),
    ]
    docs = documents(spark, rows)
    join = JaccardJoin(docs)
    assert_rows(join.components(), expected_components(rows))
    deduped_df = join.first_of_each_component(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(deduped_df, {row for row in docs.collect() if row.doc_id not in (8, 9)})


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_chain_components_are_independent_of_partition_count(spark, links_per_task):
    nodes = random.Random(0).sample(range(-50, 50), 100)
    edges = [(nodes[index - 1], nodes[index]) for index in range(100) if index % 25]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "src long, dst long"), links_per_task
    )
    assert_rows(components_df, find_component_min_ids(nodes, edges).items())
