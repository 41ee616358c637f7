import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm.backoff import (
    BackoffModel,
    Corpus,
    backoff_scores,
    build_count_table,
    join_counts,
    score_leave_one_out,
)
from curbflow.llm.ngram_blocks import unpack_counts
from curbflow.llm.words import hash_words
from curbflow.sources.dataset import read_table
from tests.helpers import get_executed_plan
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words


def count_ngrams(words, order):
    counts = Counter(
        ngram
        for n in range(1, order + 1)
        for ngram in zip(*(words[k:] for k in range(n)))
    )
    return counts + Counter({(): len(words)})


def expected_scores(rows, order):
    """Compute reference scores with the standard backoff recursion, excluding each document's own counts."""
    counts_per_doc = [count_ngrams(split_words(row[1]), order) for row in rows]
    corpus_counts = Counter()
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)
    for row, doc_counts in zip(rows, counts_per_doc):
        words = split_words(row[1])
        unseen = 0
        backoffs = 0
        score = 0.0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, backoffs = ngram[1:], backoffs + 1
            count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            score += math.log10(
                count / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
            unseen += not ngram
        score += backoffs * math.log10(0.4)
        yield row[0], len(words), unseen, backoffs, score, (
            10 ** (-score / len(words)) if words else None
        )


def assert_scores(df, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: repr(row[:2]))
        for rows in (df.collect(), expected)
    )
    assert actual == [
        (*row[:4], *(value and pytest.approx(value, rel=1e-9) for value in row[4:]))
        for row in expected
    ]


def test_all_documents_match_brute_force(spark, small_city):
    rows = read_table(spark, small_city, "documents").select("doc_id", "text").collect()
    assert_scores(backoff_scores(spark, small_city), expected_scores(rows, 3))


def test_chunked_edge_case_documents_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + seed, generate_text(seed, 3000, vocabulary=25)) for seed in range(70)),
    ]
    scores = score_leave_one_out(
        documents(spark, rows).coalesce(1), order=4, chunk_words=100
    )
    assert_scores(scores, expected_scores(rows, 4))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "alone")]], ids=["empty", "wordless", "one word"]
)
def test_scores_empty_and_minimal_corpora(spark, rows):
    assert_scores(
        score_leave_one_out(documents(spark, rows), order=2), expected_scores(rows, 2)
    )


def test_saved_model_matches_hand_computed_scores_on_held_out_text(spark, tmp_path):
    BackoffModel.train(
        Corpus.of(documents(spark, [(1, "a b a c"), (2, "a b")])),
        str(tmp_path),
        order=2,
    )
    model = BackoffModel(spark, str(tmp_path))
    held_out_corpus = Corpus.of(documents(spark, [(9, "a b c z")]))
    likelihood = 3 / 6 * 2 / 3 * (0.4 * 1 / 6) * (0.4 * 0.4 * 1 / 6)
    assert_scores(
        model.score(held_out_corpus),
        [(9, 4, 1, 3, math.log10(likelihood), likelihood**-0.25)],
    )
    with pytest.raises(ValueError, match="their own corpus"):
        model.score(held_out_corpus, leave_own_out=True)


def test_count_and_join_share_one_shuffle(spark):
    exploded = Corpus.of(documents(spark, [(1, "a b a")])).exploded(1, shards=4)
    joined = join_counts(exploded, build_count_table(exploded), shards=4)
    assert sorted(unpack_counts(joined.toArrow())) == [1, 2]
    assert "ReusedExchange" in get_executed_plan(joined)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "\x00", "abcdefgh", "é", " ", "\n"]), max_size=8
        ).map("".join)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert list(offsets[1:] - offsets[:-1]) == [
        len(split_words(text)) for text in texts
    ]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
