import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import bpe
from curbflow.llm.batches import binary_array, to_bytes_and_offsets
from curbflow.llm.pretokenizer import CharClass, class_table, piece_offsets
from curbflow.sources.dataset import read_table
from tests.helpers import assert_rows, get_executed_plan
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, documents

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

tricky_texts = st.lists(
    st.text("''   \n\t \x1c\x85stmdrvellS7²é漢!😀́", max_size=14), max_size=5
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file()


def make_tiktoken_encoding(pattern, ranks):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / bpe.MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return make_tiktoken_encoding(SPLIT_PATTERN, ranks)


@settings(max_examples=1500, deadline=None)
@given(tricky_texts)
def test_pretokenizer_splits_match_regex(texts):
    data, offsets = to_bytes_and_offsets(pa.array(texts, pa.string()))
    pieces = binary_array(data, piece_offsets(data, offsets, class_table())).to_pylist()
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"),
    [
        (CharClass.LETTER, r"\p{L}"),
        (CharClass.NUMBER, r"\p{N}"),
        (CharClass.WHITE, r"\s"),
    ],
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encoding = make_tiktoken_encoding(
        pattern, {bytes([byte]): byte for byte in range(256)}
    )
    expected = encoding.decode(encoding.encode_ordinary(all_chars))
    assert list(map(ord, expected)) == (class_table() == kind).nonzero()[0].tolist()


@settings(deadline=None)
@given(tricky_texts | st.lists(st.text()))
def test_token_ids_match_tiktoken_and_round_trip(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_long_pieces_with_cache_overflow(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 5)
    rng, cache = random.Random(0), {}
    for length in range(1, 300, 3):
        texts = [
            "".join(rng.choices(alphabet, k=length))
            for alphabet in ("a", " ", "the", "=-", "01", "漢字é")
        ]
        assert tokenizer.encode(pa.array(texts), cache).to_pylist() == list(
            map(library.encode_ordinary, texts)
        )
        assert len(cache) <= 5 + len(texts)


def test_all_documents_match_tiktoken_without_shuffle(spark, city, library):
    expected = []
    for doc_id, text in (
        read_table(spark, city, "documents").select("doc_id", "text").collect()
    ):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    result = bpe.token_round_trip(spark, city)
    assert_rows(result, expected)
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_documents_round_trip_with_offsets(spark, tokenizer, library, rows):
    encoded = bpe.encode_texts(documents(spark, rows), tokenizer)
    assert_rows(
        bpe.decode_ids(encoded, tokenizer),
        [(row[0], (row[1] or "").encode()) for row in rows],
    )
    for _, ids, offsets in encoded.collect():
        text = library.decode_bytes(ids)
        assert [
            text[start:end] for start, end in zip(offsets, [*offsets[1:], None])
        ] == library.decode_tokens_bytes(ids)


def test_decode_treats_null_list_as_empty_and_rejects_unknown_ids(tokenizer):
    assert tokenizer.decode(pa.array([None, [0]])).to_pylist() == [b"", b"!"]
    for invalid_id in (10**6, -1, None):
        with pytest.raises(IndexError):
            tokenizer.decode(pa.array([[0, invalid_id]]))
