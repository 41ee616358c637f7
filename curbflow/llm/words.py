"""Word tokenization as Spark expressions and 64-bit hash arrays. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.batches import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more item. The hash is order-sensitive."""
    return splitmix64((hashes + np.uint64(1)) * _GOLDEN_RATIO + items)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order, and the n + 1 offsets that delimit each text's words."""
    data, text_offsets = to_bytes_and_offsets(texts)
    in_word = np.concatenate(([False], ~is_space(data), [False]))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])

    # Read each word in 8-byte chunks, and hash each chunk with its distance from the end of the word.
    chunk_offsets = lengths_to_offsets((ends - starts + 7) // 8)
    word_indices = offsets_to_parent_indices(chunk_offsets)
    chunk_starts = starts[word_indices] + 8 * (
        np.arange(len(word_indices)) - chunk_offsets[word_indices]
    )
    remaining_bytes = ends[word_indices] - chunk_starts
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))[chunk_starts]
    chunks &= _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    hashes = np.add.reduceat(
        extend(remaining_bytes.astype(np.uint64), splitmix64(chunks)),
        chunk_offsets[:-1],
    )
    return hashes, np.searchsorted(starts, text_offsets)
