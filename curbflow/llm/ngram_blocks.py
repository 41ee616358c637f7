"""Array operations for n-gram scoring: chunk tokenized documents and shard their n-grams by hash.

A corpus has several n-grams for every six bytes of text, so one row per n-gram would make every shuffle
many times larger than the text. Instead, documents are grouped into *chunks*, each chunk's n-grams are
deduplicated, and those in the same shard are shuffled as a single row with an array, called a *block*.
"""

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext

from curbflow.llm.batches import (
    Batches,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from curbflow.llm.words import extend, hash_words

CHUNK_SCHEMA = "chunk long, n_words long, doc_ids array<long>, lengths array<long>, vocabulary binary, words binary"
BLOCK_SCHEMA = "shard long, chunk long, grams array<long>, counts array<int>"

# Number of leading hash bits used to range-partition hashes into shards.
SHARD_BITS = 32

_CODEC = "zstd"


def tokenize(batches: Batches, chunk_words: int) -> Batches:
    """Tokenize and group whole documents into :data:`CHUNK_SCHEMA` rows of about ``chunk_words`` words."""
    chunk_ids = count(TaskContext.get().partitionId() << 32)
    buffer, buffered_size = [], 0
    for batch in rebatch_by_text_size(batches):
        hashes, offsets = hash_words(batch["text"])
        buffer.append((batch["doc_id"].to_pylist(), np.diff(offsets), hashes))
        buffered_size += len(hashes) + len(batch)
        if buffered_size >= chunk_words:
            yield _encode_chunk(next(chunk_ids), *zip(*buffer))
            buffer, buffered_size = [], 0
    if buffer:
        yield _encode_chunk(next(chunk_ids), *zip(*buffer))


def _encode_chunk(
    chunk_id: int, doc_ids: tuple, lengths: tuple, hashes: tuple
) -> pa.RecordBatch:
    """Build a chunk row, dictionary-encoding and compressing its words to a quarter of their original size."""
    codes, vocabulary = pd.factorize(np.concatenate(hashes))
    return pa.record_batch(
        {
            "chunk": [chunk_id],
            "n_words": [len(codes)],
            "doc_ids": pa.array(
                [[doc_id for batch_ids in doc_ids for doc_id in batch_ids]],
                pa.list_(pa.int64()),
            ),
            "lengths": [np.concatenate(lengths)],
            "vocabulary": [vocabulary.tobytes()],
            "words": [pa.compress(codes.astype("<u4").tobytes(), _CODEC, asbytes=True)],
        }
    )


class Chunk(NamedTuple):
    """The concatenated word hashes of a group of documents, with each word's position in its document."""

    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray
    places: np.ndarray

    @classmethod
    def from_row(cls, batch: pa.RecordBatch | pa.Table, row_index: int) -> "Chunk":
        chunk_id, n_words, vocabulary, compressed = (
            batch[name][row_index].as_py()
            for name in ("chunk", "n_words", "vocabulary", "words")
        )
        words = np.frombuffer(vocabulary, np.uint64)[
            np.frombuffer(pa.decompress(compressed, 4 * n_words, _CODEC), "<u4")
        ]
        lengths = batch["lengths"][row_index].values.to_numpy()
        return cls(
            chunk_id,
            batch["doc_ids"][row_index].values,
            lengths,
            words,
            concat_ranges(0 * lengths, lengths),
        )

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1, 2, ..., yield a mask of words that end an n-gram within their document, and the n-gram hashes."""
        hashes = self.words
        for n in count(1):
            is_end = self.places >= n - 1
            yield is_end, hashes[is_end]
            hashes = extend(np.roll(hashes, 1), self.words)

    def documents(self) -> np.ndarray:
        """Return each word's document index within the chunk."""
        return offsets_to_parent_indices(lengths_to_offsets(self.lengths))


def explode(batches: Batches, n: int, shards: int) -> Batches:
    """Yield each chunk's distinct n-grams and their counts as :data:`BLOCK_SCHEMA` rows, in ascending hash order."""
    for chunk in (
        Chunk.from_row(batch, row_index)
        for batch in batches
        for row_index in range(len(batch))
    ):
        _, ngrams = next(islice(chunk.ngrams(), n - 1, None))
        ngrams, counts = np.unique(ngrams, return_counts=True)
        shard_ids = (ngrams >> np.uint64(64 - SHARD_BITS)).astype(
            np.int64
        ) * shards >> SHARD_BITS
        offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=shards))
        yield pa.record_batch(
            {
                "shard": shard_ids[offsets[:-1]],
                "chunk": np.full(len(offsets) - 1, chunk.number),
                "grams": list_array(ngrams.view(np.int64), offsets),
                "counts": list_array(counts.astype(np.int32), offsets),
            }
        )


def flatten_column(blocks: pa.Table, column: str) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    return blocks[column].combine_chunks().flatten().to_numpy()


def packed(counts: np.ndarray) -> bytes:
    """Compress a block's 64-bit counts. They are mostly 0, so they shrink to about a tenth of their size."""
    return pa.compress(counts.tobytes(), _CODEC, asbytes=True)


def unpack_counts(blocks: pa.Table) -> np.ndarray:
    """Decompress and concatenate the :func:`packed` ``counts`` of blocks with ``size`` n-grams each."""
    compressed_blocks = zip(blocks["counts"].to_pylist(), blocks["size"].to_pylist())
    return np.frombuffer(
        b"".join(
            pa.decompress(counts, 8 * size, _CODEC)
            for counts, size in compressed_blocks
        ),
        np.int64,
    )
