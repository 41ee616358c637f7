"""Byte-level BPE: encode texts to token ids and decode them, using a given merge ranks file.

Each task pre-tokenizes a batch of texts into pieces, runs BPE only on the distinct uncached pieces, and
gathers the ids by offset. No shuffle is needed. The tokenizer is broadcast; its size depends only on the
vocabulary.
"""

import base64
import heapq
import os
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.batches import (
    Batches,
    as_list,
    binary_array,
    to_bytes_and_offsets,
    list_array,
    map_batches,
    lengths_to_offsets,
    slice_by_size,
    rebatch_by_text_size,
)
from curbflow.llm.pretokenizer import class_table, piece_offsets
from curbflow.llm.words import select_texts
from curbflow.sources.dataset import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Longer pieces are rare. They are merged individually in O(n log n) and aren't cached.
SHORT_PIECE_BYTES = 64
CACHED_PIECES = 250_000

_NO_MERGE = 2**31 - 1


class Tokenizer:
    """BPE tokenizer without special tokens. In ``ranks``, a token's id is also its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._classes = class_table()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load one base64 token and rank per line. Defaults to the multilingual file in ``TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb"
        ) as lines:
            entries = filter(None, map(bytes.split, lines))
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(
        self, texts: pa.Array, cache: dict[bytes, bytes] | None = None
    ) -> pa.Array:
        """Return a list of token ids for each text. Pass ``cache`` to reuse encoded pieces across calls."""
        data, text_offsets = to_bytes_and_offsets(texts)
        offsets = piece_offsets(data, text_offsets, self._classes)
        pieces = binary_array(data, offsets).dictionary_encode()
        merged = self._packed_ids(
            as_list(pieces.dictionary), {} if cache is None else cache
        )
        packed, packed_offsets = to_bytes_and_offsets(
            pa.array(merged, pa.binary()).take(pieces.indices)
        )
        return list_array(
            packed.view(np.int32),
            packed_offsets[np.searchsorted(offsets, text_offsets)] // 4,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. A null list is treated as empty; a null or unknown id raises."""
        data, token_offsets = self._spell(ids)
        return binary_array(data, token_offsets[_list_offsets(ids)])

    def byte_offsets(self, ids: pa.Array) -> pa.Array:
        """Return each token's UTF-8 start offset, so that any span of ids can be mapped back to its text."""
        token_offsets = self._spell(ids)[1]
        offsets = _list_offsets(ids)
        text_starts = np.repeat(token_offsets[offsets[:-1]], np.diff(offsets))
        return list_array((token_offsets[:-1] - text_starts).astype(np.int32), offsets)

    def _spell(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        return to_bytes_and_offsets(tokens)

    def _packed_ids(
        self, pieces: list[bytes], cache: dict[bytes, bytes]
    ) -> list[bytes]:
        """Return the token ids of each distinct piece as packed 32-bit integers."""
        if len(cache) > CACHED_PIECES:
            cache.clear()
        unmerged = []
        for piece in pieces:
            if piece not in cache:
                if piece in self._ranks:
                    cache[piece] = np.int32(self._ranks[piece]).tobytes()
                elif len(piece) <= SHORT_PIECE_BYTES:
                    unmerged.append(piece)
        cache.update(zip(unmerged, self._merge_together(unmerged)))
        return [cache.get(piece) or self._merge_long(piece) for piece in pieces]

    def _merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """Run vectorized BPE: each step merges the lowest-rank pair of every active piece, leftmost on ties."""
        data, offsets = to_bytes_and_offsets(pa.array(pieces, pa.binary()))
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        lengths = np.diff(offsets)
        while len(lengths):
            active_ids = ids[positions]
            bounds = lengths_to_offsets(lengths)
            ranks = self._merged[
                self._pairs.get_indexer(active_ids << 32 | np.roll(active_ids, -1))
            ]
            ranks[bounds[1:] - 1] = _NO_MERGE
            best_pairs = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
                & 0xFFFFFFFF
            )
            can_merge = ranks[best_pairs] != _NO_MERGE
            left = best_pairs[can_merge]
            ids[positions[left]], ids[positions[left + 1]] = ranks[left], -1
            active_mask = np.repeat(can_merge, lengths)
            active_mask[left + 1] = False
            positions = positions[active_mask]
            lengths = lengths[can_merge] - 1
        return as_list(
            binary_array(
                ids[ids >= 0].astype(np.int32),
                4 * lengths_to_offsets(ids >= 0)[offsets],
            )
        )

    def _merge_long(self, piece: bytes) -> bytes:
        """Apply the same merges to one piece using a heap. Tokens are spans linked by start and end offset."""
        end_of = {start: start + 1 for start in range(len(piece))}
        start_of = {end: start for start, end in end_of.items()}
        merge_heap = []

        def push_candidate(split: int) -> None:
            if split in start_of and split in end_of:
                start, end = start_of[split], end_of[split]
                if piece[start:end] in self._ranks:
                    heapq.heappush(
                        merge_heap, (self._ranks[piece[start:end]], start, split, end)
                    )

        for split in range(len(piece)):
            push_candidate(split)
        while merge_heap:
            _, start, split, end = heapq.heappop(merge_heap)
            if start_of.get(split) == start and end_of.get(split) == end:
                del start_of[split], end_of[split]
                start_of[end], end_of[start] = start, end
                push_candidate(start)
                push_candidate(end)
        return np.array(
            [self._ranks[piece[start:end]] for start, end in end_of.items()], np.int32
        ).tobytes()


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    with_offsets: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize the full text of every row, including duplicates, and return ``doc_id`` and ``ids``.

    A null text has no tokens. ``offsets`` holds each token's starting byte offset in the text.
    ``decoded`` holds the bytes reconstructed from the ids alone.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    derived = {"offsets array<int>": Tokenizer.byte_offsets} if with_offsets else {}
    derived |= {"decoded binary": Tokenizer.decode} if with_decoded else {}
    fields = ["doc_id long", "ids array<int>", *derived]

    def encode(batches: Batches) -> Batches:
        cache = {}
        for batch in rebatch_by_text_size(batches):
            ids = tokenizer_bc.value.encode(batch["text"], cache)
            columns = [
                batch["doc_id"],
                ids,
                *(derive(tokenizer_bc.value, ids) for derive in derived.values()),
            ]
            yield pa.record_batch(columns, [field.split()[0] for field in fields])

    return map_batches(select_texts(docs), encode, ", ".join(fields))


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids`` with :meth:`Tokenizer.decode`, returning ``doc_id`` and ``decoded`` bytes."""
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_size(_list_offsets(batch["ids"])):
                decoded = tokenizer_bc.value.decode(batch["ids"][rows])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "decoded": decoded}
                )

    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), "ids"),
        decode,
        "doc_id long, decoded binary",
    )


def round_trip_digests() -> list[Column]:
    """Return columns for ``n_tokens`` and the SHA-256 of the comma-separated ids and of the decoded bytes."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and fingerprint both results."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_texts(
        docs, Tokenizer.from_file(), with_offsets=False, with_decoded=True
    )
    return encoded.select("doc_id", *round_trip_digests())
