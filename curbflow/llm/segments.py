"""Shingle sets and their signatures for the partition-based similarity join (Deng, Li, Wen and Feng, 2015).

Two sets of sizes a and b with Jaccard similarity t differ in at most H = (a + b)(1 - t) / (1 + t) tokens.
Hash all tokens into m segments, and assign each segment a level of 0, 1 or 2 so that the levels sum to
H + 1. Then in some segment the sets differ by less than its level: they match exactly or, at level 2,
match after one deletion. The number of segments depends on the size *band* of the smaller set.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbflow.llm.batches import (
    Batches,
    as_list,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from curbflow.llm.words import extend, hash_words

# Segments per allowed token difference within a band. The extra segments let a probe skip frequent ones.
SEGMENTS_PER_DIFFERENCE = 1.2


class BandAssignments(NamedTuple):
    """The (set, band) pairs in which a set may match a smaller set, with their segments as flattened arrays."""

    row: np.ndarray
    band: np.ndarray
    segment_offsets: np.ndarray
    keys: np.ndarray
    token_offsets: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their ``width``-word shingle sets is at least ``threshold``.

    Only ASCII letters are lowercased. A text shorter than ``width`` words is a single shingle, and a text
    with no words never matches. The public methods are the join's steps, each mapping over Arrow batches.
    """

    threshold: Fraction = Fraction(3, 4)
    width: int = 5

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word at least"
            )

    def overlap_suffices(self, overlap, size, other_size):
        """Check the Jaccard threshold using integer arithmetic. Also accepts Spark columns."""
        p, q = self.threshold.as_integer_ratio()
        return overlap * (p + q) >= (size + other_size) * p

    def describe(self, batches: Batches) -> Batches:
        """Yield each set's ``size``, ``digest`` and per-band maximum Hamming distance to a similar set."""
        p, q = self.threshold.as_integer_ratio()
        for batch, tokens, offsets in self._sets(batches):
            sizes = np.diff(offsets)
            row, band = self._bands(sizes)
            max_match_size = np.where(
                sizes[row] <= _band_upper_bound(band),
                sizes[row] * q // p,
                _band_upper_bound(band),
            )
            band_offsets = np.searchsorted(row, np.arange(len(offsets)))
            yield _take_with_columns(
                batch,
                size=sizes,
                digest=[
                    hashlib.sha256(tokens[start:end]).digest()[:16]
                    for start, end in pairwise(offsets)
                ],
                band=list_array(band, band_offsets),
                most_differing=list_array(
                    self._most_differing(sizes[row], max_match_size), band_offsets
                ),
            )

    def tokens(self, batches: Batches) -> Batches:
        """Yield each set's shingle hashes as ``keys``."""
        for batch, tokens, offsets in self._sets(batches):
            yield _take_with_columns(
                batch, keys=list_array(tokens.view(np.int64), offsets)
            )

    def filled_segments(self, batches: Batches) -> Batches:
        """Yield the ``keys`` of the non-empty segments for each set and ``band``."""
        for batch, tokens, offsets in self._sets(batches):
            assignments = self._partition(tokens, offsets)
            non_empty = np.diff(assignments.token_offsets) > 0
            keys = list_array(
                assignments.keys[non_empty].view(np.int64),
                lengths_to_offsets(non_empty)[assignments.segment_offsets],
            )
            yield _take_with_columns(
                batch, assignments.row, band=assignments.band, keys=keys
            )

    def signatures(self, batches: Batches) -> Batches:
        """Yield a signature ``key`` for each segment and for each of its single-token deletions.

        ``spare`` is the set's slack in that band: how far its level sum may fall below 2 per segment.
        ``is_blank`` flags keys with no remaining tokens.
        """
        for batch, tokens, offsets in self._sets(batches):
            assignments = self._partition(tokens, offsets)
            size = np.diff(offsets)[assignments.row]
            required_level_sum = (
                self._most_differing(
                    size, np.minimum(size, _band_upper_bound(assignments.band))
                )
                + 1
            )
            token_segment = offsets_to_parent_indices(assignments.token_offsets)
            segment = np.concatenate((np.arange(len(assignments.keys)), token_segment))
            assignment_idx = offsets_to_parent_indices(assignments.segment_offsets)[
                segment
            ]
            is_deletion = np.arange(len(segment)) >= len(assignments.keys)
            yield _take_with_columns(
                batch,
                assignments.row[assignment_idx],
                band=assignments.band[assignment_idx],
                spare=(2 * np.diff(assignments.segment_offsets) - required_level_sum)[
                    assignment_idx
                ],
                segment=segment - assignments.segment_offsets[assignment_idx],
                is_deletion=is_deletion,
                is_blank=np.diff(assignments.token_offsets)[segment] == is_deletion,
                key=np.concatenate(
                    (
                        assignments.keys,
                        assignments.keys[token_segment] - assignments.tokens,
                    )
                ).view(np.int64),
            )

    def verify(self, batches: Batches) -> Batches:
        """Check whether ``text`` and ``other_text`` are similar, comparing exact shingles rather than hashes."""
        for batch in rebatch_by_text_size(batches):
            texts = (
                as_list(batch[name].cast(pa.large_binary()))
                for name in ("text", "other_text")
            )
            pairs = zip(*(map(self._shingles, side) for side in texts))
            is_similar = [
                self.overlap_suffices(len(left & right), len(left), len(right))
                for left, right in pairs
            ]
            yield _take_with_columns(
                batch.drop_columns("other_text"), is_link=is_similar
            )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[start:] for start in range(min(self.width, len(words)))))
        )

    def _sets(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices with each text's sorted, distinct shingle hashes and their offsets."""
        for batch in rebatch_by_text_size(batches):
            word_hashes, word_offsets = hash_words(pc.ascii_lower(batch["text"]))
            lengths = np.diff(word_offsets)
            widths = np.clip(lengths, 1, self.width)
            counts = lengths - widths + 1
            shingle_starts = concat_ranges(word_offsets[:-1], counts)
            shingle_widths = np.repeat(widths, counts)
            hashes = np.zeros(len(shingle_starts), np.uint64)
            for pos in range(self.width):
                hashes = extend(
                    hashes,
                    word_hashes.take(shingle_starts + pos, mode="clip")
                    * (pos < shingle_widths),
                )

            offsets = lengths_to_offsets(counts)
            for start, end in pairwise(offsets.tolist()):
                hashes[start:end].sort()
            is_first_occurrence = np.ones(len(hashes) + 1, bool)
            is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
            is_first_occurrence[offsets] = True
            yield batch, hashes[is_first_occurrence[:-1]], lengths_to_offsets(
                is_first_occurrence
            )[offsets]

    def _most_differing(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        p, q = self.threshold.as_integer_ratio()
        return (size + other_size) * (q - p) // (q + p)

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each set's row index with every band from that of its smallest possible match up to its own."""
        p, q = self.threshold.as_integer_ratio()
        min_band, max_band = (
            np.frexp(size)[1].astype(np.int64) for size in (-(-sizes * p // q), sizes)
        )
        counts = (max_band - min_band + 1) * (sizes > 0)
        return np.repeat(np.arange(len(sizes)), counts), concat_ranges(min_band, counts)

    def _partition(self, tokens: np.ndarray, offsets: np.ndarray) -> BandAssignments:
        """Split sets into segments keyed by token sum plus a position hash, so deleting a token is a subtraction."""
        sizes = np.diff(offsets)
        row, band = self._bands(sizes)
        counts = (
            _band_upper_bound(band)
            * float(1 / self.threshold - 1)
            * SEGMENTS_PER_DIFFERENCE
        ).astype(np.int64) + 2
        segment_offsets = lengths_to_offsets(counts)

        tokens = tokens[concat_ranges(offsets[row], sizes[row])]
        segment = (tokens >> np.uint64(32)).astype(np.int64) * np.repeat(
            counts, sizes[row]
        ) >> 32
        segment += np.repeat(segment_offsets[:-1], sizes[row])
        token_offsets = lengths_to_offsets(
            np.bincount(segment, minlength=segment_offsets[-1])
        )
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens)))
        position_hashes = extend(
            np.repeat(band, counts).astype(np.uint64),
            concat_ranges(0 * counts, counts).astype(np.uint64),
        )
        return BandAssignments(
            row,
            band,
            segment_offsets,
            np.diff(prefix_sums[token_offsets]) + position_hashes,
            token_offsets,
            tokens,
        )


def _band_upper_bound(band: np.ndarray) -> np.ndarray:
    """Return the largest set size in each band. Band b contains the sizes with bit length b."""
    return (1 << band) - 1


def _take_with_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray | None = None, **columns
) -> pa.RecordBatch:
    """Select rows from ``batch`` (all by default), drop ``text`` and append ``columns``."""
    selected = (
        batch.drop_columns("text")
        if row_indices is None
        else batch.drop_columns("text").take(row_indices)
    )
    return pa.record_batch(
        {**dict(zip(selected.column_names, selected.columns)), **columns}
    )
