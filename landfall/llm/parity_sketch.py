"""Parity sketches of word shingle sets, used to bound Jaccard similarity.

Each shingle flips the bit selected by its hash. Shingles that two sets share flip the same bits, so the
Hamming distance of two sketches is at most the size of the sets' symmetric difference. For similar sets
that difference is at most ``d``. This bound is used in two ways:

- Sketches folded to a few bits per shingle prune most pairs without comparing the sets.
- When split into more than ``d`` parts, the sketches of similar sets differ in at most ``d`` parts
  (pigeonhole principle). Each part is identified by a *key* derived from the XOR of its hashes.

Sketches are comparable only if they are split the same way, and the number of parts must scale with set
size. Sizes are therefore bucketed into *bands* between consecutive powers of two. A pair is compared in
the band of its smaller set, and a set has a sketch for every band in which it could match.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from landfall.llm.texts import (
    GOLDEN_RATIO_64,
    NOT_SPACE,
    Texts,
    WindowHasher,
    balanced_slices,
    sizes_to_group_ids,
    concat_ranges,
    mix64,
    sorted_distinct,
)

# The low bits of a key are zero, so that the key and its sketch's block offset can be packed into 64 bits.
FREE_KEY_BITS = 16
FOLDED_BITS_PER_SHINGLE = 8
# Parts per allowed difference in a band. The extra parts let a sketch drop its most frequent keys.
PARTS_PER_DIFFERENCE = 1.25


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard index of their ``width``-word shingles is ``percent`` / 100 or more."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word at least, and percent must be above 0 and at most 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles.

        A text with at least one word but fewer than ``width`` forms a single shingle.
        """
        for row_slice in balanced_slices(texts):
            batch = Texts.lower_case_ascii(texts[row_slice])
            words = batch.runs(batch.marks(NOT_SPACE))
            lengths = np.minimum(words.counts, self.width)
            counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
            hashes = WindowHasher(words)(
                concat_ranges(words.edges[:-1], counts), np.repeat(lengths, counts)
            )
            yield from map(sorted_distinct, np.split(hashes, np.cumsum(counts)[:-1]))

    def allows(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets with this symmetric difference and sum of sizes meet the similarity threshold."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def sketches(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """For each band of a non-empty set, yield its keys and the number that prefix filtering may drop.

        Under any global key order, two similar sets still share a key after each drops that number of
        trailing keys. Empty parts carry no information about a set, so they rank last and get a key
        only when there are too few non-empty parts.
        """
        size, slack = len(shingles), 100 - self.percent
        min_match_size = -(-size * self.percent // 100)
        for band in range(
            (min_match_size - 1).bit_length(), (size - 1).bit_length() + 1
        ):
            band_max = 2**band
            max_difference = (
                size * slack // self.percent
                if size <= band_max
                else (size + band_max) * slack // (200 - slack)
            )
            parts = np.zeros(
                int(PARTS_PER_DIFFERENCE * band_max * slack / self.percent) + 1,
                np.uint64,
            )
            np.bitwise_xor.at(
                parts,
                ((shingles >> 32) * np.uint64(len(parts)) >> 32).view(np.int64),
                shingles,
            )
            part_indices = np.flatnonzero(parts)
            if len(part_indices) <= max_difference:
                part_indices = np.append(
                    part_indices,
                    np.flatnonzero(parts == 0)[
                        : max_difference + 1 - len(part_indices)
                    ],
                )
            keys = mix64(
                parts[part_indices]
                + (part_indices * 64 + band + 1).astype(np.uint64) * GOLDEN_RATIO_64
            )
            yield keys << FREE_KEY_BITS, len(keys) - max_difference - 1

    def links(
        self, sets: Sequence[np.ndarray], groups: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(i, j, jaccard)`` for the similar pairs of ``sets`` that belong to different ``groups``.

        Args:
            spanning: Merge the two groups after each match, so that only the edges of a spanning forest
                are yielded. A thousand near-duplicates then cost about a thousand comparisons.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        groups = groups.copy()
        folded = _build_folded_sketches(sets, sizes)
        for i in np.flatnonzero(sizes[:-1]).tolist():
            candidates = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
            distances = np.bitwise_count(folded[candidates] ^ folded[i]).sum(
                1, dtype=np.int64
            )
            lower_bounds = np.maximum(distances, np.abs(sizes[candidates] - sizes[i]))
            for j in candidates[
                self.allows(lower_bounds, sizes[candidates] + sizes[i])
            ].tolist():
                if groups[j] != groups[i] and (
                    jaccard := self._verify(sets[i], sets[j])
                ):
                    yield i, j, jaccard
                    if spanning:
                        groups[groups == groups[j]] = groups[i]

    def _verify(self, left: np.ndarray, right: np.ndarray) -> float | None:
        total_size = len(left) + len(right)
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return (
            overlap / (total_size - overlap)
            if self.allows(total_size - 2 * overlap, total_size)
            else None
        )


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 16-byte digest for detecting identical shingle sets."""
    return hashlib.sha256(shingles).digest()[:16]


def _build_folded_sketches(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    n_words = int(FOLDED_BITS_PER_SHINGLE * sizes.mean()) // 64 + 1
    hashes = np.concatenate(sets)
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    word_indices = sizes_to_group_ids(sizes) * n_words + (
        (hashes >> 32) * np.uint64(n_words) >> 32
    ).view(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches.reshape(len(sets), n_words)
