"""Binary codes whose Hamming distance approximates inner product ranking, and an index for radius search."""

from dataclasses import dataclass

import numpy as np

from landfall.llm.texts import sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class CodeBook:
    """Encodes vectors as their sign bits after a learned ``rotation``.

    Indexed vectors are centred on ``mean`` and lifted onto a sphere of the given ``radius`` with an extra
    dimension, which is 0 for queries. A larger inner product then means a smaller angle, regardless of norm
    (Neyshabur and Srebro, ICML 2015).
    """

    mean: np.ndarray
    radius: float
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_bits: int, seed: int = 0, iterations: int = 25
    ) -> "CodeBook":
        """Learn the rotation by iterative quantization (Gong and Lazebnik, CVPR 2011)."""
        if num_bits < 64 or num_bits % 64:
            raise ValueError("a code must have a multiple of 64 bits")
        mean = sample.mean(0)
        radius = float(np.linalg.norm(sample - mean, axis=1).max()) or 1.0
        lifted = _lift_to_unit_sphere(sample, mean, radius)
        principal_axes = np.linalg.eigh(lifted.T @ lifted).eigenvectors[:, -num_bits:]
        projected = lifted @ principal_axes
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(principal_axes.shape[1], num_bits))
        )
        for _ in range(iterations):
            rotation = _nearest_rotation(
                projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
            )
        return cls(mean, radius, principal_axes @ rotation)

    def row_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors for indexing, each as a row of 64-bit words."""
        return _pack_sign_bits(
            _lift_to_unit_sphere(vectors, self.mean, self.radius) @ self.rotation
        )

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode query vectors."""
        return _pack_sign_bits(vectors @ self.rotation[:-1])


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of bits that differ between codes."""
    word_indices = range(left.shape[-1])
    return sum(
        np.bitwise_count(left[..., i] ^ right[..., i]).astype(np.int32)
        for i in word_indices
    )


class MultiIndexHash:
    """An index that splits codes into substrings, with one hash table for each (Norouzi et al., CVPR 2012).

    Two codes that differ in ``r`` bits differ in at most ``r // m`` bits in one of their ``m`` substrings,
    so probing each table to that distance is guaranteed to find every code within the radius.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        # The index performs best when a substring has about as many possible values as there are codes.
        self._substring = np.dtype(np.uint16 if len(codes) >= 2**15 else np.uint8)
        values = np.arange(256**self._substring.itemsize)
        self._flips = values[np.argsort(np.bitwise_count(values), kind="stable")]
        self._flips_within = sizes_to_offsets(np.bincount(np.bitwise_count(values)))
        substrings = codes.view(self._substring)
        self._tables = substrings.shape[1]
        buckets = (substrings + len(values) * np.arange(self._tables)).ravel()
        self._members = np.argsort(buckets, kind="stable") // self._tables
        self._sizes = np.bincount(buckets, minlength=self._tables * len(values))
        self._starts = sizes_to_offsets(self._sizes)

    def within(self, query_code: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes at a Hamming distance of at most ``radius`` from ``query_code``."""
        table_ids = np.arange(self._tables)
        # The sum of (probe radius + 1) over all tables is radius + 1, so a code no table finds is out of range.
        probe_radii = np.minimum(
            (radius - table_ids) // self._tables, 8 * self._substring.itemsize
        )
        probe_counts = self._flips_within[probe_radii + 1]
        query_buckets = query_code.view(self._substring) + len(self._flips) * table_ids
        buckets = (
            np.repeat(query_buckets, probe_counts)
            ^ self._flips[concat_ranges(np.zeros_like(probe_counts), probe_counts)]
        )
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._members[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distance(self._codes.take(candidates, 0), query_code) <= radius
        ]


def _lift_to_unit_sphere(
    vectors: np.ndarray, mean: np.ndarray, radius: float
) -> np.ndarray:
    scaled = (vectors - mean) / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    return np.packbits(projections > 0, axis=1).view(np.uint64)
