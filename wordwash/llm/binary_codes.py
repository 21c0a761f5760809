"""Learned 64-bit vector quantization and search within one cell of a multi-index hash table."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from wordwash.llm.ragged import lengths_to_offsets, concat_ranges
from wordwash.models.kernels import unit_rows

TABLES = 4
SUBSTRING_BITS = 16
CODE_BITS = TABLES * SUBSTRING_BITS

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encode vectors as binary codes whose Hamming distance falls as the inner product rises.

    An extra coordinate gives all indexed vectors the maximum norm (``longest``), which reduces
    maximum inner product search to angular search (Neyshabur and Srebro, 2015). The bits are the
    signs after a rotation learned by iterative quantization (Gong and Lazebnik, 2011).
    """

    longest: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, seed: int) -> Self:
        """Fit the quantizer by alternately optimizing the binary codes and the rotation."""
        augmented_dim = sample.shape[1] + 1
        random_matrix = np.random.default_rng(seed).standard_normal(
            (augmented_dim, CODE_BITS)
        )
        quantizer = cls(
            max_norm, np.zeros(augmented_dim), _nearest_rotation(random_matrix)
        )
        points = quantizer._lifted(sample)
        centre = points.mean(axis=0)
        rotation = quantizer.rotation
        points -= centre
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_rotation(points.T @ np.sign(points @ rotation))
        return replace(quantizer, centre=centre, rotation=rotation)

    def item_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors for indexing."""
        return self._codes(self._lifted(vectors))

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode query vectors; only their direction matters."""
        return self._codes(np.pad(unit_rows(vectors), ((0, 0), (0, 1))))

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _codes(self, points: np.ndarray) -> np.ndarray:
        bits = (points - self.centre) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.int64).ravel()


def table_radii(radius: int) -> list[int]:
    """Return per-table probe radii that cover every code within ``radius``; -1 skips a table.

    By the pigeonhole principle, a code that exceeds the probe radius in every substring differs in
    more than ``radius`` bits (Norouzi, Punjani and Fleet, 2012).
    """
    return [(radius - table) // TABLES for table in range(TABLES)]


def bit_flip_masks(num_bits: int, radius: int) -> np.ndarray:
    """Return all masks of width ``num_bits`` with at most ``radius`` bits set."""
    masks = np.arange(1 << num_bits)
    return masks[hamming_distance(masks, 0) <= radius]


def hamming_distance(codes: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Compute Hamming distances between 64-bit codes."""
    return np.bitwise_count((codes ^ other).view(np.uint64)).astype(np.int8)


def code_substring(codes, table: int):
    """Extract the substring of each code that serves as its key in ``table``."""
    return (codes >> (table * SUBSTRING_BITS)) & ((1 << SUBSTRING_BITS) - 1)


class IndexCell:
    """An index of the codes whose substrings for ``table`` share the first ``prefix_bits`` bits."""

    def __init__(self, codes: np.ndarray, table: int, prefix_bits: int, radius: int):
        self._table = table
        self._radius = radius
        self._radii = table_radii(radius)
        self._slot_bits = SUBSTRING_BITS - prefix_bits
        prefixes, slots = np.divmod(code_substring(codes, table), 1 << self._slot_bits)
        self._prefix = int(prefixes[0])
        self._rows = np.argsort(slots, kind="stable")
        self._codes = codes[self._rows]
        self._sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._starts, self._is_used = lengths_to_offsets(self._sizes), self._sizes > 0
        self._flips = [
            bit_flip_masks(self._slot_bits, slot_radius)
            for slot_radius in range(self._radii[table] + 1)
        ]

    def probe(self, query_code: int) -> np.ndarray:
        """Return indices of rows within the radius of ``query_code`` that no earlier table finds."""
        prefix, slot = divmod(
            code_substring(query_code, self._table), 1 << self._slot_bits
        )
        slots = (
            slot
            ^ self._flips[
                self._radii[self._table] - (prefix ^ self._prefix).bit_count()
            ]
        )
        slots = slots[self._is_used[slots]]
        candidates = concat_ranges(self._starts[slots], self._sizes[slots])
        candidates = candidates[
            hamming_distance(self._codes[candidates], query_code) <= self._radius
        ]
        for table in range(self._table):
            distances = hamming_distance(
                code_substring(self._codes[candidates], table),
                code_substring(query_code, table),
            )
            candidates = candidates[distances > self._radii[table]]
        return self._rows[candidates]


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
