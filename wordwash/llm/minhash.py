"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022), inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wordwash.llm.ragged import lengths_to_offsets, concat_ranges

# Shingle hashes are folded into this many values before they are permuted.
UNIVERSE = 1 << 20

_SHINGLES_PER_GATHER = 1024
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class CirculantMinHash:
    """Makes all coordinates of a signature from two permutations of the universe.

    The first one scatters a set. Coordinate ``k`` is the least value that the second one, shifted
    circularly by ``k``, takes on the scattered set. The values of one shingle under all shifts lie
    side by side in memory, so they cost one copy rather than one hash each.
    """

    def __init__(self, coordinates: int, seed: int, universe: int = UNIVERSE):
        random = np.random.default_rng(seed)
        self.scatter = random.permutation(universe).astype(np.int32)
        self.shifted = random.permutation(universe).astype(np.int32)
        self._coordinates = coordinates

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row per set; that of an empty set is the size of the universe throughout."""
        universe = len(self.shifted)
        circle = np.resize(self.shifted, universe + self._coordinates - 1)
        shifts = np.lib.stride_tricks.sliding_window_view(circle, self._coordinates)
        signatures = np.full((len(sets), self._coordinates), universe, np.int32)
        for least, shingles in zip(signatures, sets):
            places = self.scatter[shingles % universe]
            for start in range(0, len(places), _SHINGLES_PER_GATHER):
                values = shifts[places[start : start + _SHINGLES_PER_GATHER]]
                np.minimum(least, values.min(axis=0), out=least)
        return signatures


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; different bands get different keys."""
    keys = np.tile(
        _mix_hashes(np.arange(1, bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    rows = signatures.shape[1] // bands
    for row in range(rows):
        keys = _mix_hashes(keys ^ signatures[:, row::rows].astype(np.uint64))
    return keys.view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's runs of ``width`` words.

    Words end at ASCII white space, and A-Z is lower-cased. Fewer words make one shingle.
    """
    # The copy makes the offsets start at 0; Arrow's ascii_lower garbles texts otherwise.
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(pa.concat_arrays([texts])))
    is_word = pc.not_equal(pieces.flatten(), "")
    words = pieces.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    counts = np.bincount(
        pieces.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )

    # Blanks after each text fill up the only shingle of a short one.
    starts = lengths_to_offsets(counts + width)
    spaced = np.zeros(starts[-1], np.uint64)
    spaced[concat_ranges(starts[:-1], counts)] = hashes[words.indices.to_numpy()]
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    firsts = concat_ranges(starts[:-1], sizes)
    shingles = np.zeros(len(firsts), np.uint64)
    for step in range(width):
        shingles = _mix_hashes(shingles ^ spaced[step:][firsts])
    return list(
        _deduplicate_segments(shingles.view(np.int64), lengths_to_offsets(sizes))
    )


def _deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        part = np.sort(values[start:end])
        is_new = np.ones(len(part), bool)
        is_new[1:] = part[1:] != part[:-1]
        yield part[is_new]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(32))
