"""Word shingle sets stored as sorted hash arrays, and their signatures for similarity joins."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderloom.llm.batches import lengths_to_offsets

# Mask for the low bits of a partition signature, which store its size band.
BAND_MASK = 63
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_EXTRA_PARTS = 8


def iter_shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with too few words produces a single shingle, and a null or blank text produces none.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()].tolist()
    words = tokens.filter(is_word).cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    hashes = hashes[words.indices.to_numpy()]
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(words_per_shingle)],
        np.uint64,
    )
    for start, end in zip(offsets, offsets[1:]):
        if start == end:
            yield hashes[:0]
            continue
        shingles = np.sort(np.correlate(hashes[start:end], multipliers[: end - start]))
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def intersection_sizes(query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted, non-empty ``query`` set with each candidate."""
    probes = np.concatenate([query[:0], *candidates])
    is_match = query.take(np.searchsorted(query, probes), mode="clip") == probes
    return np.diff(
        lengths_to_offsets(is_match)[lengths_to_offsets(list(map(len, candidates)))]
    )


def bitmap_word_count(band: int) -> int:
    """Return the number of 64-bit words in a band's bitmaps, at two to four bits per shingle."""
    return max(1, 2 ** (band + 1) // 64)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference size.
    """
    n_bits = 64 * bitmap_word_count(len(shingles).bit_length())
    bit_indices = (shingles >> np.uint64(8)).astype(np.int64) & (n_bits - 1)
    return np.packbits(np.bincount(bit_indices, minlength=n_bits) & 1).tobytes()


@dataclass(frozen=True)
class SizeBands:
    """Signature scheme for a Jaccard ``threshold``, with sets banded by their size's bit length.

    A pair belongs to the band of its smaller set. Within a band, all sets are partitioned by the
    same hash ranges. A shingle present in only one of two sets changes one partition, so similar
    sets match exactly on all remaining partitions (Arasu, Ganti and Kaushik, "Efficient Exact
    Set-Similarity Joins").
    """

    threshold: Fraction

    def is_similar(self, intersection_size, first_size, second_size):
        """Check exactly whether Jaccard similarity meets the threshold, for scalars or arrays."""
        union_size = first_size + second_size - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def agreements(self, band: int) -> int:
        """Return the number of signatures in ``band`` that similar sets are guaranteed to share."""
        return 3 + self._differences(2**band - 1) // 8

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Hash a set's largest partitions for each band in which it could have a match."""
        size = len(shingles)
        min_band = math.ceil(self.threshold * size).bit_length()
        prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(shingles))
        band_signatures = []
        for band in range(min_band, size.bit_length() + 1):
            max_size = 2**band - 1
            min_matches = self.agreements(band)
            n_parts = self._differences(max_size) + min_matches + _EXTRA_PARTS
            part_ids = np.arange(n_parts, dtype=np.uint64)
            offsets = np.append(
                np.searchsorted(shingles, part_ids * np.uint64(2**64 // n_parts)), size
            )
            part_hashes = (
                prefix_xor[offsets[1:]] ^ prefix_xor[offsets[:-1]]
            ) + part_ids * _GOLDEN_RATIO_64
            largest_first = np.argsort(offsets[:-1] - offsets[1:], kind="stable")
            selected = part_hashes[
                largest_first[: self._differences(min(size, max_size)) + min_matches]
            ]
            band_signatures.append(selected.view(np.int64) & ~BAND_MASK | band)
        return np.concatenate(band_signatures)

    def _differences(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of ``size`` and a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator
