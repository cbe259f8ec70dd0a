"""Vectorized NumPy helpers for 64-bit word shingle hashes and LSH band keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fibonacci hashing constant: an odd integer close to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words yields one shingle, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = (
        tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    )
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that windows never cross into the next and short texts fill a window.
    padded_hashes = np.zeros(len(text_indices) + width * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(text_indices)) + width * text_indices] = word_hashes[
        encoded.indices.to_numpy()
    ]
    shingle_hashes = _combine_hashes(
        [padded_hashes[i : len(padded_hashes) - width + i] for i in range(width)]
    )

    n_words = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(n_words + width) - (n_words + width)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return [
        _distinct(shingle_hashes[start : start + n])
        for start, n in zip(starts, n_shingles)
    ]


def flatten_shingle_sets(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened 32-bit keys, a mask of non-empty sets, and those sets' start offsets."""
    sizes = np.array([len(shingles) for shingles in sets])
    keys = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return keys, sizes > 0, (np.cumsum(sizes) - sizes)[sizes > 0]


def seeded_integers(count: int, seed: int, namespace: str) -> np.ndarray:
    """Generate deterministic pseudorandom 64-bit integers.

    The values do not depend on the NumPy version, so stored signatures stay valid after upgrades.
    """
    hashes = (
        xxhash.xxh3_64_intdigest(f"{namespace} {i}".encode(), seed)
        for i in range(count)
    )
    return np.fromiter(hashes, np.uint64, count)


def bands_needed(similarity: float, band_width: int, max_miss_rate: float) -> int:
    """Return the band count that caps the false negative rate at the given ``similarity``."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    if similarity == 1:
        return 1
    return math.ceil(math.log(max_miss_rate) / math.log1p(-(similarity**band_width)))


def band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each signature band to a key, salted so equal values in different bands don't collide."""
    n_bands = signatures.shape[1] // band_width
    bands = signatures[:, : n_bands * band_width].reshape(
        len(signatures), n_bands, band_width
    )
    band_salts = np.broadcast_to(seeded_integers(n_bands, 0, "band"), bands.shape[:2])
    return _combine_hashes([band_salts, *np.moveaxis(bands, 2, 0)]).view(np.int64)


def _combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine ``parts`` element-wise into order-dependent hashes."""
    state = np.zeros(parts[0].shape, np.uint64)
    for part in parts:
        state += part
        state *= _HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
