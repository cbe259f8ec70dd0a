"""MinHash fingerprints: compact, storable signatures for estimating text similarity.

A fingerprint holds the minimum hash of a text's word shingles under each of many hash functions
from the universal multiply-add-shift family. The probability that two fingerprints match at a
given position equals the Jaccard similarity of the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    lit,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from clickglow.llm.batches import map_several_texts, map_texts
from clickglow.llm.linking import link_documents
from clickglow.llm.shingles import (
    band_keys,
    bands_needed,
    flatten_shingle_sets,
    seeded_integers,
    shingle_sets,
)


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Fingerprints are comparable only if their configurations match."""

    permutations: int = 128
    shingle_words: int = 5
    seed: int = 0

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of 32-bit min hashes per set. Empty sets get the uint32 max throughout."""
        keys, non_empty, offsets = flatten_shingle_sets(sets)
        keys = keys.astype(np.uint64)
        factors = seeded_integers(self.permutations, self.seed, "factor")
        shifts = seeded_integers(self.permutations, self.seed, "shift")
        minima = np.empty((self.permutations, len(offsets)), np.uint64)
        hashed = np.empty_like(keys)
        for min_hashes, factor, shift in zip(minima, factors, shifts):
            np.multiply(keys, factor, out=hashed)
            hashed += shift
            np.minimum.reduceat(hashed, offsets, out=min_hashes)
        signatures = np.full((len(sets), self.permutations), 2**32 - 1, np.uint32)
        signatures[non_empty] = minima.T >> np.uint64(32)
        return signatures

    def of(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as an array of integers.

        Null, empty and blank texts share one fingerprint, which is distinct from all others.
        """
        return map_texts(text, self._fingerprints, pa.list_(pa.int32()))

    def of_each(self, *texts: Column | str) -> Column:
        """Return an array with one fingerprint per column in ``texts``, computed in one pass."""
        return map_several_texts(texts, self._fingerprints, pa.list_(pa.int32()))

    def _fingerprints(self, texts: pa.Array) -> list[np.ndarray]:
        return list(
            self.signatures(shingle_sets(texts, self.shingle_words)).view(np.int32)
        )


def add_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle."""
    return docs.withColumn("fingerprint", minhash.of("text"))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two fingerprints match."""
    matches = zip_with(left, right, lambda a, b: a == b)
    return size(array_remove(matches, False)) / size(left)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per position."""
    digits = transform(fingerprint, lambda x: F.right(lpad(F.hex(x), 16, "0"), lit(8)))
    return lower(array_join(digits, ""))


def match_fingerprints(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    min_jaccard: float = 0.8,
    max_miss: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``class_id``, the minimum id among near-duplicates.

    Fingerprints are split into the widest LSH bands whose false negative rate at ``min_jaccard``
    is at most ``max_miss``. Joining on the bands yields candidates, which are linked only if the
    Jaccard similarity of their full shingle sets meets the threshold. Texts that are null or have
    no words never match, duplicate rows are preserved, and other columns are ignored.
    """

    def fits_signature(width: int) -> bool:
        return (
            width * bands_needed(min_jaccard, width, max_miss) <= minhash.permutations
        )

    band_width = max(takewhile(fits_signature, count(1)), default=0)
    if not band_width:
        raise ValueError(
            "the fingerprints are too short for that similarity and miss rate"
        )

    def compute_bands(sets: list[np.ndarray]) -> np.ndarray:
        return band_keys(minhash.signatures(sets), band_width)

    components = link_documents(docs, compute_bands, minhash.shingle_words, min_jaccard)
    return components.select(
        "doc_id", "n_shingles", col("component_id").alias("class_id")
    )
