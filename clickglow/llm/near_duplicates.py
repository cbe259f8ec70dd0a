"""Near-duplicate removal by min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity").

Under a random permutation, the probability that two sets have the same maximum equals their Jaccard
similarity, just as for the minimum. Keeping both yields a signature with half the hashing cost of
MinHash. The two values are sampled without replacement, so the variance is also slightly lower.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from clickglow.llm.columns import make_temp_column_names
from clickglow.llm.linking import link_documents, text_key
from clickglow.llm.shingles import (
    band_keys,
    bands_needed,
    flatten_shingle_sets,
    seeded_integers,
)

_PERMUTATIONS_PER_BAND = 3


def min_max_signatures(
    sets: Sequence[np.ndarray], permutations: int, seed: int = 0
) -> np.ndarray:
    """Return one row per set with its min and max hash per permutation. Empty sets get zeros."""
    keys, non_empty, offsets = flatten_shingle_sets(sets)
    factors = seeded_integers(permutations, seed, "factor").astype(np.uint32) | 1
    shifts = seeded_integers(permutations, seed, "shift").astype(np.uint32)
    extrema = np.empty((permutations, 2, len(offsets)), np.uint32)
    permuted = np.empty_like(keys)
    for (min_hashes, max_hashes), factor, shift in zip(extrema, factors, shifts):
        np.multiply(keys, factor, out=permuted)
        permuted += shift
        np.minimum.reduceat(permuted, offsets, out=min_hashes)
        np.maximum.reduceat(permuted, offsets, out=max_hashes)
    signatures = np.zeros((len(sets), 2 * permutations), np.uint32)
    signatures[non_empty] = extrema.reshape(2 * permutations, len(offsets)).T
    return signatures


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_jaccard: float = 0.8,
    max_miss: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``min_jaccard``. Every link is verified on the full sets. The number of bands is chosen so that
    the false negative rate is ``max_miss`` at the threshold, and much lower for more similar pairs.
    ``component_id`` is the minimum id in the connected component; rows with that id are ``kept``.

    Texts that are null or have no words are never linked. Rows that share an id are each matched on
    their own text, and a null id is kept only if its group has no other id. Other columns are
    ignored.
    """
    band_width = 2 * _PERMUTATIONS_PER_BAND
    permutations = _PERMUTATIONS_PER_BAND * bands_needed(
        min_jaccard, band_width, max_miss
    )

    def compute_bands(sets: list[np.ndarray]) -> np.ndarray:
        return band_keys(min_max_signatures(sets, permutations), band_width)

    groups = link_documents(docs, compute_bands, shingle_words, min_jaccard)
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_jaccard: float = 0.8,
    max_miss: float = 1e-6,
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, deduplicated by id and text."""
    (key_col,) = make_temp_column_names(docs, "key")
    groups = group_near_duplicates(docs, shingle_words, min_jaccard, max_miss)
    canonical_keys = groups.filter("kept").select(
        struct("doc_id", "text_key").alias(key_col)
    )
    keyed = docs.withColumn(key_col, struct("doc_id", text_key().alias("text_key")))
    return (
        keyed.join(canonical_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
