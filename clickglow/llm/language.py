"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary built from passages in that language. A text
is compressed with every dictionary, and the smallest output determines its language. If the
runner-up is nearly as small, no dictionary is a clear match and the prediction is rejected. Case,
digits and ASCII punctuation carry no language signal and are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    regexp_extract_all,
    xxhash64,
)

from clickglow.llm.batches import map_texts
from clickglow.llm.columns import whole_text, with_struct_fields
from clickglow.plans.groups import ordered_list, top_k

UNDETERMINED = "und"

# Every task holds all dictionaries in memory, so the number of distinct labels is capped.
MAX_LANGUAGES = 256

_PASSAGE_CHARS = 256
# Compress in blocks; otherwise a long text would match itself rather than the dictionary.
_BLOCK_BYTES = 8192
# zstandard stores very short inputs uncompressed. Padding makes it compress them.
_PADDING = b" " + bytes(64)
# Allow short matches, and size the tables to cover an entire dictionary.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 3,
    "window_log": 21,
    "hash_log": 19,
    "chain_log": 19,
}
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# This many extra bytes of compressed output make a language e times less likely.
_BYTES_PER_NAT = 1.5

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "margin": pa.float64(),
        "rejected": pa.bool_(),
    }
)


def build_dictionaries(
    labelled_docs: DataFrame, max_examples: int = 1000, max_passages: int = 1000
) -> dict[str, bytes]:
    """Build a compression dictionary per language from documents (``doc_id``, ``text``, ``lang``).

    For each language, up to ``max_examples`` documents are sampled by hash and split into
    256-character passages. Up to ``max_passages`` distinct passages form the dictionary. The most
    frequent language comes first. Rows with a null language or no letters are ignored.
    """
    valid_docs = labelled_docs.select("doc_id", "lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed = valid_docs.withColumn("draw", xxhash64("doc_id", "text") / 2.0**64)
    # Pre-filter to twice the required sample, so only a few documents per language are shuffled.
    cutoff = F.min("draw") + 2 * max_examples / approx_count_distinct("draw")
    lang_stats = hashed.groupBy("lang").agg(
        cutoff.alias("reach"), count("*").alias("n")
    )
    cutoffs = dict(
        lang_stats.orderBy(desc("n"), "lang").drop("n").take(MAX_LANGUAGES + 1)
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not cutoffs:
        return {}

    cutoff_by_lang = map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))
    candidates = hashed.filter(col("draw") <= cutoff_by_lang[col("lang")]).distinct()
    chunks = regexp_extract_all(whole_text(), lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages = (
        top_k(candidates, ["lang"], [col("draw")], max_examples)
        .select("lang", explode(chunks).alias("passage"))
        .distinct()
    )
    contents = (
        top_k(passages, ["lang"], [xxhash64("passage")], max_passages)
        .groupBy("lang")
        .agg(array_join(ordered_list("rank", col("passage")), " "))
    )
    content_by_lang = dict(contents.collect())
    return {lang: _normalize_text(content_by_lang[lang]) for lang in cutoffs}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``margin`` and ``rejected``, based only on the full ``text``.

    ``lang_pred`` is the language with the smallest compressed size; ties go to the first entry in
    ``dictionaries``. ``score`` is the confidence, from 0 to 1. ``margin`` is the fraction of bytes
    saved relative to the runner-up, or to an empty dictionary if there is only one language. A
    margin below ``min_margin`` sets ``rejected``. If a text is null or has no letters, or there are
    no dictionaries, the result is ``und`` with score 0 and is rejected. No shuffle is required.
    """
    classifier = _Classifier(dictionaries, min_margin)
    return with_struct_fields(
        docs, map_texts("text", classifier.classify, _PREDICTION_TYPE)
    )


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self._languages = list(dictionaries)
        self._contents = list(dictionaries.values())
        if len(self._contents) == 1:
            self._contents.append(b"")
        self._min_margin = min_margin

    def classify(self, texts: pa.Array) -> list[tuple]:
        return [self._verdict(text) for text in texts.to_pylist()]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        compressors = []
        params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
        for content in self._contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(zstandard.ZstdCompressor(dict_data=dictionary))
        return compressors

    def _verdict(self, text: str) -> tuple[str, float, float, bool]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        data = _normalize_text(text)
        blocks = [
            data[i : i + _BLOCK_BYTES] + _PADDING
            for i in range(0, len(data), _BLOCK_BYTES)
        ]
        sizes = np.array(
            [sum(map(len, map(cctx.compress, blocks))) for cctx in self._compressors]
        )
        best = int(sizes[: len(self._languages)].argmin())
        margin = max(0.0, float(1 - sizes[best] / np.delete(sizes, best).min()))
        odds = np.exp((sizes.min() - sizes) / _BYTES_PER_NAT)
        return (
            self._languages[best],
            odds[best] / odds.sum(),
            margin,
            margin < self._min_margin,
        )


def _normalize_text(text: str) -> bytes:
    """Return the lowercased words of the text as bytes, each preceded by a single space."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()]
    )
