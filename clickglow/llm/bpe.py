"""Encode documents to byte-level BPE token ids and back, using the ``bpe_stream`` transducers.

Results match the ``tokenizers`` library without added special tokens, truncation or padding.
Texts are streamed in chunks, so a task needs constant memory beyond each row's input and output.
No shuffle is required.
"""

from __future__ import annotations

import json
import os
import sys
from functools import cache, cached_property
from itertools import count, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from tokenizers import Regex, normalizers

from clickglow.llm.batches import map_texts
from clickglow.llm.bpe_stream import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    compute_lookahead_bound,
)
from clickglow.llm.columns import with_struct_fields

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level BPE pre-tokenization regex, with placeholders for letters L, numbers N, whitespace S.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHUNK_SIZE = 1 << 14


def load_vocabulary(
    path: str | Path | None = None, match_special: bool = True
) -> Vocabulary:
    """Read a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    If ``match_special`` is false, special token strings are encoded as ordinary text. Raises
    ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    unicode_to_byte = _build_unicode_to_byte_map()

    def to_bytes(token: str) -> bytes:
        return bytes(map(unicode_to_byte.__getitem__, token))

    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    model = config["model"]
    ids = {
        to_bytes(token): n
        for token, n in model["vocab"].items()
        if token not in special_ids
    }
    merge_pairs = [
        tuple(map(to_bytes, pair.split(" ") if isinstance(pair, str) else pair))
        for pair in model["merges"]
    ]
    id_to_bytes = {n: token for token, n in ids.items()}
    id_to_bytes |= {n: token.encode() for token, n in special_ids.items()}
    return Vocabulary(
        spellings=[id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)],
        byte_ids=[ids[bytes([byte])] for byte in range(256)],
        merges={
            (ids[a], ids[b]): (rank, ids[a + b])
            for rank, (a, b) in enumerate(merge_pairs)
        },
        special_ids=special_ids if match_special else {},
        lookahead=compute_lookahead_bound(merge_pairs),
        word_pattern=_build_word_pattern(sys.maxunicode),
        basic_word_pattern=_build_word_pattern(0xFFFF),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``; null or empty text gives an empty array."""
    codec = _Codec(vocabulary)

    def encode_batch(texts: pa.Array) -> list[np.ndarray]:
        return [codec.encode(text) for text in texts.to_pylist()]

    return docs.withColumn(
        "token_ids", map_texts("text", encode_batch, pa.list_(pa.int32()))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    A null array gives an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = _Codec(vocabulary)

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [codec.decode(ids.values.to_numpy()) for ids in id_lists], pa.string()
        )

    ids = coalesce(array_compact("token_ids"), array())
    return df.withColumn("decoded", decode_batch(ids))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """``encode`` and ``decode`` in one pass, adding ``n_tokens``, ``token_ids`` and ``decoded``.

    With ``packed``, the ids are one binary value of little-endian unsigned 32-bit integers, the
    format that training data loaders read.
    """
    codec = _Codec(vocabulary)

    def round_trip_batch(texts: pa.Array) -> list[tuple]:
        encoded = map(codec.encode, texts.to_pylist())
        return [
            (len(ids), ids.tobytes() if packed else ids, codec.decode(ids))
            for ids in encoded
        ]

    id_type = pa.binary() if packed else pa.list_(pa.int32())
    return_type = pa.struct(
        {"n_tokens": pa.int64(), "token_ids": id_type, "decoded": pa.string()}
    )
    return with_struct_fields(docs, map_texts("text", round_trip_batch, return_type))


class _Codec:
    """Encodes and decodes whole values with transducers that are built lazily in each task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    @cached_property
    def _encoder(self) -> StreamEncoder:
        return StreamEncoder(self._vocabulary)

    @cached_property
    def _decoder(self) -> StreamDecoder:
        return StreamDecoder(self._vocabulary)

    def encode(self, text: str) -> np.ndarray:
        tail_start = len(text) - len(text) % _CHUNK_SIZE
        parts = [
            self._encoder.feed(text[i : i + _CHUNK_SIZE])
            for i in range(0, tail_start, _CHUNK_SIZE)
        ]
        return np.frombuffer(
            b"".join([*parts, self._encoder.finish(text[tail_start:])]), "<i4"
        )

    def decode(self, ids: np.ndarray) -> str:
        chunks = (
            ids[i : i + _CHUNK_SIZE].tolist() for i in range(0, len(ids), _CHUNK_SIZE)
        )
        return "".join([*map(self._decoder.feed, chunks), self._decoder.finish()])


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    )


def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Vocabulary files store visible bytes as themselves and the rest as code points from U+0100.
    """
    extra_code_points = count(256)
    return {
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(extra_code_points)
        ): byte
        for byte in range(256)
    }


def _build_word_pattern(max_code_point: int) -> str:
    def expand_class(character_class: str) -> str:
        ranges = (
            run
            for run in _code_point_ranges(character_class)
            if run[1] <= max_code_point
        )
        return "".join(rf"\U{first:08x}-\U{last:08x}" for first, last in ranges)

    return _WORD_PATTERN_TEMPLATE.format(
        L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
    )


@cache
def _code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges of a regex character class.

    Matching uses ``tokenizers``, whose Unicode version may differ from Python's.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    members = normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
        all_chars
    )
    runs = groupby(enumerate(map(ord, members)), key=lambda entry: entry[1] - entry[0])
    return [(run[0][1], run[-1][1]) for run in (list(entries) for _, entries in runs)]
