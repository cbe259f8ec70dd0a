"""Tests comparing the streaming BPE encoder and decoder with the tokenizers library."""

import hashlib
import os
import random
import struct
import sys
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickglow.llm import bpe, jobs
from clickglow.llm.bpe_stream import (
    StreamDecoder,
    StreamEncoder,
    compute_lookahead_bound,
)
from tests.llm import corpus
from tests.support import assert_same_rows

FRAGMENTS = [
    "'",
    "r",
    "e",
    "l",
    "s",
    " ",
    "\n",
    " ",
    "7",
    "!",
    "é",
    "🙂",
    "𝒜",
    "the",
    "\x1c",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    " " * 60,
    "ab" * 40,
    "'" * 55,
    "0" * 70,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    fragments=st.lists(st.sampled_from(FRAGMENTS), max_size=25), size=st.integers(1, 70)
)
def test_token_ids_are_independent_of_chunk_size(vocabulary, library, fragments, size):
    text = "".join(fragments)
    encoder = StreamEncoder(vocabulary)
    encoded_chunks = [
        encoder.feed(text[start : start + size]) for start in range(0, len(text), size)
    ]
    assert b"".join(encoded_chunks) + encoder.finish() == packed(
        encode_with_reference(library, text)
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "0123456789", "-=*", " \n", "日本語"]
)
def test_encodes_long_word_in_constant_memory(vocabulary, library, alphabet):
    text = "".join(random.Random(3).choices(alphabet, k=12_000))
    encoder, output = StreamEncoder(vocabulary), b""
    for start in range(0, len(text), 97):
        output += encoder.feed(text[start : start + 97])
        assert encoder.held_back < 6 * vocabulary.lookahead
    assert output + encoder.finish() == packed(encode_with_reference(library, text))


def test_lookahead_bound_accounts_for_merge_chains():
    # Merging "cd" first prevents the "bc" merge, which leaves "b" available for "ab".
    assert compute_lookahead_bound([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3
    assert compute_lookahead_bound([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]) == 1
    with pytest.raises(ValueError, match="out of order"):
        compute_lookahead_bound([(b"ab", b"c"), (b"a", b"b")])


def test_tokens_before_lookahead_are_stable(vocabulary):
    word = "".join(random.Random(4).choices("etaoin", k=400)).encode()
    word_tokens = vocabulary.merge(word)
    for prefix_len in range(vocabulary.lookahead, len(word), 7):
        prefix_tokens = vocabulary.merge(word[:prefix_len])
        end_offsets = accumulate(
            len(vocabulary.spellings[token]) for token in prefix_tokens
        )
        n_stable = sum(end <= prefix_len - vocabulary.lookahead for end in end_offsets)
        assert prefix_tokens[:n_stable] == word_tokens[:n_stable]


def test_encoding_matches_reference_across_unicode_planes(vocabulary, library):
    code_points = [
        *range(0x300),
        *range(0x300, 0xD800, 23),
        *range(0xE000, 0x34000, 61),
        sys.maxunicode,
    ]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)} " for code_point in code_points
    )
    assert StreamEncoder(vocabulary).finish(text) == packed(
        encode_with_reference(library, text)
    )


def test_incremental_decoding_matches_reference_on_invalid_utf8(vocabulary, library):
    rng = random.Random(5)
    decoder = StreamDecoder(vocabulary)
    for _ in range(300):
        ids = rng.choices(
            [*range(256), 50256, 60_000, 8582, 25081], k=rng.randint(0, 12)
        )
        decoded = "".join(decoder.feed([token]) for token in ids) + decoder.finish()
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_special_token_matching_can_be_disabled():
    encoder = StreamEncoder(bpe.load_vocabulary(match_special=False))
    assert packed([50256]) not in encoder.finish("<|endoftext|>")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_edge_case_documents_round_trip(spark, vocabulary, library):
    docs = corpus.with_conflicting_columns(
        corpus.make_df(spark, corpus.make_edge_case_rows()), "token_ids"
    )
    decoded_docs = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    for rows in (decoded_docs.collect(), bpe.round_trip(docs, vocabulary).collect()):
        assert len(rows) == len(corpus.make_edge_case_rows())
        for row in rows:
            assert (row.token_ids, row.decoded) == (
                encode_with_reference(library, row.text),
                row.text or "",
            )
        corpus.assert_conflicting_columns_preserved(rows)


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    df = spark.createDataFrame(
        [(None,), ([64, None, -1, 99_999, 65],)], "token_ids array<int>"
    )
    assert_same_rows(bpe.decode(df, vocabulary).select("decoded"), [("",), ("ab",)])


def test_token_checksums_match_reference(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for row in corpus.read_rows(data_dir):
        ids = encode_with_reference(library, row["text"])
        results = (packed(ids), library.decode(ids, skip_special_tokens=False).encode())
        digests = (hashlib.sha256(result).hexdigest() for result in results)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.token_checksums(spark, data_dir), expected)
