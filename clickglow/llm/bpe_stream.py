"""Byte-level BPE as a pair of streaming transducers with bounded state.

Later input can change only the last ``lookahead`` bytes of a tokenization, a bound determined by
the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore emits every token that ends before that suffix, regardless of text or word length.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

# Words up to this many characters are merged whole and cached; longer ones are streamed.
_MAX_SHORT_WORD_LENGTH = 48
_WORD_CACHE_SIZE = 400_000
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. ``merges`` maps a pair of ids to its rank and merged id."""

    spellings: Sequence[bytes]
    byte_ids: Sequence[int]
    merges: Mapping[tuple[int, int], tuple[int, int]]
    special_ids: Mapping[str, int]
    lookahead: int
    # The pre-tokenization regex, and a faster variant for text below U+10000.
    word_pattern: str
    basic_word_pattern: str

    def merge(self, data: bytes) -> list[int]:
        """Tokenize one word, applying merges in rank order and left to right within a rank."""
        get_merge = self.merges.get
        ids: list[int | None] = [self.byte_ids[byte] for byte in data]
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(ids)))
            if merge
        ]
        heapify(heap)
        ids.append(None)
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        while heap:
            merge, pos = heappop(heap)
            right = next_pos[pos]
            if get_merge((ids[pos], ids[right])) is not merge:
                continue
            ids[pos], ids[right] = merge[1], None
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if merge := get_merge((ids[left], ids[pos])):
                heappush(heap, (merge, left))
            if merge := get_merge((ids[pos], ids[right])):
                heappush(heap, (merge, pos))
        return [token for token in ids if token is not None]


def compute_lookahead_bound(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes of a word can be tokenized differently if it is extended.

    Apply the merges by rank to a word and to an extension of it. Both agree up to a boundary,
    initially the word's end. A merge moves the boundary back by the length of its left token, and
    only if its right token directly follows the boundary in one of the two. ``max_shift`` is the
    furthest that the boundary can have moved while a given token follows it.

    This requires every merge to create a new token from earlier ones, as trained merge lists do.
    """
    max_shift = {bytes([byte]): 0 for byte in range(256)}
    for left, right in merges:
        if left not in max_shift or right not in max_shift or left + right in max_shift:
            raise ValueError(f"the merge of {left!r} and {right!r} is out of order")
        max_shift[left + right] = max_shift[left] = max(
            max_shift[left], max_shift[right] + len(left)
        )
    return max(max_shift.values())


class StreamEncoder:
    """Encodes text in chunks of any size, returning ids as little-endian 32-bit integers.

    Three stages each buffer a bounded suffix: a possible special token prefix, a possibly
    incomplete word, and the bytes of a long word within the lookahead. ``finish`` flushes the
    buffers, so the encoder can be reused for the next text.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._special_tail = max(map(len, special_tokens), default=1) - 1
        self._any_words = re.compile(vocabulary.word_pattern).findall
        self._basic_words = re.compile(vocabulary.basic_word_pattern).findall
        self._merger = _WordMerger(vocabulary)
        self._ids_of = _WordCache(self._merger.end)
        self._unscanned = ""
        self._open_word = ""

    @property
    def held_back(self) -> int:
        """The number of characters and bytes buffered until more input arrives."""
        return len(self._unscanned) + len(self._open_word) + len(self._merger.unstable)

    def feed(self, chunk: str) -> bytes:
        """Consume ``chunk`` and return the ids that later input cannot change."""
        return self._scan(chunk, final=False)

    def finish(self, chunk: str = "") -> bytes:
        """Consume the final ``chunk`` and return all remaining ids."""
        return self._scan(chunk, final=True)

    def _scan(self, chunk: str, final: bool) -> bytes:
        text = self._unscanned + chunk
        scan_end = len(text) if final else len(text) - self._special_tail
        output, consumed = [], 0
        for match in self._special.finditer(text):
            if match.start() >= scan_end:
                break
            output.append(self._split(text[consumed : match.start()], final=True))
            output.append(_pack_ids([self._vocabulary.special_ids[match[0]]]))
            consumed = match.end()
        scan_end = max(scan_end, consumed)
        self._unscanned = text[scan_end:]
        return b"".join([*output, self._split(text[consumed:scan_end], final)])

    def _split(self, chunk: str, final: bool) -> bytes:
        text = self._open_word + chunk
        words = (self._any_words if _ASTRAL.search(text) else self._basic_words)(text)
        pending = "" if final or not words else words.pop()
        if len(pending) == 1 and words[-1:] == ["'"]:
            pending = (
                words.pop() + pending
            )  # May be the start of a contraction such as 're.
        head = (
            self._merger.end(words.pop(0)) if self._merger.unstable and words else b""
        )
        body = b"".join(map(self._ids_of.__getitem__, words))
        if len(pending) <= _MAX_SHORT_WORD_LENGTH:
            self._open_word = pending
            return head + body
        # Two characters are enough context for the regex to resume in the same character class.
        self._open_word = pending[-2:]
        return head + body + self._merger.extend(pending[:-2])


class _WordMerger:
    """Applies merges to one word incrementally, buffering only its ``unstable`` trailing bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self.unstable = b""

    def extend(self, text: str) -> bytes:
        vocabulary = self._vocabulary
        data = text.encode()
        stable_ids = []
        stride = 4 * vocabulary.lookahead + _MAX_SHORT_WORD_LENGTH
        for start in range(0, len(data), stride):
            window = self.unstable + data[start : start + stride]
            consumed = 0
            if len(window) >= stride:
                for token in vocabulary.merge(window):
                    end = consumed + len(vocabulary.spellings[token])
                    if end >= len(window) - vocabulary.lookahead:
                        break
                    stable_ids.append(token)
                    consumed = end
            self.unstable = window[consumed:]
        return _pack_ids(stable_ids)

    def end(self, text: str) -> bytes:
        if len(text) <= _MAX_SHORT_WORD_LENGTH and not self.unstable:
            return _pack_ids(self._vocabulary.merge(text.encode()))
        stable_ids = self.extend(text)
        remaining, self.unstable = self.unstable, b""
        return stable_ids + _pack_ids(self._vocabulary.merge(remaining))


class StreamDecoder:
    """Decodes ids to text, buffering at most three bytes of an incomplete UTF-8 sequence.

    Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spelling = dict(enumerate(vocabulary.spellings)).get
        self._unfinished = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Consume ``ids`` and return the characters that they complete."""
        data = self._unfinished + b"".join(filter(None, map(self._spelling, ids)))
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush the buffer, replacing an incomplete character with U+FFFD."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")


class _WordCache(dict):
    """Cache of token ids for short words, cleared when full."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_SHORT_WORD_LENGTH:
            self[word] = ids
        return ids


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
