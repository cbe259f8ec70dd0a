"""Detect and redact credentials using known patterns and Shannon entropy.

An entropy candidate is a maximal run of one character class. Its entropy is computed over a sliding
window and updated incrementally from the counts of the entering and leaving characters. A candidate
is a secret if any window reaches its class's threshold, unless it matches the allow-list. The scan
is a single JVM expression per document, so it needs no shuffle.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    instr,
    isnotnull,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from clickglow.llm.columns import let, cumulative_scan, whole_text

# Known credential formats: assignments to sensitive names, cloud access keys and long hex strings.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6

# Known false positives of the entropy check. A pattern must match the whole candidate.
ALLOW_LIST = (
    # UUIDs
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    # Numbers, words, and identifiers or paths composed of them
    r"(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]++|[a-z]|[0-9]++)(?![A-Za-z0-9])|[+/_-])*+",
    # Placeholders and sequential letters or digits
    r"(?i).*(?:example|placeholder|xxxxxx|abcdefgh|01234567).*",
)


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet to scan, with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex for candidates: maximal runs of ``alphabet`` with at least ``window`` characters."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
)


@dataclass(frozen=True)
class EntropyPolicy:
    """Entropy detection settings. The allow-list never suppresses a match of ``PATTERNS``."""

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def is_secret(self, candidate: Column, char_class: CharacterClass) -> Column:
        """Return whether ``candidate`` meets the entropy threshold and is not allow-listed."""
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in self.allow_list)
        is_high_entropy = (
            max_window_entropy(candidate, char_class) >= char_class.min_bits
        )
        return ~candidate.rlike(f"^(?:{allow_pattern})$") & is_high_entropy


def find_secrets(docs: DataFrame, policy: EntropyPolicy = EntropyPolicy()) -> DataFrame:
    """Add ``secrets``, an array of spans with ``kind``, ``start`` and ``end`` fields.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start and then by
    kind, with pattern matches first. An assignment's span includes the matched name. Spans of the
    same kind never overlap, and entropy spans contained in an earlier span are dropped. Null or
    empty text has no spans.
    """
    return docs.withColumn(
        "secrets",
        let(whole_text(), lambda text: _find_secret_spans(text, policy, length)),
    )


def redact_secrets(
    docs: DataFrame, policy: EntropyPolicy = EntropyPolicy(), marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in ``text`` with ``marker``.

    Overlapping spans share a single marker. Null text and text without secrets are unchanged.
    """

    # Use byte offsets, because slicing a string by code points rescans it from the start.
    def replace_spans(text_bytes: Column, spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = substring(text_bytes, prev_end + 1, span.start - prev_end).cast(
                "string"
            )
            return when(span.start >= prev_end, concat(prefix, lit(marker)))

        tail = substring(text_bytes, array_max(max_ends) + 1, length(text_bytes)).cast(
            "string"
        )
        return concat(array_join(transform(spans, build_segment), ""), tail)

    def redact_text(text: Column) -> Column:
        def redact_spans(spans: Column) -> Column:
            max_ends = cumulative_scan(spans.end, greatest)
            redacted = let(
                text.cast("binary"),
                lambda raw: let(max_ends, lambda ends: replace_spans(raw, spans, ends)),
            )
            return when(size(spans) > 0, redacted)

        return let(_find_secret_spans(text, policy, octet_length), redact_spans)

    return docs.withColumn("text", coalesce(let(whole_text(), redact_text), "text"))


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of ``candidate``, in bits per character.

    For character counts ``c`` in a window of size ``w``, entropy is
    ``log2(w) - sum(c * log2(c)) / w``. Each step changes at most two counts, so the sum is updated
    from a lookup table of deltas.
    """
    window_size = char_class.window
    terms = [count * math.log2(max(count, 1)) for count in range(window_size + 1)]
    term_deltas = lit([curr - prev for prev, curr in zip(terms, terms[1:])])

    def slide_window(state: Column, step: Column) -> Column:
        entering, leaving = step.entering, step.leaving
        decrement = when(
            leaving >= 0, term_deltas[state.counts[leaving] - 1]
        ).otherwise(0.0)
        delta = when(
            entering != leaving, term_deltas[state.counts[entering]] - decrement
        ).otherwise(0.0)
        term_sum = state.mass + delta
        counts = transform(
            state.counts,
            lambda n, code: n
            + (code == entering).cast("int")
            - (code == leaving).cast("int"),
        )
        min_term_sum = least(state.least, when(step.full, term_sum))
        return struct(
            counts.alias("counts"), term_sum.alias("mass"), min_term_sum.alias("least")
        )

    def build_steps(char_codes: Column) -> Column:
        return transform(
            char_codes,
            lambda code, i: struct(
                code.alias("entering"),
                coalesce(get(char_codes, i - window_size), lit(-1)).alias("leaving"),
                (i >= window_size - 1).alias("full"),
            ),
        )

    alphabet = lit(char_class.alphabet)
    char_codes = transform(split(candidate, ""), lambda char: instr(alphabet, char) - 1)
    initial_state = struct(
        array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
        lit(0.0).alias("mass"),
        lit(terms[window_size]).alias("least"),
    )
    return (
        math.log2(window_size)
        - aggregate(let(char_codes, build_steps), initial_state, slide_window).least
        / window_size
    )


def _find_secret_spans(
    text: Column, policy: EntropyPolicy, length_fn: Callable[[Column], Column]
) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, PATTERNS["assign"], 2)) >= MIN_ASSIGNED_CHARS
        )

    def make_entropy_predicate(
        char_class: CharacterClass,
    ) -> Callable[[Column], Column]:
        return lambda match: policy.is_secret(match, char_class)

    detectors = [
        (kind, pattern, has_min_value_length if kind == "assign" else isnotnull)
        for kind, pattern in PATTERNS.items()
    ]
    detectors += [
        (c.kind, c.pattern, make_entropy_predicate(c)) for c in policy.classes
    ]
    kinds = lit([kind for kind, _, _ in detectors])
    spans_by_detector = [
        _find_pattern_spans(text, pattern, predicate, length_fn, rank)
        for rank, (_, pattern, predicate) in enumerate(detectors)
    ]

    def finalize_spans(spans: Column, max_ends: Column) -> Column:
        def should_report(span: Column, i: Column) -> Column:
            return (
                (span.rank < len(PATTERNS))
                | (i == 0)
                | (span.end > get(max_ends, i - 1))
            )

        return transform(
            F.filter(spans, should_report),
            lambda span: struct(
                kinds[span.rank].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    return let(
        sort_array(flatten(array_compact(array(*spans_by_detector)))),
        lambda spans: let(
            cumulative_scan(spans.end, greatest),
            lambda max_ends: finalize_spans(spans, max_ends),
        ),
    )


def _find_pattern_spans(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column],
    length_fn: Callable[[Column], Column],
    rank: int,
) -> Column:
    """Return the spans of matches that satisfy ``predicate``, or null if ``pattern`` has no match.

    Spark does not return the match offsets, so they are derived from a cumulative sum of the
    lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            start = (end - length_fn(match)).alias("start")
            rank_col = lit(rank).alias("rank")
            return when(predicate(match), struct(start, rank_col, end.alias("end")))

        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps,
            matches,
            lambda gap, match: (length_fn(gap) + length_fn(match)).cast("long"),
        )
        spans = zip_with(
            matches, cumulative_scan(segment_lengths, operator.add), build_span
        )
        return when(size(matches) > 0, array_compact(spans))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
