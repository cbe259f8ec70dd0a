"""Test secret detection and redaction against a reference scan. All credentials here are fake."""

import hashlib
import math
import random
import string
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from clickglow.llm import jobs, secret_scan
from tests.llm import corpus
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RANDOM_KEY = "q7Zr2LkP9xWm4TbV8nYc3HsJ6dFg"
RANDOM_HEX = "9F3A1C7E5B2D8046FA93C1E7"
NON_SECRETS = [
    "3f2b8c1e-9a47-4d65-b0e8-7c1d5a9f2e63",
    "AbstractSingletonProxyFactoryBean",
    "src/main/java/org/widgets/quickly_jumping-fox",
    "q7Zr2LkP9xWm4TbV8nYcEXAMPLEKEY",
    "81726354908172635490817263",
]


def compute_expected_entropy(text, width):
    windows = (Counter(text[i : i + width]) for i in range(len(text) - width + 1))
    return max(
        -sum(n / width * math.log2(n / width) for n in w.values()) for w in windows
    )


def find_expected_base_spans(text):
    matches = [
        ("assign", m)
        for m in regex.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in regex.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [
        ("hex", m) for m in regex.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def make_rows_with_secrets():
    rng = random.Random(9)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "é🙂",
        "abc",
        "value123",
    ]
    parts += [
        "AKIA",
        "AKIA" + "Q7" * 8,
        "0a" * 11,
        "5e",
        RANDOM_KEY,
        RANDOM_HEX,
        "toKen=",
    ]
    random_texts = ["".join(rng.choices(parts, k=30)) for _ in range(60)]
    many_secrets = " é ".join(f"secret={n:06}" for n in range(3000))
    texts = [
        *random_texts,
        many_secrets,
        "token=token =abcdefgh",
        "token=abcde",
        "token=abcdef",
    ]
    return corpus.make_document_rows(texts) + corpus.make_edge_case_rows()


def test_job_matches_reference_scan_and_avoids_python_udfs(spark, tmp_path):
    rows, expected = make_rows_with_secrets(), []
    for doc_id, text, *_ in rows:
        spans = find_expected_base_spans(text or "")
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    report_df = jobs.secret_report(spark, corpus.write_corpus(tmp_path, documents=rows))
    without_entropy = [
        (
            *row[:-1],
            ",".join(span for span in row.spans.split(",") if "entropy" not in span),
        )
        for row in report_df.collect()
    ]
    assert_same_rows(without_entropy, expected)
    assert not corpus.uses_python_udf(report_df)


@pytest.mark.parametrize(
    "characters", secret_scan.CHARACTER_CLASSES, ids=lambda c: c.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(characters.alphabet[:n_symbols], k=size))
        for n_symbols in (1, 2, 7, 99)
        for size in (20, 21, 150)
    ]
    df = spark.createDataFrame(zip(texts), "run string")
    actual_df = df.select("run", secret_scan.max_window_entropy(col("run"), characters))
    expected = {
        text: compute_expected_entropy(text, characters.window) for text in texts
    }
    assert dict(actual_df.collect()) == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    padded_key = "z" * 200 + RANDOM_KEY + "z" * 200
    texts = [
        f"🙂 {value}."
        for value in (RANDOM_KEY, padded_key, "A1B2C3D4E5" * 3, *NON_SECRETS)
    ]
    docs = corpus.make_df(
        spark, corpus.make_document_rows([*texts, f"token={RANDOM_KEY}"])
    )

    def detect_secret_kinds(policy):
        rows = secret_scan.find_secrets(docs, policy).orderBy("doc_id").collect()
        assert all(
            span[1:] == (2, len(row.text) - 1)
            for row in rows[:3]
            for span in row.secrets
        )
        return [[span.kind for span in row.secrets] for row in rows]

    by_entropy = [["entropy_base64"], ["entropy_base64"], ["entropy_hex"]]
    strict_policy = secret_scan.EntropyPolicy(allow_list=())
    by_pattern = [["hex"], ["assign"]]
    assert detect_secret_kinds(secret_scan.EntropyPolicy()) == [
        *by_entropy,
        *[[]] * 4,
        *by_pattern,
    ]
    assert detect_secret_kinds(strict_policy)[5:7] == [["entropy_base64"]] * 2


def test_detects_most_random_keys(spark):
    rng = random.Random(11)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    scanned_df = secret_scan.find_secrets(
        corpus.make_df(spark, corpus.make_document_rows(keys))
    )
    assert sum(bool(row.secrets) for row in scanned_df.collect()) >= 196


def test_redaction_replaces_exactly_the_detected_spans(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_df(spark, make_rows_with_secrets()), "secrets"
    )
    scanned_df = secret_scan.find_secrets(docs).withColumn("original", col("text"))
    rows = secret_scan.redact_secrets(scanned_df, marker="█").collect()
    assert len(rows) == len(make_rows_with_secrets())
    for row in rows:
        segments, offset = [], 0
        for _, start, end in row.secrets:
            segments += [row.original[offset:start], "█"] if start >= offset else []
            offset = max(offset, end)
        assert row.text == (row.original and "".join(segments) + row.original[offset:])
    corpus.assert_conflicting_columns_preserved(rows)
