"""Test quality metrics against brute force, and cutoffs against their false rejection bound."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col

from clickglow.llm import jobs, jobs_sql, quality
from tests.llm import corpus
from tests.support import as_tuples, assert_same_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NOISE_RULES = [quality.QualityRule("noise", "noise", 0.0, 3.9)]


def compute_expected_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def exact_binomial_cdf(successes, trials, p):
    def pmf(k):
        log_comb = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return math.exp(log_comb + k * math.log(p) + (trials - k) * math.log1p(-p))

    return sum(map(pmf, range(successes + 1)))


def test_counts_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    repetitive = [
        " ".join(rng.choices("ab", k=size)) for size in (8, 9, 10, 25, 40, 90)
    ]
    rows = corpus.make_edge_case_rows() + corpus.make_document_rows(
        [*repetitive, "x " * 9, "<a> #1 & 5% | $*"]
    )
    docs = corpus.with_conflicting_columns(
        corpus.make_df(spark, rows), "n_words", "base_failed"
    )
    metric_rows = quality.add_quality_metrics(docs).collect()
    assert len(metric_rows) == len(rows)
    for row in metric_rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_expected_counts(
            row.text
        )
    corpus.assert_conflicting_columns_preserved(metric_rows)


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 0), (0, 10), (3, 100), (10, 10), (4900, 100_000)]
    cdf_col = quality.binomial_cdf(col("k"), col("n"), 0.05)
    actual_df = spark.createDataFrame(cases, "k long, n long").select("*", cdf_col)
    assert_same_rows(
        actual_df, [(*case, exact_binomial_cdf(*case, 0.05)) for case in cases], 1e-7
    )


def test_cutoffs_are_calibrated_per_stratum_with_multiple_testing_correction(spark):
    rng = random.Random(2)
    strata = {"calm": (1500, 1.0), None: (1500, 2.0), "rare": (60, 1.0)}
    rows = [
        (stratum, (rng.random() + 0.5 * (1 - is_good)) * scale, is_good)
        for stratum, (size, scale) in strata.items()
        for is_good in [1] * size + [0] * 200
    ]
    df = spark.createDataFrame(
        [(n, *row, False) for n, row in enumerate(rows)] * 2
        + [(-1, "calm", 3.0, None, False)],
        "doc_id long, site string, noise double, quality int, base_failed boolean",
    )
    cutoff_rows = quality.calibrate_cutoffs(df, df, "site", NOISE_RULES).collect()
    cutoffs = {row.stratum: row for row in cutoff_rows}

    # Zero false rejections in 60 is significant alone, but not after correcting for three strata.
    assert 0.05 / 3 < exact_binomial_cdf(0, 60, 0.05) < 0.05
    assert set(cutoffs) == {"calm", None}
    for stratum, row in cutoffs.items():
        rejected = sum(
            s == stratum and is_good and noise > row.cutoff
            for s, noise, is_good in rows
        )
        assert (row.n_good, row.false_rejections) == (1500, rejected)
        assert row.p_value == pytest.approx(exact_binomial_cdf(rejected, 1500, 0.05))
        assert 0.95 <= row.cutoff / strata[stratum][1] < 1.01

    docs = corpus.with_conflicting_columns(df, "kept")
    result_rows = quality.apply_cutoffs(
        docs, spark.createDataFrame(cutoff_rows), "site", NOISE_RULES
    ).collect()
    assert len(result_rows) == df.count()
    for row in result_rows:
        assert row.kept == (row.site == "rare" or row.noise <= cutoffs[row.site].cutoff)
    corpus.assert_conflicting_columns_preserved(result_rows)


def test_job_matches_reference_sql_and_metrics_avoid_python_udfs(spark, sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    result_df = jobs.quality_verdicts(spark, sample)
    expected = conn.sql(jobs_sql.QUALITY_COUNTS).fetchall()
    assert_same_rows(result_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    assert not corpus.uses_python_udf(quality.add_quality_metrics(docs))


def test_falls_back_to_base_rules_without_labels(spark, tmp_path):
    data_dir = corpus.write_corpus(tmp_path, documents=corpus.make_edge_case_rows())
    result_rows = as_tuples(
        jobs.quality_verdicts(spark, data_dir).select("base_failed", "kept")
    )
    assert len(result_rows) == len(corpus.make_edge_case_rows())
    assert set(result_rows) == {(True, False), (False, True)}
