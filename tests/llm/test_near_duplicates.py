"""Test shingles, MinHash and min-max signatures, and near-duplicate groups against brute force."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickglow.llm import fingerprints, jobs, linking, near_duplicates
from clickglow.llm.shingles import bands_needed, shingle_sets
from tests.llm import corpus
from tests.support import assert_same_rows, settings


def compute_expected_shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def compute_expected_components(rows, width, threshold):
    """Return ``(doc_id, n_shingles, component_id)`` per row using all-pairs Jaccard similarity."""
    sets = [compute_expected_shingles(text, width) for _, text, *_ in rows]
    groups = [{n} for n in range(len(rows))]
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for (i, set_a), (j, set_b) in combinations(enumerate(sets), 2):
        overlap = len(set_a & set_b)
        if overlap and denominator * overlap >= numerator * (
            len(set_a) + len(set_b) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    doc_ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return [
        (row[0], len(s), min(ids, default=None))
        for row, s, ids in zip(rows, sets, doc_ids)
    ]


def make_near_duplicate_rows():
    """Build a similarity chain, texts near and at the threshold, boilerplate and duplicates."""
    rng = random.Random(7)
    words = corpus.generate_text(400, "chain").split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 120, 6)]
    near_threshold = []
    for variant in range(50):
        edited_words = corpus.generate_text(90, "crowd").split()
        for i in rng.sample(range(90), rng.randint(1, 3)):
            edited_words[i] = f"new{variant}"
        near_threshold.append(" ".join(edited_words))
    boilerplate = [
        corpus.generate_text(80, "legal") + " " + corpus.generate_text(14, n)
        for n in range(25)
    ]
    tokens = [f"w{n}" for n in range(22)]
    boundary_cases = [" ".join(tokens), " ".join(tokens[:19]), " ".join(tokens[4:])]
    duplicates = ["Copied Text"] * 30 + ["copied\ttext", "copied téxt", "copied TÉXT"]
    texts = [*chain, *near_threshold, *boilerplate, *boundary_cases, *duplicates]
    rng.shuffle(texts)
    return [
        (1000 + n, *rest) for n, *rest in corpus.make_document_rows(texts)
    ] + corpus.make_edge_case_rows()


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashed_shingles_preserve_intersection_sizes(width):
    texts = [text or "" for _, text, *_ in make_near_duplicate_rows()[::3]]
    hashed = shingle_sets(pa.array(texts), width)
    expected = [compute_expected_shingles(t, width) for t in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    intersection_sizes = linking.compute_intersection_sizes(hashed)
    for i, j in combinations(range(len(texts)), 2):
        assert intersection_sizes[i, j] == len(expected[i] & expected[j])


def test_min_max_signatures_are_unbiased_with_lower_variance_using_half_the_hashes():
    rng = np.random.default_rng(8)
    unions = rng.integers(2**64, size=(4000, 6), dtype=np.uint64)
    sets = [*unions[:, :4], *unions[:, 1:]]

    def estimate_jaccard(signatures):
        return (signatures[:4000] == signatures[4000:]).mean(axis=1)

    min_max = estimate_jaccard(near_duplicates.min_max_signatures(sets, 32))
    baseline = estimate_jaccard(fingerprints.MinHash(64).signatures(sets))
    assert (min_max.mean(), baseline.mean()) == pytest.approx((0.5, 0.5), abs=0.005)
    assert min_max.var() < 0.9 * baseline.var()


def test_band_count_is_minimal_for_false_negative_rate():
    bands = bands_needed(0.85, 6, 1e-6)
    assert (1 - 0.85**6) ** bands <= 1e-6 < (1 - 0.85**6) ** (bands - 1)


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, at_scale):
    rows = make_near_duplicate_rows()
    with settings(spark, {linking.BLOCK_NODES_SETTING: "6"}):
        groups_df = near_duplicates.group_near_duplicates(
            corpus.make_df(spark, rows), 3, 0.85
        )
    expected = [
        (*row, row[0] == row[2]) for row in compute_expected_components(rows, 3, "0.85")
    ]
    assert_same_rows(groups_df.drop("text_key"), expected)


def test_variants_similar_only_to_original_skip_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(9)
    original = corpus.generate_text(200, "original").split()
    texts = []
    for variant in range(240):
        edited = rng.sample(range(200), 0 if variant == 170 else rng.randint(4, 7))
        words = (
            f"new{variant}x{i}" if i in edited else word
            for i, word in enumerate(original)
        )
        texts.append(" ".join(words))
    rows = corpus.make_document_rows(texts)
    tile_counts = []
    build_tiles = linking._stray_tiles

    def build_tiles_spy(*args):
        tile_counts.append(build_tiles(*args).count())
        return build_tiles(*args)

    monkeypatch.setattr(linking, "_stray_tiles", build_tiles_spy)
    with settings(spark, {linking.BLOCK_NODES_SETTING: "12"}):
        groups_df = near_duplicates.group_near_duplicates(
            corpus.make_df(spark, rows), 3, 0.85
        )
    expected = compute_expected_components(rows, 3, "0.85")
    assert_same_rows(groups_df.drop("text_key", "kept"), expected)
    assert 40 < len({component for *_, component in expected}) < 160
    assert tile_counts == [0]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicate_rows()
    docs = corpus.with_conflicting_columns(
        corpus.make_df(spark, rows), "text_key", "kept"
    )
    deduped_df = near_duplicates.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    groups = compute_expected_components(rows, 5, "0.8")
    deduped_rows = deduped_df.collect()
    assert_same_rows(
        [row[:5] for row in deduped_rows],
        {row for row, g in zip(rows, groups) if g[0] == g[2]},
    )
    corpus.assert_conflicting_columns_preserved(deduped_rows)


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in corpus.read_rows(data_dir)]
    expected = [
        (*row, row[0] == row[2]) for row in compute_expected_components(rows, 3, "0.85")
    ]
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(jobs.near_duplicate_groups(spark, data_dir), expected)


def test_fingerprint_groups_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    groups_df = fingerprints.match_fingerprints(corpus.make_df(spark, rows))
    assert_same_rows(groups_df, compute_expected_components(rows, 5, "0.8"))


def test_fingerprints_are_equal_iff_shingle_sets_are_equal(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_df(spark, corpus.make_edge_case_rows()), "fingerprint"
    )
    fingerprints_df = fingerprints.add_fingerprints(docs.repartition(3))
    rows = fingerprints_df.withColumn(
        "digits", fingerprints.as_hex("fingerprint")
    ).collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    sets = [compute_expected_shingles(row.text, 5) for row in rows]
    for (row_a, set_a), (row_b, set_b) in combinations(zip(rows, sets), 2):
        assert (row_a.fingerprint == row_b.fingerprint) == (set_a == set_b)
    assert all(
        row.digits == np.array(row.fingerprint, ">i4").tobytes().hex() for row in rows
    )
    corpus.assert_conflicting_columns_preserved(rows)


def test_multi_column_fingerprints_match_single_column_fingerprints(spark):
    minhash = fingerprints.MinHash()
    fingerprints_df = corpus.make_df(spark, corpus.make_edge_case_rows()).select(
        minhash.of_each("text", "source"), minhash.of("text"), minhash.of("source")
    )
    rows = fingerprints_df.collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    assert all(batched == individual for batched, *individual in rows)


def test_minhash_estimates_jaccard_similarity(spark):
    words = corpus.generate_text(2000, "likeness").split()
    minhash = fingerprints.MinHash()
    pairs = [
        (" ".join(words[:1000]), " ".join(words[i : i + 1000]))
        for i in (0, 90, 400, 1000)
    ]
    df = spark.createDataFrame(pairs, "one string, other string")
    estimates_df = df.select(
        "*", fingerprints.likeness(minhash.of("one"), minhash.of("other"))
    )
    for text_a, text_b, estimate in estimates_df.collect():
        set_a = compute_expected_shingles(text_a, 5)
        set_b = compute_expected_shingles(text_b, 5)
        jaccard = len(set_a & set_b) / len(set_a | set_b)
        assert estimate == pytest.approx(
            jaccard, abs=3 * (jaccard * (1 - jaccard) / 128) ** 0.5
        )
