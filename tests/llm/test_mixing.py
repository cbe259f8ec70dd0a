"""Test source targets, block quotas and block selection against sequential references."""

import random
from collections import Counter, defaultdict

import pytest

from clickglow.llm import jobs, mixing
from tests.llm import corpus
from tests.support import assert_same_rows, settings


def compute_expected_targets(sizes, weights, budget=1.5, max_epochs=2):
    targets, remaining_budget = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights[source]}
    while uncapped:
        scale = remaining_budget / sum(weights[source] for source in uncapped)
        capped = {s for s in uncapped if scale * weights[s] > max_epochs * sizes[s]}
        targets |= {
            s: float(min(scale * weights[s], max_epochs * sizes[s])) for s in uncapped
        }
        remaining_budget -= sum(targets[source] for source in capped)
        uncapped = uncapped - capped if capped else set()
    return targets


@pytest.mark.parametrize("budget", [0.3, 1.5, 5.0])
def test_redistributes_excess_budget_from_capped_sources(spark, budget):
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 0, "e": 500, "f": 40, None: 90}
    weights = {"a": 5.0, "b": 2.0, "c": 4.0, "d": 5.0, "e": 0.0, "f": None, None: 1.0}
    sources = spark.createDataFrame(
        [(name, sizes[name], weights[name]) for name in sizes],
        "source string, source_size long, weight double",
    )
    targets = mixing.compute_source_targets(sources, mixing.Mix(budget)).select(
        "source", "target"
    )
    assert dict(targets.collect()) == pytest.approx(
        compute_expected_targets(sizes, weights, budget)
    )


def test_block_quotas_match_sequential_allocation(spark):
    rng = random.Random(13)
    mix = mixing.Mix(block_tokens=10, n_shards=7)
    targets = {f"s{n:02}": float(rng.choice([7, 7, 16, 40, 333])) for n in range(30)}
    targets["s99"] = 9000.0
    n_blocks = int(sum(targets.values()) / 10 + 0.5)
    allocated = Counter()
    expected = []
    for shard in range(7):
        before = allocated.copy()
        while allocated.total() < n_blocks * (shard + 1) // 7:
            allocated[
                max(targets, key=lambda s: targets[s] / (2 * allocated[s] + 1))
            ] += 1
        expected += [(s, shard, before[s], allocated[s] - before[s]) for s in targets]
    targets_df = spark.createDataFrame(targets.items(), "source string, target double")
    assert_same_rows(mixing.allocate_block_quotas(targets_df, mix), expected)


def test_mix_fills_quotas_with_skewed_sources_and_edge_case_rows(spark):
    rng = random.Random(14)
    sources = ["hot"] * 6 + ["Z", "a", "é", "🙂", "￿", None]
    rows = [
        (-n, "w " * rng.randint(0, 90), "north", rng.choice(sources), 0)
        for n in range(900)
    ]
    rows += corpus.make_edge_case_rows()
    docs = corpus.with_conflicting_columns(
        corpus.make_df(spark, rows), "size", "target", "taken"
    )
    mixed_df = jobs.mix_by_words(docs)
    mixed_rows = mixed_df.collect()
    assert len(mixed_rows) == len(rows) and not corpus.uses_python_udf(mixed_df)
    corpus.assert_conflicting_columns_preserved(mixed_rows)

    sizes = Counter()
    selected_tokens = Counter()
    shard_tokens = defaultdict(Counter)
    for row in mixed_rows:
        sizes[row.source] += row.size
        selected_tokens[row.source] += row.taken
        positions = [
            (p.epoch, p.first_token + n) for p in row.pieces for n in range(p.tokens)
        ]
        assert row.taken == len(positions) == len(set(positions))
        assert all(epoch < 2 and offset < row.size for epoch, offset in positions)
        for piece in row.pieces:
            shard_tokens[piece.shard][row.source] += piece.tokens
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    targets = compute_expected_targets(sizes, dict(zip(sorted_sources, [5, 2, 1] * 3)))
    for row in mixed_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(
        abs(selected_tokens[source] - targets[source]) <= 2 * 64 for source in sizes
    )
    assert all(
        tokens % 64 == 0
        for shard in range(7)
        for tokens in shard_tokens[shard].values()
    )
    assert len({shard_tokens[shard].total() for shard in range(7)}) <= 2

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_same_rows(jobs.mix_by_words(docs.repartition(3)).collect(), mixed_rows)
    expected_count = sum(
        int(row.taken / row.size + 0.5) for row in mixed_rows if row.size
    )
    assert mixing.replicate_selected_docs(mixed_df).count() == expected_count


def test_different_seeds_select_different_documents(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'web' AS source", "64 AS size")
    targets = spark.createDataFrame([("web", 6400.0)], "source string, target double")
    ids_a, ids_b = (
        {
            row.doc_id
            for row in mixing.select_blocks(docs, targets, mix).collect()
            if row.taken
        }
        for mix in (mixing.Mix(seed=1), mixing.Mix(seed=2))
    )
    assert len(ids_a) == len(ids_b) == 100 and 15 < len(ids_a & ids_b) < 55
