"""Test that grouping keys into state shards changes state store access without changing results."""

import json
from datetime import UTC, datetime

import pytest

from clickglow import Scoring
from clickglow.jobs import recommend, streams
from clickglow.learning.purchases import build_price_boost_model
from clickglow.streaming.keyed import MIN_SHARDS, estimate_state_shards
from clickglow.streaming.scorer import ScorerRule, score_stream
from clickglow.streaming.shopper import EmitMode, ScorerOptions, TimingMode
from tests.support import assert_same_rows, make_clicks_df, write_tables
from tests.test_streams import StreamHarness

NUM_SHOPPERS = 1000


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write a dataset with one page request and one cart event per user, then ten idle minutes."""
    users = list(enumerate(f"u{n}" for n in range(NUM_SHOPPERS)))
    cart_events = [(n, user, "cart", None, "a", None, 1000 + n) for n, user in users]
    arrival_time = datetime.fromtimestamp(1, UTC)
    payloads = [
        json.dumps({"user_id": user, "product_id": "a"}).encode() for _, user in users
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        shop_events=[*cart_events, (NUM_SHOPPERS, *[None] * 5, 610_000)],
        page_requests=[(n, user, n, "detail", None) for n, user in users],
        topic_messages=[
            (0, n, arrival_time, None, payload) for n, payload in enumerate(payloads)
        ],
        affinity_state=[(user, '{"b": [2.0, 0]}', 2000.0) for _, user in users],
        product_catalog=[("a", "Kettle", "kitchen", 30.0, 0)],
        product_vectors=[],
    )


def count_peak_state_rows(spark, checkpoint_dir):
    """Count state rows after the first micro-batch, which reads all input and fires no timers."""
    assert not spark.streams.active
    reader = spark.read.format("statestore").options(stateVarName="value", batchId=0)
    return reader.load(str(checkpoint_dir)).count()


def test_shard_count_scales_with_input_size(spark):
    df = spark.range(2**22)
    assert (
        estimate_state_shards(df, df) == 2 * estimate_state_shards(df) > 2 * MIN_SHARDS
    )
    assert estimate_state_shards(df.limit(0)) == MIN_SHARDS


def test_sharded_scoring_sweeps_and_eviction_match_unsharded(spark, tmp_path):
    def build_harness(num_shards):
        options = ScorerOptions(TimingMode.EVENT_CLOCK, shards=num_shards)
        work_dir = tmp_path / str(num_shards)
        return StreamHarness(
            spark,
            work_dir,
            lambda clicks_df: score_stream(clicks_df, Scoring(), options),
        )

    unsharded = build_harness(None)
    sharded = build_harness(2)
    for clicks, expected_state_rows in [
        ([(f"u{n}", "view", "a", 20 * n) for n in range(40)], 2),
        ([("u39", "cart", "b", 1), (None, None, None, 9000)], 0),
    ]:
        batch_df = make_clicks_df(spark, clicks)
        assert_same_rows(sharded.send(batch_df), unsharded.send(batch_df))
        assert sharded.state_rows == expected_state_rows


def test_handover_migrates_all_users_in_all_shards(spark, crowd, tmp_path):
    assert (
        recommend.scorer_handover(spark, crowd, str(tmp_path)).count()
        == 2 * NUM_SHOPPERS
    )
    for scorer in ("old", "new"):
        assert (
            count_peak_state_rows(spark, tmp_path / f"checkpoint/{scorer}/scorer")
            == MIN_SHARDS
        )


def test_chunking_hot_key_bounds_output_size_without_changing_results():
    rule = ScorerRule(
        Scoring(), ScorerOptions(TimingMode.CLICKS_ONLY, EmitMode.EVERY_CLICK)
    )
    key = ("u", 0)
    clicks = [(f"p{n * n % 97}", 1.0, 1, n // 3 * 50, n) for n in reversed(range(9000))]
    ranked_lists, state = [], None
    for chunk in rule.portions(clicks):
        output, state, _ = rule.advance(key, state, chunk, 0)
        assert len(output) <= 2000
        ranked_lists += output
    assert ranked_lists == rule.advance(key, None, clicks, 0).output


def test_per_click_updates_use_sharded_state(spark, crowd, tmp_path):
    assert recommend.stream_updates(spark, crowd, str(tmp_path)).count() == NUM_SHOPPERS
    assert count_peak_state_rows(spark, tmp_path / "checkpoint/scorer") == MIN_SHARDS


def test_abandoned_carts_use_sharded_state(spark, crowd, tmp_path):
    assert (
        streams.stream_abandoned_carts(spark, crowd, str(tmp_path)).count()
        == NUM_SHOPPERS
    )
    assert count_peak_state_rows(spark, tmp_path / "checkpoint/carts") == MIN_SHARDS


def test_request_conversion_uses_sharded_state(spark, crowd, tmp_path):
    assert (
        streams.stream_request_conversion(spark, crowd, str(tmp_path)).count()
        == NUM_SHOPPERS
    )
    assert (
        count_peak_state_rows(spark, tmp_path / "checkpoint/conversion") == MIN_SHARDS
    )


def test_sweep_timers_evict_every_user_in_a_shard(spark, crowd, tmp_path):
    assert (
        recommend.stream_sweep_timers(spark, crowd, str(tmp_path)).count()
        == NUM_SHOPPERS
    )
    assert count_peak_state_rows(spark, tmp_path / "checkpoint/scorer") == MIN_SHARDS


def test_warm_start_loads_saved_state_into_shards(spark, crowd, tmp_path):
    assert (
        recommend.recommend_stream_warm_start(spark, crowd, str(tmp_path)).count()
        == NUM_SHOPPERS
    )
    assert count_peak_state_rows(spark, tmp_path / "checkpoint/scorer") == MIN_SHARDS


def test_kv_stream_avoids_per_user_state_rows_and_files(spark, crowd, tmp_path):
    assert (
        recommend.recommend_stream_kv(spark, crowd, str(tmp_path)).count()
        == 2 * NUM_SHOPPERS
    )
    for mode in ("batched", "per_row"):
        assert (
            count_peak_state_rows(spark, tmp_path / f"checkpoint/{mode}/scorer")
            == MIN_SHARDS
        )
        assert len(list((tmp_path / mode / "store").iterdir())) < NUM_SHOPPERS / 10


def test_reranking_with_saved_model_uses_sharded_state(spark, crowd, tmp_path):
    assert (
        recommend.recommend_stream_saved_model(spark, crowd, str(tmp_path)).count()
        == NUM_SHOPPERS
    )
    assert count_peak_state_rows(spark, tmp_path / "checkpoint/rerank") == MIN_SHARDS


def test_reranking_with_supplied_model_uses_sharded_state(spark, crowd, tmp_path):
    result_df = recommend.stream_model_rerank(
        spark, crowd, str(tmp_path), model=build_price_boost_model(0.5)
    )
    assert result_df.count() == NUM_SHOPPERS
    assert count_peak_state_rows(spark, tmp_path / "checkpoint/rerank") == MIN_SHARDS


def test_reranking_with_embeddings_uses_sharded_state(spark, crowd, tmp_path):
    assert (
        recommend.stream_vector_rerank(spark, crowd, str(tmp_path)).count()
        == NUM_SHOPPERS
    )
    assert count_peak_state_rows(spark, tmp_path / "checkpoint/rerank") == MIN_SHARDS


def test_scores_are_exported_from_sharded_checkpoint(spark, crowd, tmp_path):
    assert (
        recommend.stream_affinity(spark, crowd, str(tmp_path)).count() == NUM_SHOPPERS
    )
    assert count_peak_state_rows(spark, tmp_path / "checkpoint/scorer") == MIN_SHARDS
