"""Test the optimizations that keep playback time and memory proportional to the input size."""

import pytest
from pyspark.sql.functions import lit, substring

from clickglow import Scoring
from clickglow.jobs import recommend
from clickglow.learning.purchases import build_price_boost_model
from clickglow.operators import embeddings
from clickglow.operators.running import running_affinity
from clickglow.plans.slices import MIN_SLICE_ROWS_SETTING
from clickglow.sources.playback import ROWS_PER_CORE_SETTING, Playback
from clickglow.sources.tables import read_table
from clickglow.streaming.recommender import CATALOG_BYTES_SETTING
from clickglow.streaming.rerank import model_reranker
from tests.support import assert_same_rows, settings, write_tables
from tests.test_plans import capture_plan

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def regulars(tmp_path_factory):
    """Write a dataset of returning users, each with 20 clicks across three products."""
    clicks = [
        (n, f"u{n % 100}", "view", None, f"p{n % 3}", None, 50 * n) for n in range(2000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("regulars"),
        shop_events=clicks,
        product_catalog=[(f"p{n}", "Kettle", "kitchen", 10.0 * n, n) for n in range(3)],
        product_vectors=[(f"p{n}", [float(n)] + [1.0] * 15) for n in range(3)],
    )


def test_long_history_is_reranked_in_few_micro_batches(spark, regulars, tmp_path):
    model = build_price_boost_model(0.5)
    with settings(spark, {ROWS_PER_CORE_SETTING: "2"}):
        ranked_df = recommend.stream_model_rerank(
            spark, regulars, str(tmp_path), model=model
        )
    assert len(list((tmp_path / "checkpoint/rerank/commits").glob("[0-9]"))) == 4
    assert_same_rows(
        ranked_df, recommend.stream_model_rerank(spark, regulars, model=model)
    )


def test_larger_micro_batches_still_limit_hot_key_rows(spark):
    hot_key_df = spark.range(800).selectExpr("id", "'guest' AS user_id")
    with settings(spark, {ROWS_PER_CORE_SETTING: "10"}):
        playback = Playback(hot_key_df, "id", keeps_keys=True)
    playback.close()
    assert len(playback.cuts) + 1 == 10


@pytest.mark.parametrize(("limit", "is_sent"), [("1000", True), ("10", False)])
def test_reranker_broadcasts_catalog_only_below_size_limit(
    spark, regulars, capsys, limit, is_sent
):
    candidates_df = read_table(spark, regulars, "shop_events").select(
        "user_id", "product_id"
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF | {CATALOG_BYTES_SETTING: limit}):
        rerank = model_reranker(
            build_price_boost_model(0.5), read_table(spark, regulars, "product_catalog")
        )
        plan = capture_plan(rerank(candidates_df.withColumn("score", lit(1.0))), capsys)
    assert ("hashpartitioning(product_id" not in plan) == is_sent


def test_running_scores_of_sliced_and_joined_clicks_are_correct_under_aqe(
    spark, regulars
):
    single_user_id = substring("user_id", 1, 1)
    events_df = read_table(spark, regulars, "shop_events").withColumn(
        "user_id", single_user_id
    )
    pairs_df = events_df.select("user_id", "product_id").distinct()
    joined_df = events_df.repartition(5).join(pairs_df, pairs_df.columns)
    expected = [tuple(row) for row in running_affinity(events_df, Scoring()).collect()]
    aqe_broadcast_conf = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}
    for slice_rows in ("2", "50000"):
        conf = (
            NO_AUTO_BROADCAST_CONF
            | aqe_broadcast_conf
            | {MIN_SLICE_ROWS_SETTING: slice_rows}
        )
        with settings(spark, conf):
            assert_same_rows(running_affinity(joined_df, Scoring()), expected)


def test_small_embeddings_use_broadcast_join(spark, regulars, capsys, monkeypatch):
    original_boost = embeddings.with_profile_boost
    plans = []

    def boost_and_capture_plan(scores_df, items_df):
        boosted_df = original_boost(scores_df, items_df)
        plans.append(capture_plan(boosted_df, capsys))
        return boosted_df

    monkeypatch.setattr(embeddings, "with_profile_boost", boost_and_capture_plan)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert recommend.stream_vector_rerank(spark, regulars).count() == 300
    assert plans
    assert all(
        "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans
    )
