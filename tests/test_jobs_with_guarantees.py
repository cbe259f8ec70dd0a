"""Test approximate and ML jobs against their accuracy guarantees instead of fixed expected rows."""

import time
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from clickglow.jobs import models, monitoring, recommend, storefront, streams
from clickglow.jobs.common_sql import CLICKS, RANKED_CLICKS
from clickglow.sinks.tables import VersionedTable
from tests import by_hand
from tests.support import ShopDataset, as_tuples, assert_same_rows, write_tables


@pytest.fixture(params=["rough", "sf0.01"])
def learning_shop(request):
    """Provide the edge-case dataset and a sample large enough for model guarantees to apply."""
    if request.param == "rough":
        request.getfixturevalue("at_scale")
        return request.getfixturevalue("rough"), False
    return ShopDataset(request.getfixturevalue("data_root") / request.param), True


def group_lists_by_user(result_df):
    """Group ``(user_id, rank, ...)`` rows by user, asserting that ranks are consecutive from 1."""
    lists_by_user = defaultdict(list)
    for user_id, rank, *entry in sorted(as_tuples(result_df), key=lambda row: row[:2]):
        lists_by_user[user_id].append(entry)
        assert rank == len(lists_by_user[user_id])
    return lists_by_user


def load_product_sets_by_user(shop, condition="true"):
    sql = f"WITH {CLICKS} SELECT user_id, list(product_id) FROM clicks WHERE {condition} GROUP BY 1"
    return {user_id: set(products) for user_id, products in shop.rows(sql)}


def read_quality_metrics(spark, output_dir):
    return VersionedTable(spark, f"{output_dir}/quality").read().first()


def test_active_user_estimates_are_within_five_percent(spark, shop):
    users_by_minute = shop.rows(
        "SELECT received_ms // 60000 * 60000, list(user_id) FROM shop_events "
        "WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1"
    )
    actual = sorted(as_tuples(monitoring.active_users_approx(spark, shop.dir)))
    assert [row[:2] for row in actual] == [
        (minute_ms, len(users)) for minute_ms, users in users_by_minute
    ]
    for now_ms, _, *estimates in actual:
        for estimate, lookback_ms in zip(estimates, (0, 540_000, np.inf)):
            exact_count = len(
                set().union(
                    *(
                        users
                        for at_ms, users in users_by_minute
                        if 0 <= now_ms - at_ms <= lookback_ms
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_streaming_percentiles_are_within_rank_tolerance(spark, shop):
    latency_groups = shop.rows(
        "SELECT epoch_ms(epoch_us(measured_at) // 300000000 * 300000), stage, "
        "list(latency_ms ORDER BY latency_ms) FROM (SELECT DISTINCT * FROM latency_samples) "
        "WHERE isfinite(latency_ms) AND latency_ms >= 0 GROUP BY 1, 2"
    )
    actual = sorted(
        as_tuples(streams.stream_latency_percentiles_approx(spark, shop.dir))
    )
    for (*key, latencies), row in zip(sorted(latency_groups), actual, strict=True):
        assert row[:3] == (*key, len(latencies))
        tolerance = 0.002 * len(latencies) + 1
        for percentile, estimate in zip((50, 90, 95, 99), row[3:]):
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(latencies) * percentile / 100
                <= max_rank + tolerance
            )


def test_similar_users_have_exact_jaccard_scores_and_high_recall(spark, shop):
    matches = as_tuples(storefront.similar_users_approx(spark, shop.dir))
    product_sets = load_product_sets_by_user(shop)
    for user_id, neighbour_id, similarity in matches:
        assert user_id != neighbour_id
        user_set = product_sets[user_id]
        neighbour_set = product_sets[neighbour_id]
        assert (
            0.3
            <= similarity
            == len(user_set & neighbour_set) / len(user_set | neighbour_set)
        )
    assert (
        len({row[0] for row in matches})
        == len(matches)
        >= 0.9 * by_hand.count_similar_sets(product_sets)
        > 0
    )


def test_vector_candidates_are_nearest_unseen_products(spark, shop):
    unit_vectors = by_hand.unit_vectors(shop)
    seen_by_user = load_product_sets_by_user(shop)
    product_ids = list(unit_vectors)
    product_matrix = np.array(list(unit_vectors.values()))
    scores_sql = f"""WITH {RANKED_CLICKS}
        SELECT user_id, list(product_id), list(score) FROM ranked GROUP BY 1"""
    profiles = {
        user: by_hand.profile(dict(zip(*affinities)), unit_vectors)
        for user, *affinities in shop.rows(scores_sql)
    }

    recs_by_user = group_lists_by_user(
        storefront.vector_candidates_approx(spark, shop.dir)
    )
    assert set(recs_by_user) == {
        user
        for user, profile in profiles.items()
        if profile.any() and set(product_ids) - seen_by_user[user]
    }
    for user_id, recs in recs_by_user.items():
        similarities = dict(zip(product_ids, product_matrix @ profiles[user_id]))
        unseen_scores = {
            product: similarities[product]
            for product in product_ids
            if product not in seen_by_user[user_id]
        }
        assert dict(recs) == pytest.approx(
            {product: unseen_scores[product] for product, _ in recs}
        )
        top_scores = sorted(unseen_scores.values(), reverse=True)[:10]
        assert list(dict(recs).values()) == pytest.approx(top_scores)


def test_segments_converge_and_beat_top_category_baseline(spark, shop):
    counts = shop.table(
        "SELECT user_id, p.category, count(*) AS n FROM shop_events JOIN product_catalog p "
        "USING (product_id) WHERE user_id IS NOT NULL AND p.category IS NOT NULL GROUP BY ALL"
    )
    counts = (
        counts.to_pandas()
        .pivot(index="user_id", columns="category", values="n")
        .fillna(0)
    )
    category_shares = counts.div(counts.sum(axis=1), axis=0)

    def compute_squared_distances(labels):
        return (
            (category_shares - category_shares.groupby(labels).transform("mean")) ** 2
        ).sum(axis=1)

    segments_df = models.shopper_segments(spark, shop.dir)
    segments_pdf = segments_df.toPandas().set_index("user_id").sort_index()
    assert segments_pdf["events"].to_dict() == counts.sum(axis=1).to_dict()
    assert segments_pdf["segment"].between(0, 7).all()
    assert np.allclose(
        segments_pdf["distance"], compute_squared_distances(segments_pdf["segment"])
    )

    centroids = category_shares.groupby(segments_pdf["segment"]).mean().to_numpy()
    min_distances = (
        ((category_shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (min_distances < segments_pdf["distance"] - 1e-9).mean() <= 0.01
    top_category = category_shares.idxmax(axis=1)
    largest_categories = top_category.value_counts().sort_index().nlargest(7).index
    baseline_distances = compute_squared_distances(
        top_category.where(top_category.isin(largest_categories), "all the others")
    )
    assert segments_pdf["distance"].sum() <= baseline_distances.sum() + 1e-9
    assert_same_rows(models.shopper_segments(spark, shop.dir), segments_df)


def test_learned_vectors_cluster_by_category(spark, learning_shop, tmp_path):
    shop, is_large = learning_shop
    embeddings = as_tuples(
        models.learned_product_vectors(spark, shop.dir, str(tmp_path))
    )
    click_counts_sql = f"WITH {CLICKS} SELECT product_id, count(*) AS n FROM clicks GROUP BY 1 HAVING n >= 5"
    assert_same_rows([row[:2] for row in embeddings], shop.rows(click_counts_sql))
    assert np.allclose(
        np.linalg.norm(np.reshape([row[2] for row in embeddings], (-1, 16)), axis=1), 1
    )

    category_by_product = dict(
        shop.rows("SELECT product_id, category FROM product_catalog")
    )
    frequent_products = [
        (category_by_product.get(product), vector)
        for product, event_count, vector in embeddings
        if event_count >= 20
    ]
    labelled_vectors = [
        (category, vector)
        for category, vector in frequent_products
        if category is not None
    ]
    categories, vectors = (np.array(column) for column in zip(*labelled_vectors))
    nearest_indices = (vectors @ vectors.T - 9 * np.eye(len(labelled_vectors))).argmax(
        axis=1
    )
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics.products == len(labelled_vectors)
    assert metrics.agreement == pytest.approx(
        (categories[nearest_indices] == categories).mean(), abs=1e-3
    )
    if is_large:
        assert metrics.products >= 100
        assert metrics.agreement >= metrics.chance + 0.25


def test_learned_recs_are_unseen_and_beat_popularity_baseline(
    spark, learning_shop, tmp_path
):
    shop, is_large = learning_shop
    training_sets = load_product_sets_by_user(shop, "received_ms < now_ms - 900000")
    holdout_sets = load_product_sets_by_user(shop, "received_ms >= now_ms - 900000")
    user_counts = Counter(
        product for products in training_sets.values() for product in products
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )

    recs_by_user = group_lists_by_user(
        models.learned_recs(spark, shop.dir, str(tmp_path))
    )
    assert set(recs_by_user) <= set(training_sets)
    hits = baseline_hits = 0
    for user_id, seen in training_sets.items():
        recs, clicked = dict(recs_by_user[user_id]), holdout_sets.get(user_id, set())
        assert (
            len(recs)
            == len(recs_by_user[user_id])
            == min(10, len(user_counts) - len(seen))
        )
        assert all(product in user_counts and product not in seen for product in recs)
        assert list(recs.values()) == sorted(recs.values(), reverse=True)
        baseline_recs = [
            product
            for product in popular_products[: len(seen) + 10]
            if product not in seen
        ][:10]
        hits += len(clicked & set(recs))
        baseline_hits += len(clicked & set(baseline_recs))
    assert tuple(read_quality_metrics(spark, tmp_path)) == (hits, baseline_hits)
    if is_large:
        assert len(training_sets) >= 500
        assert hits >= baseline_hits > 0


def test_propensity_beats_its_baselines(spark, learning_shop, tmp_path):
    shop, is_large = learning_shop
    ground_truth = shop.rows(
        f"""WITH {CLICKS}
        SELECT receipt_id, EXISTS (
            FROM clicks p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
            AND p.product_id = c.product_id AND p.received_ms - c.received_ms BETWEEN 1 AND 600000
        ), event_type IS NOT DISTINCT FROM 'cart'
        FROM clicks c WHERE now_ms - received_ms BETWEEN 600000 AND 1500000 ORDER BY 1"""
    )
    predictions = sorted(
        as_tuples(models.purchase_propensity(spark, shop.dir, str(tmp_path)))
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in ground_truth]
    _, purchased, is_cart = map(np.array, zip(*ground_truth))
    probabilities = np.array([row[2] for row in predictions])

    def compute_auc(scores):
        negative_scores = np.sort(scores[~purchased])
        rank_sums = sum(
            np.searchsorted(negative_scores, scores[purchased], side)
            for side in ("left", "right")
        )
        return rank_sums.mean() / 2 / len(negative_scores)

    def compute_log_loss(probs):
        return -np.log(np.where(purchased, probs, 1 - probs)).mean()

    metrics = read_quality_metrics(spark, tmp_path)
    expected = (
        compute_auc(probabilities),
        compute_auc(is_cart),
        compute_log_loss(probabilities),
        compute_log_loss(purchased.mean()),
    )
    assert tuple(metrics) == pytest.approx(expected)
    if is_large:
        assert min(purchased.sum(), (~purchased).sum()) >= 100
        assert metrics.auc >= metrics.cart_rule_auc - 0.01
        assert metrics.log_loss < metrics.constant_log_loss
    assert PipelineModel.load(str(next((tmp_path / "models").iterdir()))).stages


def test_model_reranks_only_tracked_products(spark, shop):
    recs_by_user = group_lists_by_user(recommend.stream_model_rerank(spark, shop.dir))
    for user_id, clicks in by_hand.load_clicks_by_user(shop).items():
        *_, final_state = by_hand.compute_states(clicks)
        scores = {product: score for product, score, _ in recs_by_user[user_id]}
        predictions = [prediction for _, _, prediction in recs_by_user[user_id]]
        assert len(scores) == min(10, len(final_state))
        assert scores == pytest.approx(
            {product: final_state[product][0] for product in scores}
        )
        assert predictions == pytest.approx(sorted(predictions, reverse=True), abs=1e-9)
    assert len({rec[-1] for recs in recs_by_user.values() for rec in recs}) > 20


def test_model_loaded_from_path_can_reverse_ranking(spark, tmp_path):
    event_types = {"a": "purchase", "b": "cart", "c": "view"}
    clicks = [
        (n, "u", event_types[product], None, product, None, 0)
        for n, product in enumerate(event_types)
    ]
    data_dir = write_tables(tmp_path / "data", shop_events=clicks, product_catalog=[])
    score_inverter = SQLTransformer(
        statement="SELECT *, 1 / score AS prediction FROM __THIS__"
    )
    PipelineModel([score_inverter]).save(f"{tmp_path}/model")
    assert group_lists_by_user(
        recommend.stream_model_rerank(spark, data_dir, model=f"{tmp_path}/model")
    ) == {"u": [["c", 1.0, 1.0], ["b", 4.0, 0.25], ["a", 8.0, 0.125]]}
    with pytest.raises(AnalysisException):
        recommend.stream_model_rerank(
            spark, data_dir, f"{tmp_path}/out", model=f"{tmp_path}/missing"
        )
    assert not (tmp_path / "out").exists()


def test_wall_clock_sweeps_refresh_idle_users(spark, shop):
    start_ms = time.time() * 1000
    recs_by_user = group_lists_by_user(
        recommend.recommend_stream_wall_clock(spark, shop.dir)
    )
    end_ms = time.time() * 1000
    min_decay_factor = 0.5 ** ((end_ms - start_ms) / 120_000)
    max_decay_factor = 0.5 ** (2000 / 120_000)
    for user_id, clicks in by_hand.load_messages_by_user(shop).items():
        total_weights = Counter()
        for _, _, product, event_type in clicks:
            total_weights[product] += by_hand.WEIGHTS.get(event_type, 1.0)
        del total_weights[None]
        assert len(recs_by_user[user_id]) == min(10, len(total_weights))
        for product, _, _, score, updated_ms, expires_ms in recs_by_user[user_id]:
            assert score < total_weights[product]
            assert (
                len(total_weights) > 50
                or score >= total_weights[product] * min_decay_factor
            )
            assert (
                len(clicks) > 1
                or score <= total_weights[product] * max_decay_factor + 1e-4
            )
            assert start_ms < updated_ms == expires_ms - 30_000 < end_ms
