"""Test jobs against Python reference implementations where exact results are awkward in SQL."""

import json
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from clickglow.jobs import affinity, catalog, models, recommend, serving, storefront
from clickglow.jobs.common_sql import LAST_UPDATES, PARSED, RANKED_CLICKS
from clickglow.sinks.tables import VersionedTable
from tests import by_hand
from tests.support import as_tuples, assert_same_rows


def compute_final_states(shop):
    clicks_by_user = by_hand.load_clicks_by_user(shop)
    return {
        user_id: list(by_hand.compute_states(clicks))[-1]
        for user_id, clicks in clicks_by_user.items()
    }


def compute_baseline_lists(shop, top_n):
    sql = f"""WITH {RANKED_CLICKS}
        SELECT user_id, list(product_id ORDER BY rank), list(score ORDER BY rank)
        FROM ranked WHERE rank <= {top_n} GROUP BY ALL"""
    return shop.rows(sql)


def load_listings(shop):
    return dict(
        shop.rows("SELECT product_id, struct_pack(title, price) FROM product_catalog")
    )


def format_price(price):
    return None if price is None else np.format_float_positional(price, trim="0")


def compute_final_lists(shop, lag_ms="0"):
    """Return recommendations after all messages, each delayed by ``lag_ms``, and a final sweep."""
    end_ms = shop.value(
        f"SELECT max(epoch_ms(arrived_at) + {lag_ms}) FROM topic_messages"
    )
    listings, entries = load_listings(shop), []
    for user_id, clicks in by_hand.load_messages_by_user(shop, lag_ms).items():
        state = by_hand.step(by_hand.simulate_with_sweeps(clicks, end_ms)[0], end_ms)
        for rank, (product, (score, _)) in enumerate(list(state.items())[:10], 1):
            title, price = listings.get(product, (None, None))
            entries.append((user_id, rank, product, title, price, round(score, 4)))
    return entries


@pytest.mark.parametrize(
    "job", [affinity.affinity_replay_on_event, recommend.stream_affinity]
)
def test_replay_and_checkpoint_match_reference_state(spark, shop, job):
    expected = [
        (user_id, product, rank, score, anchor_ms)
        for user_id, state in compute_final_states(shop).items()
        for rank, (product, (score, anchor_ms)) in enumerate(state.items(), 1)
    ]
    assert_same_rows(job(spark, shop.dir), expected)


def test_replay_agreement(spark, shop):
    now_ms = shop.value("SELECT max(received_ms) FROM shop_events")
    states = compute_final_states(shop)
    expected = []
    for user_id, baseline, _ in compute_baseline_lists(shop, 10):
        replayed = tuple(by_hand.step(states[user_id], now_ms))[:10]
        overlap = len(set(baseline) & set(replayed))
        expected.append(
            (user_id, len(baseline), len(replayed), overlap, baseline == replayed)
        )
    assert_same_rows(affinity.replay_agreement(spark, shop.dir), expected)


def test_stream_writes_final_lists_to_store(spark, shop, tmp_path):
    assert_same_rows(
        recommend.recommend_stream(spark, shop.dir, str(tmp_path)),
        compute_final_lists(shop),
    )
    rejected_sql = f"""WITH {PARSED} SELECT msg_offset, arrived_at, msg_value
        FROM parsed JOIN topic_messages USING (partition_no, msg_offset) WHERE user_id IS NULL"""
    quarantine_df = VersionedTable(spark, f"{tmp_path}/store/quarantine").read()
    assert_same_rows(
        quarantine_df.select("msg_offset", "arrived_at", "msg_value"),
        shop.rows(rejected_sql),
    )


def test_both_write_modes_persist_final_lists_to_kv_store(spark, shop):
    expected = [
        (
            mode,
            f"recs:{{{user_id}}}",
            product,
            score,
            f"{title}|{format_price(price)}",
            30,
        )
        for user_id, _, product, title, price, score in compute_final_lists(shop)
        for mode in ("batched", "per_row")
    ]
    assert_same_rows(recommend.recommend_stream_kv(spark, shop.dir), expected)


def test_late_partition_gets_full_weight_at_consumption_time(spark, shop):
    late_partition = shop.value(
        "SELECT partition_no FROM topic_messages GROUP BY 1 ORDER BY -count(*), 1"
    )
    expected = compute_final_lists(
        shop, lag_ms=f"if(partition_no = {late_partition}, 180000, 0)"
    )
    assert_same_rows(
        recommend.recommend_stream_late_partition(spark, shop.dir), expected
    )


def test_scorer_handover_preserves_scores_timers_and_offsets(spark, shop):
    ((first_ms, last_ms),) = shop.rows(
        "SELECT min(received_ms), max(received_ms) FROM shop_events"
    )
    cutover_ms = (first_ms + last_ms) // 2
    expected = []
    phases = [
        ("old", first_ms, cutover_ms, 120_000),
        ("new", cutover_ms + 1, last_ms, 600_000),
    ]
    for user_id, clicks in by_hand.load_clicks_by_user(shop).items():
        state, next_sweep_ms = {}, None
        for phase, start_ms, end_ms, half_life_ms in phases:
            phase_clicks = [click for click in clicks if start_ms <= click[0] <= end_ms]
            state, _, next_sweep_ms = by_hand.simulate_with_sweeps(
                phase_clicks,
                end_ms + 1,
                state,
                next_sweep_ms,
                half_life_ms=half_life_ms,
            )
            for rank, (product, entry) in enumerate(state.items(), 1):
                expected.append((phase, user_id, product, rank, *entry, next_sweep_ms))
    assert_same_rows(recommend.scorer_handover(spark, shop.dir), expected)


def test_default_saved_model_boosts_higher_priced_products(spark, shop):
    listings, expected = load_listings(shop), []
    for user_id, state in compute_final_states(shop).items():
        entries = []
        for product, (score, _) in state.items():
            title, price = listings.get(product, (None, None))
            boost = 0.02 * price if price is not None and 0 <= price < np.inf else 0
            entries.append((product, title, price, score, score + boost))
        entries.sort(key=lambda entry: (-round(entry[-1], 9), entry[0]))
        expected += [
            (user_id, rank, *entry) for rank, entry in enumerate(entries[:10], 1)
        ]
    assert_same_rows(recommend.recommend_stream_saved_model(spark, shop.dir), expected)


def test_bulk_kv_read_returns_unexpired_lists_for_requesting_users(spark, shop):
    is_unexpired = "updated_ms + 1800000 > (SELECT max(updated_ms) FROM rec_updates)"
    recs_by_user = dict(
        shop.rows(
            f"WITH {LAST_UPDATES} SELECT user_id, recs FROM last_updates WHERE {is_unexpired}"
        )
    )
    expected = []
    for (user_id,) in shop.rows(
        "SELECT DISTINCT user_id FROM page_requests WHERE user_id NOTNULL"
    ):
        recs = sorted(
            recs_by_user.get(user_id, ()),
            key=lambda rec: (rec[3], rec[0]),
            reverse=True,
        )
        for rank, (product, title, price, score) in enumerate(recs, 1):
            title = None if title == "None" else title
            price = price if price is not None and np.isfinite(price) else None
            expected.append((user_id, rank, product, score, title, price))
        if not recs:
            expected.append((user_id, 0, None, None, None, None))
    assert_same_rows(serving.read_kv_bulk(spark, shop.dir), expected)


def test_restart_matches_uninterrupted_run(spark, shop):
    expected = []
    for user_id, clicks in by_hand.load_messages_by_user(shop).items():
        *_, state = by_hand.compute_states(clicks)
        summary = (len(state), list(state)[:10], by_hand.total(state))
        expected.append((user_id, len(clicks), clicks[-1][0], *summary))
    assert_same_rows(recommend.recommend_stream_restart(spark, shop.dir), expected)


def test_warm_start_initializes_from_saved_state(spark, shop):
    saved_states = by_hand.load_saved_states(shop)
    expected = []
    for user_id, clicks in by_hand.load_clicks_by_user(shop).items():
        states = by_hand.compute_states(clicks, saved_states.get(user_id))
        summaries = [(len(state), by_hand.total(state)) for state in states]
        expected.append((user_id, len(clicks), *summaries[0], *summaries[-1]))
    assert_same_rows(recommend.recommend_stream_warm_start(spark, shop.dir), expected)


def test_list_is_emitted_after_every_click(spark, shop):
    expected = []
    for user_id, clicks in by_hand.load_clicks_by_user(shop).items():
        for (received_ms, receipt_id, *_), state in zip(
            clicks, by_hand.compute_states(clicks)
        ):
            top_score = next((round(score, 4) for score, _ in state.values()), None)
            expected.append(
                (
                    receipt_id,
                    user_id,
                    received_ms,
                    list(state)[:10],
                    len(state),
                    top_score,
                )
            )
    assert_same_rows(recommend.stream_updates(spark, shop.dir), expected)


def test_sweep_timers_fire_until_state_eviction(spark, shop):
    expected = [
        (user_id, *lifetime)
        for user_id, clicks in by_hand.load_clicks_by_user(shop).items()
        for lifetime in by_hand.simulate_with_sweeps(clicks)[1]
    ]
    assert_same_rows(recommend.stream_sweep_timers(spark, shop.dir), expected)


def test_vector_rerank(spark, shop):
    unit_vectors = by_hand.unit_vectors(shop)
    expected = []
    for user_id, state in compute_final_states(shop).items():
        scores = {product: score for product, (score, _) in state.items()}
        profile = by_hand.profile(scores, unit_vectors)
        boosted = {
            product: score
            * (1 + float(unit_vectors.get(product, np.zeros(16)) @ profile))
            for product, score in scores.items()
        }
        top_products = sorted(
            boosted, key=lambda product: (-round(boosted[product], 9), product)
        )[:10]
        for rank, product in enumerate(top_products, 1):
            expected.append((user_id, rank, product, scores[product], boosted[product]))
    assert_same_rows(recommend.stream_vector_rerank(spark, shop.dir), expected)


def test_hash_buckets_and_weighted_labels(spark, shop):
    request_ids = [
        key for (key,) in shop.rows("SELECT DISTINCT request_id FROM page_requests")
    ]
    bucket_counts = {"u": 10_000, "a": 100, "b": 100, "c": 1_000_003}
    buckets = [
        (key, *(by_hand.bucket(key, *spec) for spec in bucket_counts.items()))
        for key in request_ids
    ]
    labels = ["view"] * 70 + ["search"] * 15 + ["cart"] * 12 + ["purchase"] * 3
    assert_same_rows(catalog.hash_bucket(spark, shop.dir), buckets)
    assert_same_rows(
        catalog.weighted_assign(spark, shop.dir),
        [(key, a, labels[a]) for key, _, a, _, _ in buckets],
    )


def test_sticky_category_assignment_and_product_selection(spark, shop):
    products_by_category = defaultdict(list)
    catalog_sql = "FROM product_catalog WHERE category IS NOT NULL ORDER BY catalog_pos, product_id"
    for category, product in shop.rows(f"SELECT category, product_id {catalog_sql}"):
        products_by_category[category].append(product)
    categories = list(products_by_category)
    assignments = []
    selections = []
    requests = shop.rows(
        "SELECT DISTINCT request_id, user_id, category FROM page_requests"
    )
    for key, user_id, category in requests:
        bucket = by_hand.bucket(key, "c", 1_000_003)
        group = products_by_category.get(category, [])
        selections.append(
            (key, category, len(group), group[bucket % len(group)] if group else None)
        )
        if user_id is not None:
            sticky_category = categories[
                by_hand.bucket(user_id, "u", 10_000) % len(categories)
            ]
            is_resampled = by_hand.bucket(key, "b", 100) >= 80
            sampled_category = categories[bucket % len(categories)]
            assignments.append(
                (
                    key,
                    user_id,
                    sticky_category,
                    is_resampled,
                    sampled_category if is_resampled else sticky_category,
                )
            )
    assert_same_rows(catalog.sticky_assign(spark, shop.dir), assignments)
    assert_same_rows(catalog.pick_in_group(spark, shop.dir), selections)


def test_batched_writer_sends_each_users_latest_list_in_one_flush(spark, shop):
    expected = []
    for user_id, recs in shop.rows(
        f"WITH {LAST_UPDATES} SELECT user_id, recs FROM last_updates"
    ):
        key = f"recs:{{{user_id}}}"
        meta_key = f"recs:{{{user_id}}}:meta"
        packed_meta = [
            f"{product}={title}|{format_price(price)}"
            for product, title, price, _ in recs
        ]
        commands = [
            ("delete", key, [meta_key]),
            (
                "add_scores",
                key,
                [f"{product}={score:.4f}" for product, _, _, score in recs],
            ),
            ("set_meta", meta_key, packed_meta),
            ("expire", key, ["30"]),
            ("expire", meta_key, ["30"]),
        ]
        sent_commands = commands if recs else commands[:1]
        expected += [
            (user_id, seq, *command) for seq, command in enumerate(sent_commands, 1)
        ]

    recorded = as_tuples(serving.write_kv_batched(spark, shop.dir))
    assert_same_rows([row[:-1] for row in recorded], expected)
    flushes = {(row[0], row[-1]) for row in recorded}
    assert len(flushes) == len({user_id for user_id, _ in flushes})
    assert max(Counter(flush_id for _, flush_id in flushes).values()) <= 1000


def test_pagerank_matches_stationary_distribution(spark, shop):
    paths = [
        [product for _, _, product, _ in clicks if product is not None]
        for clicks in by_hand.load_clicks_by_user(shop).values()
    ]
    node_ids = {
        product: i
        for i, product in enumerate({node for path in paths for node in path})
    }
    edges = [
        (node_ids[a], node_ids[b])
        for path in paths
        for a, b in pairwise(path)
        if a != b
    ]
    sources, targets = np.array(edges).T
    out_degree, in_degree = (
        np.bincount(nodes, minlength=len(node_ids)) for nodes in (sources, targets)
    )
    ranks = np.full(len(node_ids), 1 / len(node_ids))
    for _ in range(300):
        ranks = 0.85 * np.bincount(
            targets, ranks[sources] / out_degree[sources], len(node_ids)
        )
        ranks += (1 - ranks.sum()) / len(node_ids)
    expected = zip(node_ids, ranks.tolist(), in_degree.tolist(), out_degree.tolist())
    assert_same_rows(
        storefront.product_walk_rank(spark, shop.dir), expected, tolerance=1e-7
    )


def test_event_weights_match_ridge_regression_solution(spark, shop):
    last_ms = shop.value("SELECT max(received_ms) FROM shop_events")
    histories = shop.rows(
        "SELECT list(received_ms), list(event_type) FROM shop_events "
        "WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id, product_id"
    )
    features, targets = list(np.eye(5)), [0.0] * 5
    for timestamps, event_types in histories:
        is_type = np.array(
            [
                [event_type == name for event_type in event_types]
                for name in by_hand.WEIGHTS
            ]
        )
        for as_of_ms in (
            as_of_ms for as_of_ms in timestamps if as_of_ms <= last_ms - 600_000
        ):
            ages = as_of_ms - np.array(timestamps)
            features.append(
                [1, *np.log1p(is_type @ ((ages >= 0) * 0.5 ** (abs(ages) / 120_000)))]
            )
            targets.append((is_type[3] & (ages < 0) & (ages >= -600_000)).any())
    coefficients = np.linalg.lstsq(np.array(features), np.array(targets, float))[0]
    expected = zip(["intercept", *by_hand.WEIGHTS], coefficients.tolist())
    assert_same_rows(
        models.learned_event_weights(spark, shop.dir), expected, tolerance=1e-7
    )
