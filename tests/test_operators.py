"""Test operators on inputs the sample data lacks: long time spans, long chains, large catalogs."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from clickglow import Scoring
from clickglow.jobs import catalog as catalog_jobs
from clickglow.jobs.affinity import PART_COLUMNS
from clickglow.learning import factors
from clickglow.operators import (
    assignment,
    catalog,
    look_alikes,
    messages,
    point_in_time,
    product_graph,
    replay,
    running,
    scoring,
    traffic,
    vector_search,
)
from clickglow.sources.tables import read_table
from tests import by_hand
from tests.support import as_tuples, assert_same_rows, make_clicks_df

SCORING = Scoring()


def test_scoring_implementations_differ_only_in_eviction(spark):
    events_df = make_clicks_df(spark, [("u", "view", "a", 0), ("u", "view", "a", 600)])
    assert scoring.affinity_scores(events_df, 600_000, SCORING).first().score == 1.03125
    assert replay.replay_clicks(events_df, SCORING).first().scores == [1.03125]
    with_eviction = running.final_affinity(events_df, SCORING).first()
    assert (with_eviction.score, with_eviction.restarts) == (pytest.approx(1.0), 1)


def test_scores_ignore_clicks_after_as_of_time(spark):
    events_df = make_clicks_df(
        spark, [("u", "cart", "a", 0), ("u", "purchase", "a", 121)]
    )
    assert as_tuples(scoring.live_scores(events_df, 120_000, SCORING)) == [
        ("u", "a", 2.0)
    ]


@pytest.mark.parametrize(
    "pause_s", [0.0005, 0.1, 30], ids=["dense", "turning over", "sparse"]
)
def test_sliced_replay_of_hot_key_matches_reference_state(spark, at_scale, pause_s):
    rng = random.Random(1)
    event_types = ["view"] * 6 + ["search", "cart", "purchase"]
    hot_key_clicks = [
        (
            "guest",
            rng.choice(event_types),
            f"p{int(300 * rng.random() ** 3)}",
            i * pause_s,
        )
        for i in range(3000)
    ]
    other_clicks = [(f"u{i}", "view", "a", 0) for i in range(6000)]
    *_, final_state = by_hand.compute_states(
        [
            (round(at_s * 1000), 0, product, event_type)
            for _, event_type, product, at_s in hot_key_clicks
        ]
    )
    replayed_df = replay.replay_clicks(
        make_clicks_df(spark, hot_key_clicks + other_clicks), SCORING
    )
    guest_df = replayed_df.filter("user_id = 'guest'").select("products", "scores")
    assert_same_rows(
        guest_df, [(list(final_state), [score for score, _ in final_state.values()])]
    )


def test_running_sums_do_not_overflow_over_a_year(spark, at_scale):
    clicks = [
        ("u", "view", "a", day * 86_400 + offset_s)
        for day in range(365)
        for offset_s in (0, 120)
    ]
    events_df = make_clicks_df(spark, clicks)
    scores = sorted(as_tuples(running.running_affinity(events_df, SCORING)))
    assert [row[-1] for row in scores] == pytest.approx([1.0, 1.5] * 365)
    assert running.final_affinity(events_df, SCORING).first().restarts == 364
    lookups_df = events_df.selectExpr(
        "receipt_id AS id", "user_id", "product_id", "received_ms AS at_ms"
    )
    top_n_df = point_in_time.top_n_at(events_df, lookups_df, SCORING, [120]).select(
        "id", "scores"
    )
    assert [score for _, (score,) in sorted(as_tuples(top_n_df))] == pytest.approx(
        [1.0, 1.5] * 365
    )


def test_cumulative_active_users_carry_over_days_without_clicks(spark):
    clicks = [
        (f"u{day + i}", "view", "a", day * 86_400 - 60 * i)
        for day in (1, 2, 9)
        for i in (0, 1)
    ]
    estimates = sorted(as_tuples(traffic.active_users(make_clicks_df(spark, clicks))))
    assert [row[3:] for row in estimates] == [
        (1, 1),
        (2, 2),
        (1, 3),
        (2, 3),
        (1, 4),
        (2, 5),
    ]


def test_each_long_chain_forms_one_connected_component(spark):
    chain_df = spark.range(6000).filter("id <> 4000").orderBy(F.hash("id"))
    edges_df = chain_df.selectExpr("string(id) AS one", "string(id + 1) AS other")
    components = as_tuples(
        product_graph.connected_components(edges_df, links_per_run=20)
    )
    assert sorted(Counter(component for _, component in components).values()) == [
        2000,
        4001,
    ]


def test_vector_search_over_many_cells_is_exact(spark):
    rng = np.random.default_rng(3)
    item_vectors = np.repeat(rng.normal(size=(6, 4)), 50, axis=0) + 0.2 * rng.normal(
        size=(300, 4)
    )
    item_vectors[:80] = item_vectors[0]
    user_vectors = rng.normal(size=(25, 4))
    seen_mask = rng.random((25, 300)) < np.linspace(0, 0.99, 25)[:, None]

    def make_vectors_df(matrix, id_col):
        rows = [(f"{i:03}", row.tolist()) for i, row in enumerate(matrix)]
        return spark.createDataFrame(rows, f"{id_col} string, vector array<double>")

    seen_pairs = [(f"{user:03}", f"{item:03}") for user, item in np.argwhere(seen_mask)]
    result_df = vector_search.top_unseen_items(
        make_vectors_df(user_vectors, "user_id"),
        make_vectors_df(item_vectors, "product_id"),
        spark.createDataFrame(seen_pairs, "user_id string, product_id string"),
        count=10,
        cell_size=30,
    )
    actual = as_tuples(result_df)
    expected = [
        (f"{user:03}", rank, float(score))
        for user, scores in enumerate(user_vectors @ item_vectors.T)
        for rank, score in enumerate(
            sorted(scores[~seen_mask[user]], reverse=True)[:10], 1
        )
    ]
    assert_same_rows([(user, rank, score) for user, rank, _, score in actual], expected)
    assert not {(user, item) for user, _, item, _ in actual} & set(seen_pairs)


def test_finds_similar_users_regardless_of_set_size(spark):
    rng = random.Random(5)
    product_sets = {
        f"u{i}": {f"p{int(60 * rng.random() ** 2)}" for _ in range(8)}
        for i in range(150)
    }
    product_sets |= {f"clone{i}": {"p0"} for i in range(100)}
    product_sets |= {
        f"crawler{i}": {f"q{j}" for j in range(900 * i, 900 * i + 2100)}
        for i in range(2)
    }
    product_sets |= {
        f"twin{i}": {f"t{i // 2}-{j}" for j in range(2001)} for i in range(20)
    }
    product_sets |= {f"loner{i}": {f"own{i}"} for i in range(3000)}
    events_df = make_clicks_df(
        spark,
        [
            (user, "view", product, 0)
            for user in product_sets
            for product in product_sets[user]
        ],
    )
    matches = as_tuples(look_alikes.find_similar_users(events_df, min_yield=0))
    assert len(matches) == by_hand.count_similar_sets(product_sets)
    assert ("crawler0", "crawler1", 0.4) in matches
    assert {(f"twin{i}", f"twin{i ^ 1}", 1.0) for i in range(20)} <= set(matches)


def test_similarity_search_compares_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(7)
    pair_counts = []
    original_compare = look_alikes._compared
    product_sets = {
        f"u{i}": {f"p{int(80 * rng.random() ** 2)}" for _ in range(6)}
        for i in range(600)
    }

    def count_and_compare(pairs_df, *args, **kwargs):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, *args, **kwargs)

    monkeypatch.setattr(look_alikes, "_compared", count_and_compare)
    events_df = make_clicks_df(
        spark,
        [
            (user, "view", product, 0)
            for user in product_sets
            for product in product_sets[user]
        ],
    )
    assert (
        look_alikes.find_similar_users(events_df).count()
        >= 0.9 * by_hand.count_similar_sets(product_sets)
        > 0
    )
    assert sum(pair_counts) < 10 * len(product_sets)


def test_factors_do_not_depend_on_partitioning(spark, rough):
    def compute_recommendations(df):
        model = factors.Recommender.from_factors(factors.factorize(df, SCORING, size=4))
        return sorted(as_tuples(model.recommend(5)))

    events_df = read_table(spark, rough.dir, "shop_events")
    assert compute_recommendations(events_df) == compute_recommendations(
        events_df.repartition(7, "receipt_id")
    )


def test_click_encoding_round_trips(spark, rough):
    events_df = read_table(spark, rough.dir, "shop_events")
    parsed_df = messages.parse_messages(messages.encode_clicks(events_df))
    fields = [
        *messages.CLICK_FIELDS[:-1],
        unix_millis(col("event_ts").cast("timestamp")),
    ]
    assert_same_rows(parsed_df.select(fields), events_df.select(fields))


@pytest.mark.parametrize("ids", [["a", "a"], ["a", None]])
def test_rejects_catalog_with_null_or_duplicate_ids(spark, ids):
    with pytest.raises(ValueError, match="null or repeated"):
        catalog.require_unique_ids(spark.createDataFrame(zip(ids), "product_id string"))


def test_loads_catalog_from_another_table_with_column_mapping(spark, rough):
    catalog_df = catalog_jobs.load_catalog(spark, rough.dir, "part", PART_COLUMNS)
    expected = rough.rows("SELECT p_partkey::VARCHAR, p_name, p_retailprice FROM part")
    assert_same_rows(catalog_df.select("product_id", "title", "price"), expected)


def test_labels_are_assigned_in_proportion_to_weights(spark):
    labelled_df = assignment.with_label(
        spark.range(8000), "id", {"a": 3, "never": 0, "b": 1}, "salt"
    )
    counts = dict(as_tuples(labelled_df.groupBy("label").count()))
    assert counts == pytest.approx({"a": 6000, "b": 2000}, rel=0.05)
