"""Test the scoring rule and its timers for a single user, without Spark."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickglow import Scoring
from clickglow.operators.interests import Interests
from clickglow.streaming.scorer import ScorerRule
from clickglow.streaming.shopper import (
    RankedList,
    ScorerOptions,
    ShopperState,
    TimingMode,
)
from tests import by_hand

SCORING = Scoring()
FOREVER_MS = 10**12

histories = st.lists(
    st.tuples(
        st.sampled_from(
            [0, 0, 1, 1999, 2000, 60_000, 120_000, 240_000, 520_000, 10**9]
        ),
        st.sampled_from([None, *"abcdefg"]),
        st.sampled_from([*by_hand.WEIGHTS, None]),
    ),
    min_size=1,
    max_size=40,
)


def as_clicks(history):
    at_ms, clicks = 0, []
    for click_id, (gap_ms, product, event_type) in enumerate(history):
        at_ms += gap_ms
        clicks.append((at_ms, click_id, product, event_type))
    return clicks


def held(interests):
    return dict(zip(interests.products, interests.scores()))


def build_shopper_state(timing_mode, *clicks):
    state = ShopperState(SCORING, ScorerOptions(timing_mode), "u", None)
    list(state.apply_clicks((at_ms, 0, product, 1.0, 1) for at_ms, product in clicks))
    return state


@given(histories, st.integers(1, 6))
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
def test_interests_match_reference_implementation(history, max_tracked):
    interests, expected = (
        Interests(replace(SCORING, max_tracked=max_tracked, top_n=1), 0),
        {},
    )
    for at_ms, _, product, event_type in as_clicks(history):
        interests.step(at_ms, product, by_hand.WEIGHTS.get(event_type, 1.0))
        expected = by_hand.step(expected, at_ms, product, event_type, max_tracked)
        assert interests.products == list(expected)
        assert interests.scores() == pytest.approx(
            [score for score, _ in expected.values()]
        )


@given(histories, st.integers(1, 40))
@settings(max_examples=60, deadline=None, derandomize=True, database=None)
def test_sweep_counts_match_simulation_for_any_batch_size(history, batch_size):
    clicks, saved_state, ranked_lists = as_clicks(history), None, []
    for start in range(0, len(clicks), batch_size):
        batch = clicks[start : start + batch_size]
        state = ShopperState(
            SCORING, ScorerOptions(TimingMode.EVENT_CLOCK), "u", saved_state
        )
        weighted_clicks = [
            (*click[:3], by_hand.WEIGHTS.get(click[3], 1.0), 1) for click in batch
        ]
        ranked_lists += [
            *state.apply_clicks(weighted_clicks),
            *state.sweep_before(batch[-1][0]),
        ]
        saved_state = state.stored()
    ranked_lists += state.sweep_before(FOREVER_MS)
    active_periods = [
        [row.started_ms, row.updated_ms, row.clicks, row.sweeps] for row in ranked_lists
    ]
    assert active_periods == by_hand.simulate_with_sweeps(clicks)[1]
    assert all(row.cause == "cleared" and row.products == [] for row in ranked_lists)
    assert state.stored() is None


def test_click_weight_is_added_to_decayed_score():
    interests = Interests(SCORING, 0)
    interests.step(0, "a", 1.0)
    interests.step(60_000, "a", 4.0)
    assert held(interests) == pytest.approx({"a": 4 + 0.5**0.5})


def test_single_view_is_evicted_between_518_and_520_seconds():
    interests = Interests(SCORING, 0, ["a"], [1.0])
    interests.step(518_000)
    assert interests.products == ["a"]
    interests.step(520_000)
    assert interests.products == []


def test_low_scoring_new_product_does_not_accumulate_when_state_is_full():
    interests = Interests(SCORING, 0, map(str, range(50)), [4.0] * 50)
    for _ in range(5):
        interests.step(0, "late", 1.0)
    assert "late" not in interests.products


def test_near_tie_preserves_order_only_while_rounded_scores_are_equal():
    interests = Interests(SCORING, 0, ["a"], [1 - 4e-10])
    expected = {"a": (1 - 4e-10, 0)}
    orderings = set()
    for at_ms in range(0, 20_000, 1000):
        product = None if at_ms else "b"
        interests.step(at_ms, product, 1.0)
        expected = by_hand.step(expected, at_ms, product)
        assert interests.products == list(expected)
        orderings.add("".join(expected))
    assert orderings == {"ab", "ba"}


def test_late_click_gets_full_weight():
    interests = Interests(SCORING, 120_000, ["a"], [1.0])
    interests.step(0, "b", 4.0)
    assert held(interests) == {"b": 4.0, "a": 1.0}


def test_activity_does_not_postpone_a_sweep():
    assert (
        build_shopper_state(TimingMode.WALL_CLOCK, (0, "a"), (1000, "b")).due_ms == 2000
    )


def test_overdue_wall_clock_timer_is_replaced_without_firing():
    state = build_shopper_state(TimingMode.WALL_CLOCK, (0, "a"), (3000, "b"))
    assert (state.due_ms, next(state.changed_list()).sweeps) == (5000, 0)


def test_wall_clock_timer_fires_once_at_current_processing_time():
    state = build_shopper_state(TimingMode.WALL_CLOCK, (0, "a"))
    assert not list(state.sweep_before(120_000))
    (ranked_list,) = state.changed_list()
    assert (ranked_list.cause, ranked_list.sweeps, ranked_list.scores) == (
        "sweep",
        1,
        [0.5],
    )
    assert state.due_ms == 122_000


def test_click_without_product_is_cleared_by_first_sweep():
    state = build_shopper_state(TimingMode.EVENT_CLOCK, (0, None))
    (cleared_list,) = state.sweep_before(FOREVER_MS)
    assert (cleared_list.updated_ms, cleared_list.sweeps, state.stored()) == (
        2000,
        1,
        None,
    )


@pytest.mark.parametrize(("due_ms", "cleared_ms"), [(None, 520_000), (700, 518_700)])
def test_restored_state_is_evicted_for_inactive_users(due_ms, cleared_ms):
    initial_state = build_shopper_state(TimingMode.EVENT_CLOCK)
    initial_state.load_saved([("a", 1.0, 0)], due_ms)
    state = ShopperState(
        SCORING, ScorerOptions(TimingMode.EVENT_CLOCK), "u", initial_state.stored()
    )
    assert not list(state.sweep_before(120_000))
    (cleared_list,) = state.sweep_before(FOREVER_MS)
    assert (cleared_list.updated_ms, state.stored()) == (cleared_ms, None)


def test_wall_clock_mode_preaggregates_hot_key_by_product_before_shuffle():
    clicks = [("ab"[n % 2], 1.0 + n % 2, 1, n, n) for n in range(1000)]
    rule = ScorerRule(SCORING, ScorerOptions(TimingMode.WALL_CLOCK))
    partial_aggregates = rule.combine(clicks[:300]) + rule.combine(clicks[300:])
    assert len(partial_aggregates) == 4
    (row,), _, timer_ms = rule.advance(("u", 0), None, partial_aggregates, 5000)
    ranked_list = RankedList(*row[:-1])
    assert (ranked_list.products, ranked_list.scores, ranked_list.clicks) == (
        ["b", "a"],
        [1000, 500],
        1000,
    )
    assert (ranked_list.click_id, timer_ms) == (999, 7001)
