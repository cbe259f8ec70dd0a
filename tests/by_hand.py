"""Naive reference implementations of the scoring rules, used to verify the optimized versions."""

import json
import math
import struct
from collections import Counter, defaultdict

import numpy as np

from clickglow.jobs.common_sql import PARSED

WEIGHTS = {"view": 1.0, "search": 1.5, "cart": 4.0, "purchase": 8.0}


def step(state, now_ms, product=None, event_type=None, cap=50, half_life_ms=120_000):
    """Apply one click or sweep to ``{product: (score, anchor_ms)}`` and return the new state."""
    scores = {
        product_id: score * 0.5 ** (max(0, now_ms - anchor_ms) / half_life_ms)
        for product_id, (score, anchor_ms) in state.items()
    }
    if product is not None:
        scores[product] = scores.get(product, 0.0) + WEIGHTS.get(event_type, 1.0)
    retained = [product_id for product_id in scores if scores[product_id] >= 0.05]
    retained.sort(key=lambda product_id: -round(scores[product_id], 9))
    return {product_id: (scores[product_id], now_ms) for product_id in retained[:cap]}


def compute_states(clicks, state=None):
    """Yield the state after each ``(at_ms, id, product, event_type)`` click, without sweeps."""
    state = state or {}
    for at_ms, _, product, event_type in clicks:
        state = step(state, at_ms, product, event_type)
        yield state


def simulate_with_sweeps(
    clicks, until_ms=math.inf, state=None, due_ms=None, **step_kwargs
):
    """Replay the clicks, executing every sweep due before ``until_ms``.

    Returns the final state, ``[started, cleared, events, sweeps]`` per period, and next sweep time.
    """
    state = state or {}
    periods = [] if due_ms is None else [[None, None, 0, 0]]
    for at_ms, click_id, product, event_type in [*clicks, (until_ms, None, None, None)]:
        while due_ms is not None and due_ms < at_ms:
            state = step(state, due_ms, **step_kwargs)
            periods[-1][1] = due_ms
            periods[-1][3] += 1
            due_ms = due_ms + 2000 if state else None
        if click_id is None:
            return state, periods, due_ms
        if due_ms is None:
            periods.append([at_ms, None, 0, 0])
        state = step(state, at_ms, product, event_type, **step_kwargs)
        periods[-1][2] += 1
        if due_ms is None or due_ms <= at_ms:
            due_ms = at_ms + 2000


def total(state):
    return float(sum(score for score, _ in state.values()))


def load_clicks_by_user(shop):
    return _load_user_histories(
        shop, "", "receipt_id", "shop_events ORDER BY received_ms, receipt_id"
    )


def load_messages_by_user(shop, lag_ms="0"):
    consumed = f"(SELECT * REPLACE (received_ms + {lag_ms} AS received_ms) FROM parsed)"
    ordered = f"{consumed} ORDER BY received_ms, partition_no, msg_offset"
    return _load_user_histories(shop, f"WITH {PARSED}", "msg_offset", ordered)


def load_saved_states(shop):
    """Return the valid ``affinity_state`` payloads, keyed by user id."""

    def is_valid_entry(value):
        is_pair = isinstance(value, list) and len(value) == 2
        return is_pair and all(type(number) in (int, float) for number in value)

    saved_states = {}
    for user_id, payload in shop.rows("SELECT user_id, payload FROM affinity_state"):
        try:
            entries = json.loads(payload or "")
        except ValueError:
            continue
        if isinstance(entries, dict) and all(map(is_valid_entry, entries.values())):
            saved_states[user_id] = entries
    return saved_states


def unit_vectors(shop):
    """Return the valid product embeddings, L2-normalized."""
    normalized = {}
    for product, embedding in shop.rows(
        "SELECT product_id, embedding FROM product_vectors"
    ):
        vector = np.array(embedding or [], float)
        if len(vector) == 16 and np.isfinite(vector).all() and vector.any():
            normalized[product] = vector / np.linalg.norm(vector)
    return normalized


def profile(scores, embeddings):
    """Return the normalized, score-weighted sum of a shopper's product embeddings, or zeros."""
    terms = [
        score * embeddings[product]
        for product, score in scores.items()
        if product in embeddings
    ]
    weighted_sum = sum(terms, np.zeros(16))
    return weighted_sum / (np.linalg.norm(weighted_sum) or 1)


def count_similar_sets(sets):
    """Count the sets that have a Jaccard similarity of at least 0.3 with another set."""
    inverted_index = defaultdict(list)
    for set_id, members in sets.items():
        for member in members:
            inverted_index[member].append(set_id)

    def has_similar_set(set_id):
        overlaps = Counter(
            other for member in sets[set_id] for other in inverted_index[member]
        )
        del overlaps[set_id]
        size = len(sets[set_id])
        return any(
            n / (size + len(sets[other]) - n) >= 0.3 for other, n in overlaps.items()
        )

    return sum(map(has_similar_set, sets))


def bucket(key, salt, n_buckets):
    """Bucket by 32-bit Murmur3 of the key, then the salt. Each trailing byte is a signed block."""
    state = 42
    for part in (key, salt):
        data = part.encode() if isinstance(part, str) else struct.pack("<q", part)
        n_blocks, n_tail_bytes = divmod(len(data), 4)
        for block in struct.unpack(f"<{n_blocks}i{n_tail_bytes}b", data):
            state ^= _rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593
            state = (_rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
        state ^= len(data)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor % 2**32
    return (state - (state >> 31 << 32)) % n_buckets


def _rotate_left(value, bits):
    value %= 2**32
    return (value << bits | value >> (32 - bits)) % 2**32


def _load_user_histories(shop, with_clause, click_id_col, source):
    columns = f"user_id, received_ms, {click_id_col}, product_id, event_type"
    histories = defaultdict(list)
    for user_id, *click in shop.rows(f"{with_clause} SELECT {columns} FROM {source}"):
        if user_id is not None:
            histories[user_id].append(tuple(click))
    return histories
