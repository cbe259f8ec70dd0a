"""Hard-coded boundary cases for jobs that are otherwise tested only against reference SQL."""

from datetime import UTC, datetime

from clickglow.jobs import changelog, monitoring, serving, storefront, streams
from tests.support import as_tuples, assert_same_rows, write_tables


def recs(products):
    return [(product, "title", 1.0, 2.0) for product in products]


def at(ms):
    return datetime.fromtimestamp(ms / 1000, UTC)


def clicks(*rows):
    """Rows of ``shop_events`` from ``(user_id, event_type, category, product_id, received_ms)``."""
    return [(n, *row[:4], at(row[4]), row[4]) for n, row in enumerate(rows)]


def requests(*rows):
    return [
        (n, user_id, requested_ms, "detail", None)
        for n, (user_id, requested_ms) in enumerate(rows)
    ]


def test_list_is_served_from_update_time_until_ttl_expires(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        rec_updates=[
            (1, "u", recs("c"), 1000.0),
            (2, "u", recs("ab"), 1000.0),
            (3, "u", [], 5e4),
        ],
        page_requests=requests(
            (None, 1000),
            ("u", 999),
            ("u", 1000),
            ("u", 30_999),
            ("u", 31_000),
            ("u", 90_000),
        ),
    )
    expected = [
        (0, "anonymous", None, None, []),
        (1, "unknown", None, None, []),
        (2, "hit", 2, 0, ["b", "a"]),
        (3, "hit", 2, 29_999, ["b", "a"]),
        (4, "expired", 2, 30_000, []),
        (5, "deleted", 3, 40_000, []),
    ]
    assert_same_rows(changelog.served_list_as_of(spark, data_dir), expected)


def test_outage_requires_gap_between_lists_to_exceed_ttl(spark, tmp_path):
    rec_lists = [("a", 0), ("a", 30_000), ("a", 60_002), ("", 100_000), ("a", 200_000)]
    data_dir = write_tables(
        tmp_path,
        rec_updates=[
            (n, "u", recs(products), float(ms))
            for n, (products, ms) in enumerate(rec_lists)
        ],
        page_requests=requests(
            *(("u", ms) for ms in range(59_999, 60_003)), ("v", 60_000)
        )
        * 2,
    )
    assert_same_rows(changelog.ttl_outages(spark, data_dir), [("u", 60_000, 60_002, 2)])


def test_purchase_is_attributed_only_to_earlier_unexpired_list(spark, tmp_path):
    purchases = [("b", 1000), ("b", 1001), ("c", 30_999), ("b", 31_000)]
    data_dir = write_tables(
        tmp_path,
        rec_updates=[(7, "u", recs("ab"), 1000.0)],
        shop_events=clicks(
            *(("u", "purchase", None, product, ms) for product, ms in purchases)
        ),
        product_catalog=[("b", "Lamp", None, 12.5, 0)],
    )
    expected = [
        (0, "u", "b", None, None, 12.5),
        (1, "u", "b", 7, 2, 12.5),
        (2, "u", "c", 7, None, None),
        (3, "u", "b", None, None, 12.5),
    ]
    assert_same_rows(changelog.purchase_attribution(spark, data_dir), expected)


def test_unchanged_list_is_emitted_as_keepalive_after_fifteen_seconds(spark, tmp_path):
    rec_lists = [
        ("ab", 0),
        ("ab", 14_999),
        ("ab", 15_000),
        ("ab", 29_999),
        ("ba", 29_999),
    ]
    rec_lists += [("", 30_000), ("", 90_000)]
    updates = [
        (n, "u", recs(products), float(ms))
        for n, (products, ms) in enumerate(rec_lists)
    ]
    expected = [
        (0, "u", 0, "first", 0),
        (2, "u", 15_000, "keepalive", 1),
        (4, "u", 29_999, "changed", 1),
        (5, "u", 30_000, "changed", 0),
    ]
    data_dir = write_tables(tmp_path, rec_updates=updates * 2)
    assert_same_rows(changelog.suppress_unchanged_updates(spark, data_dir), expected)


def test_lookup_skips_keys_expiring_at_read_time(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        page_requests=requests(("u}", 100), ("stale", 200), ("bare", 300), (None, 400)),
        serving_ranks=[
            ("recs:{u}}", "a", 1.0, 101),
            ("recs:{u}}", "b", 1.0, 101),
            ("recs:{stale}", "a", 1.0, 100),
            ("recs:{bare}", "a", 3.0, None),
            ("recs:{absent}", "a", 1.0, None),
        ],
        serving_meta=[
            ("recs:{u}}:meta", "a", "x|y|2.5", None),
            ("recs:{u}}:meta", "b", "None|1e3", None),
            ("recs:{bare}:meta", "a", "x|1.0", 100),
        ],
    )
    expected = [
        ("u}", 1, "b", 1.0, None, None),
        ("u}", 2, "a", 1.0, "x|y", 2.5),
        ("bare", 1, "a", 3.0, None, None),
    ]
    assert_same_rows(serving.serving_lookup(spark, data_dir), expected)


def test_percentiles_interpolate_between_valid_samples(spark, tmp_path):
    latencies = [("scoring", ms) for ms in (0.0, 10.0, 20.0, -1.0, float("nan"))] + [
        ("read", None)
    ]
    samples = [(n, at(0), 5, stage, 0, ms) for n, (stage, ms) in enumerate(latencies)]
    expected = [
        (5, "scoring", 3, 2, 10.0, 18.0, 19.0, 19.8),
        (5, "read", 0, 1, *[None] * 4),
    ]
    data_dir = write_tables(tmp_path, latency_samples=samples * 2)
    assert_same_rows(monitoring.latency_percentiles(spark, data_dir), expected)


def test_funnel_enforces_step_order_with_tied_timestamps(spark, tmp_path):
    paths = {
        "whole": "view cart purchase",
        "bought early": "view purchase cart",
        "carted first": "cart view purchase",
        "never viewed": "View cart purchase",
    }
    events = (
        (user, step, None, "a", 0)
        for user, path in paths.items()
        for step in path.split()
    )
    data_dir = write_tables(tmp_path, shop_events=clicks(*events), product_catalog=[])
    assert_same_rows(
        storefront.conversion_funnel(spark, data_dir), [(None, 3, 2, 1, 2 / 3, 0.5)]
    )


def test_gap_of_exactly_five_minutes_does_not_end_session(spark, tmp_path):
    events = clicks(
        ("u", "view", "toys", "a", 1000),
        ("u", "purchase", "books", "a", 301_000),
        ("u", "view", None, None, 601_001),
        (None, "view", "toys", "a", 400_000),
    )
    expected = [
        ("u", 1000, 301_000, 2, 1, 1, "books", 0.5),
        ("u", 601_001, 601_001, 1, 0, 0, None, None),
    ]
    data_dir = write_tables(tmp_path, shop_events=events)
    assert_same_rows(streams.stream_browse_sessions(spark, data_dir), expected)


def test_window_excludes_end_bound_and_clock_skew_over_two_minutes(spark, tmp_path):
    events = [
        (0, None, "cart", None, "a", at(599_999), 599_999),
        (1, "u", "view", None, "b", at(600_000), 720_000),
        (2, "u", "purchase", None, "c", at(600_000), 720_001),
        (3, "u", "purchase", None, "c", None, 720_002),
    ]
    ranked_df = streams.stream_trending_windows(
        spark, write_tables(tmp_path, shop_events=events)
    )
    expected = [(minute, 1, "a", 4.0, 1) for minute in range(5, 10)]
    expected += [(minute, 2, "b", 1.0, 1) for minute in range(6, 10)] + [
        (10, 1, "b", 1.0, 1)
    ]
    assert_same_rows(
        [(start.minute, *rest) for start, *rest in as_tuples(ranked_df)], expected
    )
