"""Test that splitting hot keys changes query plans and task sizes without changing results."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, expr, lag, last, lead, lit, row_number

from clickglow import Scoring
from clickglow.jobs import affinity, messages, serving, storefront
from clickglow.learning.factors import factorize
from clickglow.plans.as_of import JoinSide, as_of_join
from clickglow.plans.groups import join_summary
from clickglow.plans.scan import scan_groups
from clickglow.plans.slices import MIN_SLICE_ROWS_SETTING
from clickglow.plans.timeline import Timeline
from clickglow.plans.workspace import (
    materialize_as_parquet,
    new_folder,
    scratch_tables,
    shared_folder,
)
from tests.support import as_tuples, assert_same_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a key and half of those share a timestamp."""
    return spark.range(0, 4000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id % 301)) AS key",
        "IF(id % 4 = 0, 500, pmod(hash(id), 1000)) AS time",
        "id",
        "IF(id % 701 = 0, id, NULL) AS rare",
    )


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_matches_native_window_functions(skewed, at_scale, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        lag("id").over(window),
        lead("id").over(window),
        last("rare", True).over(preceding_window),
        row_number().over(window) - 1,
    )
    timeline = Timeline.of(skewed, keys, ["time", "id"])
    assert timeline.is_split
    timeline = timeline.previous("a", col("id")).following("b", col("id"))
    assert_same_rows(
        timeline.last_known("c", col("rare")).position("d").result, expected_df
    )


def test_hot_key_slices_have_bounded_size(skewed, at_scale):
    timeline = Timeline.of(skewed, ["key"], ["time", "id"])
    slice_sizes = [
        size for *_, size in as_tuples(timeline.rows.groupBy(*timeline.groups).count())
    ]
    assert max(slice_sizes) < 2 * 4000 / 20
    assert as_tuples(timeline.hot_rows.select("key").distinct()) == [("hot",)]


def test_small_input_uses_native_window_with_one_shuffle(skewed, capsys):
    plan = capture_plan(
        Timeline.of(skewed, ["key"], ["time", "id"]).position("n").result, capsys
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_finds_the_nearest_row(skewed, at_scale, forward, strict):
    df = skewed.selectExpr("nullif(key, '7') AS key", "time", "id")
    left_df = df.filter("id % 3 = 0")
    right_df = df.filter("id % 23 = 0")
    right_rows, expected = as_tuples(right_df), []
    for left_key, left_time, left_id in as_tuples(left_df):
        candidates = [
            (right_time, right_id)
            for right_key, right_time, right_id in right_rows
            if left_key is not None and right_key == left_key
            if (right_time - left_time if forward else left_time - right_time) >= strict
        ]
        expected.append(
            (
                left_key,
                left_time,
                left_id,
                (min if forward else max)(candidates, default=None),
            )
        )
    left_side = JoinSide(left_df.union(left_df), "time", "id", has_copies=True)
    joined_df = as_of_join(
        left_side,
        JoinSide(right_df, "time", "id"),
        ["key"],
        forward=forward,
        strict=strict,
    )
    assert_same_rows(joined_df.collect(), expected)


def test_scan_handles_groups_spanning_multiple_arrow_batches(skewed, at_scale):
    def summarize(rows):
        ids = [row_id for (row_id,) in rows]
        yield len(ids), ids == sorted(ids)

    summary_df = scan_groups(
        skewed, ["key"], ["id"], ["id"], summarize, "n long, in_order boolean"
    )
    assert_same_rows(summary_df, skewed.groupBy("key").agg(count("*"), lit(True)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_summary_too_large_to_broadcast_uses_skew_join(
    spark, skewed, at_scale, capsys, how
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_summary(skewed, skewed.groupBy("key").count(), ["key"], how)
        means_df = joined_df.groupBy("key").agg(expr("sum(id / count)"))
        assert_same_rows(means_df.collect(), skewed.groupBy("key").avg("id"))
        assert "skew=true" in capture_plan(means_df, capsys)


def test_top_n_prunes_scan_and_limits_before_shuffle(spark, rough, capsys):
    plan = capture_plan(affinity.top_n(spark, rough.dir), capsys)
    assert "event_ts" not in plan
    assert "PushedFilters: [IsNotNull(" in plan
    assert "partial_sum" in plan
    assert "row_number(), 10, Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan and "Arrow" not in plan


def test_large_catalog_is_not_broadcast(spark, rough, at_scale, capsys):
    assert "Broadcast" not in capture_plan(affinity.top_n(spark, rough.dir), capsys)


def test_vector_search_avoids_cross_join(spark, rough, capsys):
    plan = capture_plan(storefront.vector_candidates_approx(spark, rough.dir), capsys)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_lookup_ranks_only_requested_keys(spark, rough, capsys):
    plan = capture_plan(serving.serving_lookup(spark, rough.dir), capsys)
    assert plan.count("LeftSemi") == 2
    assert plan.rindex("WindowGroupLimit") < plan.index("LeftSemi")


def test_request_time_recs_filter_and_aggregate_clicks_before_map_in_arrow(
    spark, rough, capsys
):
    plan = capture_plan(affinity.recs_at_request_time(spark, rough.dir), capsys)
    assert (
        plan.index("MapInArrow")
        < plan.index("functions=[sum(")
        < plan.index("LeftSemi")
    )


def test_messages_are_parsed_once_even_when_filtered(spark, rough, capsys):
    parsed_df = messages.parse_events(spark, rough.dir).filter("user_id <> product_id")
    assert capture_plan(parsed_df, capsys).count("from_json") == 1


def test_salted_factorization_shuffles_only_vectors_and_matches_unsalted(
    spark, skewed, at_scale, capsys
):
    clicks_df = skewed.selectExpr(
        "key AS user_id", "string(time % 40) AS product_id", "'view' AS event_type"
    )
    salted_factors = factorize(clicks_df, Scoring(), size=3, iterations=1)
    plan = capture_plan(salted_factors.shoppers, capsys)
    # One shuffle co-partitions the vectors with the matrix; the other aggregates the sums.
    assert plan.count("Exchange") == 2 and plan.count("Sort [") == 1
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "4000"}):
        unsalted_factors = factorize(clicks_df, Scoring(), size=3, iterations=1)
    assert dict(salted_factors.shoppers.collect()) == dict(
        unsalted_factors.shoppers.collect()
    )


def test_small_product_vectors_are_broadcast_without_changing_results(
    spark, skewed, capsys
):
    clicks_df = skewed.selectExpr(
        "key AS user_id", "string(time % 40) AS product_id", "'view' AS event_type"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        broadcast_result_df = factorize(
            clicks_df, Scoring(), size=3, iterations=1
        ).shoppers
        plan = capture_plan(broadcast_result_df, capsys)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(product_id" not in plan
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_result_df = factorize(
            clicks_df, Scoring(), size=3, iterations=1
        ).shoppers
    assert dict(broadcast_result_df.collect()) == dict(shuffle_result_df.collect())


def test_materializing_releases_upstream_shuffle_files(spark, skewed):
    def list_shuffle_files():
        return set(
            Path(spark.conf.get("spark.local.dir")).glob("blockmgr-*/*/shuffle_*.data")
        )

    initial_files = list_shuffle_files()
    retained_df = skewed.repartition(3)
    retained_df.collect()
    baseline_files = list_shuffle_files()
    assert baseline_files - initial_files

    materialized_df = materialize_as_parquet(skewed.repartition(3))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - baseline_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - baseline_files
    assert_same_rows(materialized_df, retained_df)


def test_scratch_tables_are_cleaned_up_on_error(spark, skewed):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(ZeroDivisionError), scratch_tables() as materialize:
        assert materialize(materialize(skewed).filter("key = 'hot'")).count() == 2000
        assert len(list(checkpoint_dir.glob("scratch-*"))) == 2
        raise ZeroDivisionError
    assert not list(checkpoint_dir.glob("scratch-*"))


def test_work_dir_is_under_session_checkpoint_dir(spark):
    assert new_folder(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
