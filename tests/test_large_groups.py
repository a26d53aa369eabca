"""Tests comparing skew-handling operators with native Spark, using tiny slices to force hot keys to split."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from musterbook.operators.ordered import (
    RunningAggregate,
    assign_slices,
    with_next,
    with_previous,
    with_running_aggregates,
)
from musterbook.operators.skew import look_up, skew_join
from tests.support import collect_multiset, settings, table

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which about half of the keys are 0 and a quarter are null."""
    rng = random.Random(3)
    records = [
        (
            rng.choice([0, 0, None, rng.randint(1, 99)]),
            position,
            rng.choice([None, position % 19 - 9]),
        )
        for position in rng.sample(range(-5000, 5000), 2000)
    ]
    return table(spark, records, "key int, place int, value int")


@pytest.fixture(scope="module")
def partners(spark):
    keys = [0, 0, None, 500, *range(1, 50)]
    return table(spark, enumerate(keys), "partner int, key bigint")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_native_join(spark, rows, partners, how):
    with settings(spark, FORCE_SHUFFLE_CONF):
        salted_df = skew_join(
            rows, partners, "key", spread_by="place", how=how, slice_rows=64
        )
        assert collect_multiset(salted_df) == collect_multiset(
            rows.join(partners, "key", how)
        )


def test_skew_join_distributes_hot_key_across_partitions(spark, rows, partners):
    with settings(spark, FORCE_SHUFFLE_CONF):
        salted_df = skew_join(rows, partners, "key", spread_by="place", slice_rows=32)
        partition_sizes = collect_multiset(salted_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize("limit", [0, 1000])
def test_look_up_matches_left_join_with_and_without_broadcast(rows, partners, limit):
    actual_df = look_up(
        rows, partners, "key", right_rows=53, spread_by="place", broadcast_rows=limit
    )
    assert collect_multiset(actual_df) == collect_multiset(
        rows.join(partners, "key", "left")
    )


def test_assign_slices_bounds_slice_size_for_hot_keys(rows):
    slice_sizes = collect_multiset(
        assign_slices(rows, ["key"], ["place"], slice_rows=20).select("key", "_slice")
    )
    assert max(slice_sizes.values()) < 200


@pytest.mark.parametrize("slice_rows", [1, 20])
@pytest.mark.parametrize(
    ("sliced", "plain"), [(with_previous, F.lag), (with_next, F.lead)]
)
def test_sliced_lag_and_lead_match_window_functions(rows, sliced, plain, slice_rows):
    expected_col = plain("value").over(Window.partitionBy("key").orderBy("place"))
    actual_df = sliced(rows, ["key"], ["place"], slice_rows=slice_rows, other="value")
    assert collect_multiset(actual_df) == collect_multiset(
        rows.withColumn("other", expected_col)
    )


@pytest.mark.parametrize("given_slices", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_running_aggregates_match_window_functions(rows, keys, given_slices):
    window = Window.partitionBy(*keys)
    expected_df = rows.withColumns(
        {
            "total": F.sum("value").over(window.orderBy("place")),
            "total_overall": F.sum("value").over(window),
            "peak": F.max("value").over(window.orderBy("place")),
        }
    )
    actual_df = with_running_aggregates(
        rows,
        keys,
        ["place"],
        slice_rows=20,
        slice_by=F.floor(F.col("place") / 70) if given_slices else None,
        total=RunningAggregate.sum("value"),
        peak=RunningAggregate.max("value"),
    )
    assert collect_multiset(actual_df.select(expected_df.columns)) == collect_multiset(
        expected_df
    )
