"""Skew-safe plans match the standard plans' results and spread hot keys across partitions."""

import random
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    last,
    row_number,
    spark_partition_id,
)

from tests.rows import frame, get_executed_plan, values
from tidewatch.plans.ordering import OrderedGroups
from tidewatch.plans.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_cleanup,
    scratch_scope,
    get_checkpoint_folder,
    iterate_until_converged,
)
from tidewatch.plans.skew import prefilter_by_keys, salted_join


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    keys = ["hot"] * 40 + [None] * 20 + [f"cold{n}" for n in range(60)]
    rows = [
        (rng.choice(keys), rng.choice([0, 0, 10**15]), n, rng.choice([None] * 60 + [n]))
        for n in range(3000)
    ]
    return frame(spark, rows, "key string, time long, n long, rare long")


@pytest.fixture
def with_settings(spark):
    original_conf = {}

    def set_conf(**settings):
        for name, value in settings.items():
            key = "spark.sql." + name.replace("_", ".")
            original_conf[key] = spark.conf.get(key)
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def largest_partition_fraction(df):
    sizes = values(df.groupBy(spark_partition_id().alias("task")).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("slices", [7, 1000])
def test_sliced_scans_match_window_functions(skewed, as_if_large, monkeypatch, slices):
    monkeypatch.setattr("tidewatch.plans.skew.MIN_SLICES", slices)
    sliced = (
        OrderedGroups.of(skewed, ["key"], ["time", "n"])
        .number("position_in_key")
        .running_min(least=-col("rare"))
        .latest_before("latest", col("rare"))
        .preceding("recent", col("n"), 40)
    )
    assert sliced.is_sliced
    window = Window.partitionBy("key").orderBy("time", "n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        row_number().over(window).alias("position_in_key"),
        F.min(-col("rare")).over(window).alias("least"),
        last("rare", True).over(preceding_window).alias("latest"),
        collect_list("n").over(window.rowsBetween(-40, -1)).alias("recent"),
    )
    assert values(sliced.rows()) == values(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    right_df = frame(
        spark, [("hot", 1), ("hot", 2), ("cold1", 3), (None, 4)], "key string, x int"
    )
    salted_df = salted_join(skewed, right_df, ["key"], how)
    assert values(salted_df) == values(skewed.join(right_df, "key", how))


def test_hot_keys_are_spread_across_partitions(skewed, as_if_large, with_settings):
    with_settings(adaptive_enabled="false", autoBroadcastJoinThreshold="-1")
    with_settings(shuffle_partitions="32")
    numbered_df = (
        OrderedGroups.of(skewed, ["key"], ["time", "n"])
        .number("position_in_key")
        .rows()
    )
    assert largest_partition_fraction(numbered_df.where("position_in_key > 0")) < 0.12
    assert (
        largest_partition_fraction(
            salted_join(skewed, skewed.groupBy("key").count(), ["key"])
        )
        < 0.12
    )


def test_plan_stays_small_with_many_slices(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("tidewatch.plans.skew.MIN_SLICES", 200_000)
    df = spark.range(40_000).selectExpr("id < 0 AS key", "id")
    numbered_df = OrderedGroups.of(df, ["key"], ["id"]).number("position_in_key").rows()
    assert len(get_executed_plan(numbered_df)) < 50_000
    assert numbered_df.where("position_in_key = id + 1").count() == 40_000


def test_prefilter_keeps_all_matching_rows(spark, skewed, as_if_large):
    batch_df = frame(spark, [("cold1",), ("unknown",)], "key string")
    assert values(prefilter_by_keys(skewed, batch_df, ["key"])) == values(
        skewed.where("key = 'cold1'")
    )


def test_scratch_files_stay_in_checkpoint_folder_until_scope_exits(spark):
    with scratch_scope():
        [file_uri] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file:"))
        assert path.exists()
        assert path.is_relative_to(
            get_checkpoint_folder(spark).path.removeprefix("file:")
        )
    assert not path.parent.exists()


def test_iteration_and_materialization_clean_up_intermediate_files(spark):
    def decrement(df):
        return materialize_and_count(df.selectExpr("id - 1 AS id"), col("id") > 0)

    initial_names = set(get_checkpoint_folder(spark).names())
    with scratch_scope():
        converged_df = iterate_until_converged(spark.range(3, 4), decrement)
        result_df = materialize_with_cleanup(
            lambda: materialize(materialize(converged_df))
        )
        assert values(converged_df) == values(result_df) == [0]
        assert len(set(get_checkpoint_folder(spark).names()) - initial_names) == 2
    assert set(get_checkpoint_folder(spark).names()) == initial_names
