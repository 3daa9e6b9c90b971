"""Skew-aware operators return the same rows as their standard Spark equivalents."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchledger.operators.changes import (
    apply_changes,
    filter_newer_rows,
    build_replace_changes,
)
from matchledger.operators.equations import solve_conjugate_gradient
from matchledger.operators.frames import get_latest_per_key, prefilter
from matchledger.operators.graphs import connected_components
from matchledger.operators.hot_keys import join_summary, split_hot_keys
from matchledger.operators.ordered import (
    with_neighbours,
    with_running_counts,
    with_shared_rank,
)
from tests.support.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where key 0 has about half of the rows and some keys are null."""
    rng = Random(3)
    keys = [0] * 10 + [None, *range(1, 10)]
    records = [
        (n, rng.choice(keys), rng.randrange(9), rng.choice([None, 1, 2, 3]))
        for n in range(400)
    ]
    return spark.createDataFrame(records, "id int, key int, day int, value int")


@pytest.fixture(scope="module")
def in_order(spark):
    return Window.partitionBy("key").orderBy("day", "id")


@pytest.mark.parametrize("max_rows", [0, 100, 400])
def test_with_neighbours_matches_lag_and_lead(rows, in_order, max_rows):
    offsets = {"back": 1, "far_back": 4, "ahead": -2}
    lags = {name: ("value", offset) for name, offset in offsets.items()}
    window_cols = {
        name: F.lag("value", offset).over(in_order) for name, offset in offsets.items()
    }
    actual_df = with_neighbours(rows, ["key"], ["day", "id"], max_rows, **lags)
    assert_same_rows(actual_df, rows.withColumns(window_cols))


@pytest.mark.parametrize("max_rows", [0, 100, 400])
def test_with_running_counts_matches_window_functions(rows, in_order, max_rows):
    window_cols = {
        "n": F.row_number().over(in_order),
        "set": F.count("value").over(in_order),
    }
    actual_df = with_running_counts(
        rows, ["key"], ["day", "id"], max_rows, n="true", set="value > 0"
    )
    assert_same_rows(actual_df, rows.withColumns(window_cols))


def test_with_shared_rank_matches_window_rank(rows):
    rank_window = Window.partitionBy("key").orderBy(F.desc("day"), F.desc("value"))
    expected_df = rows.withColumn("n", F.rank().over(rank_window))
    assert_same_rows(
        with_shared_rank(rows, ["key"], ["day", "value"], "n"), expected_df
    )


def test_split_hot_keys_separates_all_rows_of_hot_key(rows):
    regular_df, hot_df, _ = split_hot_keys(rows, ["key"], max_rows=100)
    assert_same_rows(hot_df, rows.where("key = 0"))
    assert_same_rows(regular_df, rows.where("NOT key <=> 0"))
    assert split_hot_keys(rows, ["key"], max_rows=400).hot is None


def test_join_summary_uses_skew_join_for_hot_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000).selectExpr("id", "if(id % 50 = 0, id, 1) AS key")
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_get_latest_per_key_returns_last_row_in_order(rows, in_order):
    expected_df = (
        rows.withColumn("next", F.lead("id").over(in_order))
        .where("next IS NULL")
        .drop("next")
    )
    assert_same_rows(get_latest_per_key(rows, ["key"], ["day", "id"]), expected_df)


def test_prefilter_falls_back_to_groups_above_broadcast_limit(rows):
    target_df = rows.where("id < 5")
    assert_same_rows(
        prefilter(rows, target_df.select("id"), "key", max_keys=5), target_df
    )
    target_groups_df = join_summary(rows, target_df.select("key"), ["key"], "semi")
    assert_same_rows(
        prefilter(rows, target_df.select("id"), "key", max_keys=4), target_groups_df
    )


def test_conjugate_gradient_raises_on_unsolvable_system(spark):
    unknowns_df = spark.sql(
        "SELECT id AS node, 1D AS diagonal, double(id) AS target FROM range(2)"
    )
    edges_df = spark.sql(
        "SELECT id AS node, 1 - id AS other, 1D AS weight FROM range(2)"
    )
    with pytest.raises(ArithmeticError):
        solve_conjugate_gradient(unknowns_df, edges_df, tolerance=1e-9, patience=2)


def test_later_change_sets_override_earlier_ones(spark):
    def make_df(*records):
        return spark.createDataFrame(records, "key int, value string")

    existing_df = make_df((1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a"))
    first = build_replace_changes(
        make_df((1, "c"), (4, "c")), cleared=make_df((2, "")).select("key")
    )
    second = build_replace_changes(
        make_df((2, "d"), (None, "d")), cleared=make_df((4, "")).select("key")
    )
    expected_df = make_df((1, "c"), (2, "d"), (3, "a"), (None, "d"))
    assert_same_rows(apply_changes(existing_df, [first, second], ["key"]), expected_df)


def test_filter_newer_rows_keeps_newer_versions_and_new_keys(spark):
    existing_df = spark.createDataFrame(
        [(1, 5), (2, 5), (3, 5), (4, None)], "key int, version int"
    )
    incoming_df = spark.createDataFrame(
        [(1, 4), (2, 5), (3, 6), (4, 0), (5, 0)], existing_df.schema
    )
    newer_df = filter_newer_rows(incoming_df, existing_df, ["key"], ["version"])
    assert {row.key for row in newer_df.collect()} == {3, 4, 5}


@pytest.mark.parametrize("max_task_edges", [5, 1000])
def test_connected_components_finds_chain_star_and_pair(spark, max_task_edges):
    chain = Random(1).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((200, n) for n in range(200, 260)),
        (300, 301),
        (301, 300),
    ]
    edges_df = spark.createDataFrame([*edges, (400, 400)], "a bigint, b bigint")
    components_df = connected_components(edges_df, max_task_edges)
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [
        sorted(chain),
        [*range(200, 260)],
        [300, 301],
    ]
