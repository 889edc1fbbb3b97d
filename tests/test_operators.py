"""Tests for the generic operators, including brute-force comparisons and data skew."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    count,
    desc,
    sort_array,
    spark_partition_id,
)

from muster.operators import small
from muster.operators.comparison import count_differences
from muster.operators.components import connected_components
from muster.operators.joins import lookup_join, salted_lookup_join
from muster.operators.numbering import number_rows, range_partition_and_sort
from muster.operators.sharing import fence
from muster.operators.sieve import NUM_BITS_CONF_KEY, bloom_might_contain
from muster.operators.small import (
    MAX_ROWS_CONF_KEY,
    broadcast_if_small,
    collect_small,
    create_local_df,
)
from muster.operators.snapshots import (
    build_snapshot_calendar,
    with_running_max,
    get_latest_snapshot,
    top_row_per_key,
)
from tests.builders import make_date, get_executed_plan, rows, settings

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame of 30,000 rows, half of which have key 0."""
    return spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize(
    "bits, others_at_most", [(1 << 20, 10), (8 * 3_000, 1_200), (1, 27_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, bits, others_at_most
):
    keys_df = spark.range(30_000).selectExpr(
        "id", "if(id = 0, NULL, string(id)) AS key"
    )
    with settings(spark, {NUM_BITS_CONF_KEY: bits}):
        matched_ids = set(
            rows(
                keys_df.where(
                    bloom_might_contain(
                        ["key"], keys_df.where("id % 10 = 0").select("key")
                    )
                ),
                "id",
            )
        )
        assert (
            rows(
                keys_df.where(
                    bloom_might_contain(["key"], keys_df.select("key").limit(0))
                )
            )
            == []
        )
    assert (
        matched_ids >= set(range(0, 30_000, 10))
        and len(matched_ids) <= 3_000 + others_at_most
    )


@pytest.mark.parametrize("max_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_selects_latest_snapshot_per_scope(spark, max_rows):
    snapshots = [
        (make_date(19), "PA", 1),
        (make_date(20), "PA", 2),
        (make_date(20), "PA", 2),
        (make_date(19), "OH", 3),
        (make_date(9), "OH", 4),
    ]
    with settings(spark, {MAX_ROWS_CONF_KEY: max_rows}):
        latest_df = get_latest_snapshot(
            create_local_df(spark, snapshots, "as_of_date date, state string, id int"),
            ["state"],
        )
    assert rows(latest_df) == [
        (make_date(19), "OH", 3),
        (make_date(20), "PA", 2),
        (make_date(20), "PA", 2),
    ]


@pytest.mark.parametrize("max_rows, is_broadcast", [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, hot, max_rows, is_broadcast):
    with settings(spark, {MAX_ROWS_CONF_KEY: max_rows, **NO_AUTO_BROADCAST_CONF}):
        joined_df = hot.join(broadcast_if_small(spark.range(10)), "id")
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


def test_collect_small_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="at most .* things"):
        collect_small(spark.range(small.MAX_COLLECTED_ROWS + 1), "things")


def test_collect_small_enforces_total_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(small, "MAX_BYTES", 1_000)
    texts_df = spark.range(3).selectExpr("repeat('x', id * id * 100) AS text")
    assert sorted(len(row["text"]) for row in collect_small(texts_df, "texts")) == [
        0,
        100,
        400,
    ]
    with pytest.raises(ValueError, match="texts"):
        collect_small(texts_df.union(texts_df), "texts")


def test_pruning_falls_back_to_range_filter_above_value_limit(spark, hot, monkeypatch):
    monkeypatch.setattr(small, "MAX_PRUNING_VALUES", 1)
    filtered_df = small.filter_by_keys(hot, spark.range(5, 9, 3), prune_on="id")
    assert rows(filtered_df, "id") == [5, 8] and ">= 5" in get_executed_plan(
        filtered_df
    )


def test_top_row_ranks_nulls_lowest_and_keeps_null_keys(spark):
    df = create_local_df(
        spark,
        [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, None, None)],
        "k string, x int, y int",
    )
    assert rows(top_row_per_key(df, ["k"], ["x", "y"])) == [
        (None, None, None),
        ("a", 1, 2),
    ]


def test_top_row_reduces_hot_key_before_shuffle(hot):
    plan = get_executed_plan(top_row_per_key(hot, ["key"], ["id"]))
    assert "Partial" in plan.split("Exchange hashpartitioning")[1]


def test_snapshot_calendar_and_running_max_handle_date_gaps(spark):
    events = [
        (make_date(9), "PA", 1),
        (make_date(12), "PA", 5),
        (make_date(12), "PA", 4),
        (make_date(10), "OH", 7),
    ]
    events = create_local_df(spark, events, "as_of_date date, state string, run int")
    assert rows(build_snapshot_calendar(events, ["state"])) == [
        ("OH", make_date(10), 1, None, None),
        ("PA", make_date(9), 1, None, make_date(12)),
        ("PA", make_date(12), 2, make_date(9), None),
    ]
    dates_df = create_local_df(
        spark,
        [("PA", make_date(day)) for day in (8, 11, 12)],
        "state string, as_of_date date",
    )
    assert rows(with_running_max(dates_df, events, ["state"], "run"), "run") == [
        None,
        1,
        5,
    ]


def test_lookup_join_splits_skewed_partition_between_aggregations(spark, hot):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, {**low_skew_threshold_conf, **NO_AUTO_BROADCAST_CONF}):
        joined_df = (
            lookup_join(hot, hot.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.max("count"), F.max("id"))
        )
        assert "skew=true" in get_executed_plan(joined_df)
        assert rows(joined_df)[0] == (0, 15_000, 29_998)


def test_salted_join_distributes_hot_key_without_aqe(spark, hot):
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false", **NO_AUTO_BROADCAST_CONF}
    ):
        joined_df = salted_lookup_join(
            hot, hot.groupBy("key").count().where("count > 1"), ["key"], spread_by="id"
        )
        partition_stats = rows(
            joined_df.groupBy(spark_partition_id()).agg(count("*"), count("count"))
        )
    _, partition_sizes, match_counts = zip(*partition_stats)
    assert (sum(partition_sizes), sum(match_counts)) == (30_000, 15_000) and max(
        partition_sizes
    ) < 30_000 / 4


def test_optimization_fence_reuses_exchange_across_consumers(hot):
    aggregated_df = fence(
        hot.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    )
    assert "ReusedExchange" in get_executed_plan(
        aggregated_df.select("low").union(aggregated_df.where("key > 5").select("high"))
    )


def test_range_partitioning_distributes_hot_key(spark, hot):
    with settings(spark, NO_COALESCE_CONF):
        partition_sizes = rows(
            range_partition_and_sort(hot, ["key", "id"])
            .groupBy(spark_partition_id())
            .count(),
            "count",
        )
    assert max(partition_sizes) < 30_000 / 4


@pytest.mark.parametrize("max_rows", [0, 1_000], ids=["shuffled", "broadcast"])
def test_row_numbers_match_sort_order(spark, max_rows):
    rng = random.Random(1)
    data = [
        (rng.choice("aaabcd"), rng.choice([None, 1, 2, 3]), n) for n in range(2_000)
    ]
    df = create_local_df(spark, data, "team string, score int, id int")
    with settings(spark, {MAX_ROWS_CONF_KEY: max_rows, **NO_COALESCE_CONF}):
        team_row_numbers = rows(
            number_rows(df, [asc_nulls_last("score"), "id"], ["team"]),
            "team",
            "row_no",
            "id",
        )
        global_row_numbers = rows(number_rows(df, [desc("id")]), "row_no", "id")

    sorted_rows = sorted(data, key=lambda row: (row[1] or 9, row[2]))
    ids_by_team = {
        team: [row[2] for row in sorted_rows if row[0] == team] for team in "abcd"
    }
    assert team_row_numbers == [
        (team, n, member_id)
        for team in "abcd"
        for n, member_id in enumerate(ids_by_team[team], start=1)
    ]
    assert global_row_numbers == [(n + 1, 1_999 - n) for n in range(2_000)]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(2)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1_000, n) for n in range(1_001, 1_300)]
    random_edges = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_400, 2_800)) for _ in range(400)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges[:20],
        (5_000, 5_000),
    ]

    expected_components: list[set[int]] = []
    for src, dst in edges:
        if src != dst:
            overlapping = [
                component
                for component in expected_components
                if src in component or dst in component
            ]
            expected_components = [
                component
                for component in expected_components
                if component not in overlapping
            ] + [{src, dst}.union(*overlapping)]

    labels_df = connected_components(create_local_df(spark, edges, "x int, y int"))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(rows(components_df, "nodes")) == sorted(
        sorted(component) for component in expected_components
    )


def test_count_differences_distinguishes_null_from_empty_string(spark):
    old_df = create_local_df(
        spark, [(1, None), (2, None), (3, "x")], "id int, name string"
    )
    new_df = create_local_df(
        spark, [(1, None), (2, ""), (4, "x"), (5, None)], "id int, name string"
    )
    assert rows(count_differences(old_df, new_df, ["id"], ["name"])) == [(2, 1, 2, 1)]
