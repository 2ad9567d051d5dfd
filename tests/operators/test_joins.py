import pytest
from pyspark.sql import functions as F

from lakewright.operators import joins, salting
from lakewright.operators.aggregates import index_by_first_occurrence
from lakewright.operators.hierarchy import expand_hierarchy, hierarchy_rollup
from lakewright.operators.running import resume_count, build_count_state
from lakewright.operators.salting import join_lookup_tables, salted_join, salted_lookup
from lakewright.session import session_settings
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


@pytest.fixture
def sides(frame):
    return frame([("a",), ("b",), (None,)], "`the.key` string"), frame(
        [("a", 1), (None, 2)], "`the.key` string, n int"
    )


def test_lookup_matches_null_keys_only_when_enabled(sides):
    assert collect_sorted_rows(joins.lookup(*sides, ["the.key"], {"n": 0})) == [
        (None, 0),
        ("a", 1),
        ("b", 0),
    ]
    assert collect_sorted_rows(joins.lookup(*sides, ["the.key"], nulls_match=True)) == [
        (None, 2),
        ("a", 1),
        ("b", None),
    ]


def test_semi_and_anti_joins_are_complementary(sides):
    left_df, right_df = sides
    assert collect_sorted_rows(
        joins.semi_join(left_df, right_df.union(right_df), ["the.key"])
    ) == [("a",)]
    assert collect_sorted_rows(joins.anti_join(left_df, right_df, ["the.key"])) == [
        (None,),
        ("b",),
    ]


def test_lookup_uses_aqe_skew_join_without_broadcast(spark):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, low_threshold_conf):
        joined_df = joins.lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [True, False])
def test_salted_join_matches_unsalted_join(frame, tiny_slices, how, nulls_match):
    keys = ["hot", None, "hot and unmatched"] * 40 + [f"cold {i}" for i in range(30)]
    left_df = frame(list(enumerate(keys)), "id int, key string")
    right_df = frame(
        [("hot", 1), ("hot", 2), (None, 3), ("cold 7", 4), ("unused", 5)],
        "key string, n int",
    )
    salted_df = salted_join(
        left_df, right_df, ["key"], how, nulls_match, scatter_by=["id"]
    )
    assert "_salt" in get_query_plan(salted_df)
    assert_same_rows(
        salted_df, joins.join_on(left_df, right_df, ["key"], how, nulls_match)
    )


def test_salting_distributes_identical_rows_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    skewed_df = spark.range(90_000, numPartitions=32).select(key.alias("key"))
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, shuffle_conf):
        joined_df = salted_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).agg(F.count("count"))
            )
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


@pytest.mark.parametrize(
    "step",
    [
        lambda df: resume_count(df, ["key"], "id", build_count_state(df, ["key"])),
        lambda df: join_lookup_tables(
            df, [(build_count_state(df, ["key"]), ["key"])], scatter_by=["id"]
        ),
        lambda df: index_by_first_occurrence(df, "key", "id", "place"),
    ],
    ids=["saved state", "lookups", "first seen"],
)
def test_hot_key_is_split_across_partitions_without_broadcast(spark, monkeypatch, step):
    monkeypatch.setattr(salting, "MAX_BROADCAST_ROWS", 0)
    skewed_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, shuffle_conf):
        partition_ids = (
            step(skewed_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert len(partition_ids) == 60_000 and partition_ids.value_counts().max() < 10_000


@pytest.mark.parametrize("broadcast_rows", [0, salting.MAX_BROADCAST_ROWS])
def test_hierarchy_has_one_row_per_path_and_stops_at_cycles(
    frame, tiny_slices, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(salting, "MAX_BROADCAST_ROWS", broadcast_rows)
    diamond = [(1, 2), (1, 3), (2, 4), (3, 4)]
    parallel = [(4, 5), (4, 5)]
    cycles = [(5, 1), (3, 3)]
    edges_df = frame(
        [(*edge, None) for edge in diamond + parallel + cycles],
        "parent long, child long, quantity int",
    )
    paths_df, cycle_edges_df = expand_hierarchy(
        frame([(1,), (9,)], "root long"), edges_df, "root", "parent", "child"
    )
    assert (
        collect_sorted_rows(paths_df, "level", "child")
        == [(1, 2), (1, 3)] + [(2, 4)] * 2 + [(3, 5)] * 4
    )
    assert set(collect_sorted_rows(cycle_edges_df, "parent", "child")) == set(cycles)
    assert collect_sorted_rows(
        hierarchy_rollup(paths_df, ["root"], {"total": "quantity"})
    ) == [(1, 8, 0, 3)]
