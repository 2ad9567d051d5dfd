from lakewright.plans.warehouse.expected_sql import (
    GOLD_SNAPSHOTS_SQL,
    MERGED_VERSIONS_SQL,
)
from lakewright.plans.warehouse.history import medallion_landing, scd2_merge
from tests.support import assert_same_rows, query, collect_sorted_rows


def test_gold_layer_deduplicates_snapshots_and_assigns_consecutive_keys(
    spark, data_dir
):
    gold = medallion_landing(spark, data_dir).toArrow()
    assert_same_rows(
        gold.drop(["source_file", "snapshot_key"]), query(data_dir, GOLD_SNAPSHOTS_SQL)
    )
    assert sorted(gold["snapshot_key"].to_pylist()) == list(range(1, gold.num_rows + 1))
    assert set(gold["source_file"].to_pylist()) == {"node_snapshots.parquet"}


def test_scd2_merge_assigns_surrogate_keys_in_load_order(spark, data_dir):
    table = scd2_merge(spark, data_dir).toArrow()
    assert_same_rows(table.drop(["version_key"]), query(data_dir, MERGED_VERSIONS_SQL))
    assert [
        key for _, key in collect_sorted_rows(table, "effective_date", "version_key")
    ] == list(range(1, table.num_rows + 1))
