import json

import pytest
from pyspark.sql import functions as F

from lakewright.sources import compaction, scans
from lakewright.sources.compaction import compact_files
from lakewright.sources.layers import ENVIRONMENTS, Source, land_layers
from lakewright.sources.vector_export import export_vector_documents
from lakewright.storage.published import publish, read_table
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def test_scan_applies_predicate_pushdown_and_column_pruning(spark, tiny_data):
    plan = get_query_plan(
        scans.scan_parquet(
            spark,
            f"{tiny_data}/node_states.parquet",
            ["record_id"],
            F.col("fault_code") == 7,
        )
    )
    assert (
        "EqualTo(fault_code,7)" in plan
        and "ReadSchema: struct<record_id:bigint,fault_code:int>" in plan
    )


def test_csv_scan_reads_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,note\n1,"a, ""b"""\n')
    assert collect_sorted_rows(
        scans.scan_csv(spark, str(tmp_path), "n int, note string")
    ) == [(1, 'a, "b"')]


@pytest.fixture
def fragments(spark):
    return spark.range(6_000, numPartitions=6).withColumn(
        "part", F.when(F.col("id") % 2 == 0, "007").otherwise("a b%")
    )


@pytest.mark.parametrize("folders_per_write", [1, 100])
def test_compaction_rewrites_only_fragmented_partitions(
    spark, fragments, tmp_path, monkeypatch, folders_per_write
):
    monkeypatch.setattr(compaction, "FOLDERS_PER_WRITE", folders_per_write)
    df = fragments.withColumn("part", F.when(F.col("id") > 0, F.col("part")))
    publish(df, str(tmp_path), partition_by=["part"])
    [already_compact_file] = tmp_path.glob("part=__*/*.parquet")
    result = compact_files(spark, str(tmp_path))
    assert collect_sorted_rows(result.report, "files_before", "files_after") == [
        (1, 1),
        (6, 1),
        (6, 1),
    ]
    assert (
        result.superseded == []
        and len(list(tmp_path.rglob("*.parquet"))) == 3
        and already_compact_file.exists()
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)), df)


def test_compaction_uses_one_task_per_output_file(spark, tmp_path):
    df = spark.range(240, numPartitions=2).withColumn("part", F.col("id") % 12)
    publish(df, str(tmp_path), partition_by=["part"])
    compact_files(spark, str(tmp_path))
    assert sorted(
        int(path.name.split("-")[1]) for path in tmp_path.rglob("*.parquet")
    ) == list(range(12))
    assert_same_rows(read_table(spark, str(tmp_path)), df)


def test_compaction_archives_externally_written_files(spark, fragments, tmp_path):
    folder = tmp_path / "plain"
    fragments.write.parquet(str(folder))
    total_bytes = sum(path.stat().st_size for path in folder.glob("*.parquet"))
    result = compact_files(spark, str(folder), target_bytes=total_bytes // 3 + 1)
    assert (
        collect_sorted_rows(result.report) == [("", total_bytes, 6, 3)]
        and len(list(folder.glob("*.parquet"))) == 3
    )
    assert_same_rows(spark.read.parquet(str(folder)), fragments)
    [superseded_dir] = result.superseded
    assert_same_rows(spark.read.parquet(f"{superseded_dir}/old"), fragments)


@pytest.fixture
def source(tmp_path):
    changes = [
        (1, "2023-01-01T10:00:00"),
        (2, "2023-01-05T10:00:00"),
        (2, "2023-01-05T10:00:00"),
    ]
    records = [
        {
            "row id": row_id,
            "item.id": 7,
            "System.ChangedDate": ts,
            "a/b": "x",
            "created_date": "y",
        }
        for row_id, ts in changes
    ]
    (tmp_path / "items.json").write_text("\n".join(map(json.dumps, records)))
    return Source(
        str(tmp_path / "items.json"),
        "tracker",
        "items",
        ["item.id"],
        "System.ChangedDate",
        "row id",
        "json",
    )


def test_layers_match_across_environments_after_rerun(spark, source, tmp_path):
    lake_root = str(tmp_path / "lake")
    land_layers(spark, source, lake_root, "item_key")
    gold = land_layers(spark, source, lake_root, "item_key")
    assert collect_sorted_rows(
        gold, "row id", "a/b", "source_file", "expiration_date"
    ) == [
        (1, "x", "items.json", 20230104),
        (2, "x", "items.json", 20991231),
    ]
    for environment in ENVIRONMENTS:
        bronze, *versioned_layers = (
            read_table(spark, source.layer_path(lake_root, environment, layer))
            for layer in ("bronze", "silver", "gold")
        )
        assert bronze.count() == 3 and "created_date" not in bronze.columns
        assert [collect_sorted_rows(layer) for layer in versioned_layers] == [
            collect_sorted_rows(gold)
        ] * 2


def test_landing_options(spark, source, tmp_path):
    gold = land_layers(
        spark,
        source,
        str(tmp_path / "lake"),
        "item_key",
        gold_only=True,
        keep_audit_columns=True,
    )
    assert "created_date" in gold.columns and {
        path.name for path in tmp_path.glob("lake/*/*")
    } == {"gold"}
    with pytest.raises(ValueError, match="housekeeping"):
        land_layers(spark, source, str(tmp_path / "lake"), surrogate_key="A/B")


def test_vector_export_writes_one_file_per_batch(spark, tmp_path, tiny_slices):
    vectors = spark.range(47).withColumn(
        "vector", F.array((F.col("id") / 7).cast("float"))
    )
    documents = export_vector_documents(
        vectors.repartition(3), "id", str(tmp_path), batch_size=5
    )
    assert_same_rows(documents.select("id", "vector"), vectors)
    ids_per_file = sorted(
        [json.loads(line)["id"] for line in path.open()]
        for path in tmp_path.glob("*/*.json")
    )
    assert ids_per_file == [
        list(range(47))[start : start + 5] for start in range(0, 47, 5)
    ]
