"""JDBC tests against an embedded database that runs in the Spark process and opens no port."""

from datetime import datetime

import pytest

from lakewright.operators.checks import DataCheckError
from lakewright.sources import jdbc
from lakewright.sources.jdbc import Warehouse, jdbc_read, jdbc_write, publish_tables
from lakewright.storage.published import publish
from tests.support import collect_sorted_rows


def test_failed_table_is_retried_and_other_tables_still_load(spark, frame, tmp_path):
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    emoji_text = "\N{GRINNING FACE}" * 20
    rows = [
        (1, emoji_text, "é" * 400_001, timestamp),
        (2, "a \r\n ", "", None),
        (3, "", None, None),
    ]
    publish(
        frame(rows, "id long, short string, long string, at timestamp_ntz"),
        str(tmp_path / "notes"),
    )
    table_paths = {name: str(tmp_path / name) for name in ("absent", "notes")}
    warehouse = Warehouse.of_session(spark)
    for _ in range(2):
        failed, loaded = publish_tables(spark, table_paths, ["notes"], warehouse)
        assert (failed.table, failed.attempts, bool(failed.error)) == (
            "dim.absent",
            2,
            True,
        )
        assert loaded == ("fact.notes", 1, 3, None)
    stored_df = jdbc_read(spark, warehouse, "fact.notes", partition_column="id")
    assert collect_sorted_rows(stored_df) == [
        (1, emoji_text, "é" * 400_000, timestamp),
        *rows[1:],
    ]


def test_append_truncate_and_partitioned_query_read(spark):
    warehouse = Warehouse.of_session(spark)
    jdbc_write(spark.range(500), warehouse, "fact.numbers")
    jdbc_write(
        spark.range(50), warehouse, "fact.numbers", mode="overwrite", truncate=True
    )
    jdbc_write(spark.range(50, 100), warehouse, "fact.numbers")
    df = jdbc_read(
        spark,
        warehouse,
        query='SELECT * FROM fact.numbers WHERE "id" >= 10',
        partition_column="id",
    )
    assert (
        collect_sorted_rows(df) == [(number,) for number in range(10, 100)]
        and df.rdd.getNumPartitions() == 8
    )


def test_row_count_mismatch_leaves_live_table_unchanged(spark, monkeypatch):
    warehouse = Warehouse.of_session(spark)
    jdbc.replace_table(spark.range(3), warehouse, "fact.live")
    monkeypatch.setattr(
        jdbc, "jdbc_write", lambda df, *args: jdbc_write(df.limit(1), *args)
    )
    with pytest.raises(DataCheckError):
        jdbc.replace_table(spark.range(9), warehouse, "fact.live")
    assert collect_sorted_rows(jdbc_read(spark, warehouse, "fact.live")) == [
        (0,),
        (1,),
        (2,),
    ]
