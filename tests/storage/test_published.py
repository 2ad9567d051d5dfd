import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakewright.storage import filesystem
from lakewright.storage.published import PublishedTable, publish, read_table
from tests.support import collect_sorted_rows


def test_republish_overwrites_table_with_plain_parquet(spark, tmp_path):
    publish(spark.range(9, numPartitions=3), str(tmp_path))
    publish(spark.range(2, numPartitions=1).toDF("other"), f"{tmp_path}/")
    assert pq.read_table(tmp_path).to_pydict() == {"other": [0, 1]}
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == 1
        and PublishedTable(spark, str(tmp_path)).superseded() == []
    )


def test_publish_does_not_delete_externally_written_files(spark, tmp_path):
    df = spark.range(2, numPartitions=1).withColumn("part", F.lit(1))
    publish(df, str(tmp_path), partition_by=["part"])
    df.write.parquet(str(tmp_path), mode="append", partitionBy="part")
    (tmp_path / "_notes.txt").write_text("mine")
    assert publish(df.limit(1), str(tmp_path), partition_by=["part"]).count() == 1
    assert (
        len(list(tmp_path.glob("_swap-*/old/part=1/*.parquet"))) == 2
        and (tmp_path / "_notes.txt").exists()
    )


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
            str(tmp_path),
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0,), (1,)]


@pytest.mark.parametrize("renames", [0, 4, 8])
def test_interrupted_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, renames
):
    publish(spark.range(4, numPartitions=2), str(tmp_path))
    remaining_renames = list(range(renames))
    original_rename = filesystem.rename
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            filesystem,
            "rename",
            lambda *args: (remaining_renames.pop(), original_rename(*args)),
        )
        publish(spark.range(10, 14, numPartitions=2), str(tmp_path))
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [
        (10 * bool(renames) + i,) for i in range(4)
    ]


def test_partition_column_types_are_preserved_even_for_empty_tables(
    spark, frame, tmp_path
):
    for rows in ([(1, "007")], []):
        publish(frame(rows, "n int, code string"), str(tmp_path), partition_by=["code"])
        assert collect_sorted_rows(read_table(spark, str(tmp_path))) == rows
