"""Streaming jobs must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import time
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakewright.plans.streams import expected_sql, jobs
from lakewright.streaming import history
from lakewright.streaming.sinks import STREAM_SETTINGS, BatchLog
from lakewright.streaming.sources import stream_table
from lakewright.streaming.stateful import StreamedChains, StreamedPeaks, stream_dedupe
from tests.support import assert_same_rows, query, collect_sorted_rows


def delete_last_commit(table_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = next(table_dir.rglob("_checkpoint/commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (jobs.stream_scd2_merge, "node_snapshots", expected_sql.STREAM_SCD2_MERGE_SQL),
        (
            jobs.stream_repair_chains,
            "repair_tickets",
            expected_sql.STREAM_REPAIR_CHAINS_SQL,
        ),
        (jobs.stream_dedupe, "node_states", expected_sql.STREAM_DEDUPE_SQL),
        (jobs.stream_usage_peaks, "license_usage", expected_sql.STREAM_USAGE_PEAKS_SQL),
        (
            jobs.stream_running_features,
            "node_states",
            expected_sql.STREAM_RUNNING_FEATURES_SQL,
        ),
    ],
    ids=["history", "chains", "dedupe", "peaks", "features"],
)
def test_matches_batch_with_out_of_order_data_restarts_and_replay(
    spark, tiny_data, tmp_path, job, table, sql
):
    source_table = pq.read_table(f"{tiny_data}/{table}.parquet")
    input_dir = tmp_path / f"{table}.parquet"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for batch_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(5).permutation(source_table.num_rows), 3)
    ):
        pq.write_table(
            source_table.take(row_indices), input_dir / f"{batch_id}.parquet"
        )
        result_df = job(spark, str(tmp_path), str(output_dir))
        if batch_id == 1:
            delete_last_commit(output_dir)
    assert_same_rows(result_df, query(tiny_data, sql))


def test_merge_reads_previous_snapshots_only_for_late_data(
    spark, frame, tmp_path, monkeypatch
):
    history_table = history.StreamedHistory(
        str(tmp_path), ["key"], ["state"], "day", "id"
    )
    captured_dfs, original_read = [], BatchLog.read
    monkeypatch.setattr(history, "FOLD_EVERY", 2)
    monkeypatch.setattr(
        BatchLog,
        "read",
        lambda batch_log: captured_dfs.append(df := original_read(batch_log)) or df,
    )
    for batch_id, (day, state, is_late) in enumerate(
        [(1, "a", False), (3, "a", False), (2, "b", True), (4, "c", False)]
    ):
        captured_dfs.clear()
        batch_df = frame(
            [(day, None, state, date(2023, 1, day))],
            "id int, key int, state string, day date",
        )
        history_table.merge_batch(batch_df, batch_id)
        assert (
            any(
                "/snapshots/" in path for df in captured_dfs for path in df.inputFiles()
            )
            == is_late
        )
    assert collect_sorted_rows(
        history_table.read(spark), "id", "state", "expiration_date"
    ) == [
        (1, "a", 20230102),
        (2, "b", 20230103),
        (3, "a", 20230104),
        (4, "c", 20991231),
    ]


def test_bronze_schema_evolves_between_batches(spark, tmp_path):
    landing_dir = tmp_path / "drops/site"
    table_dir = tmp_path / "bronze"
    landing_dir.mkdir(parents=True)
    (landing_dir / "mon_1.csv").write_text("a,b\n1,2\n1,2\n")
    (landing_dir / "mon_2.csv").write_text("b\n3\n")
    assert (
        jobs.ingest_csv_folder(
            spark, str(landing_dir.parent), str(table_dir), max_bytes=1
        ).count()
        == 3
    )
    assert len(list(table_dir.glob("batches/*.done"))) == 2

    delete_last_commit(table_dir)
    assert len(BatchLog(spark, str(table_dir)).fold()) == 2
    (landing_dir / "tue_1.csv").write_text("new.one,A,a,source_file\n4,5,6,7\n")
    bronze_df = jobs.ingest_csv_folder(
        spark, str(landing_dir.parent), str(table_dir)
    ).drop("source_file")
    assert collect_sorted_rows(
        bronze_df, "partition_name", "a", "b", "A_", "new.one", "source_file_"
    ) == [
        ("mon", None, "3", None, None, None),
        ("mon", "1", "2", None, None, None),
        ("mon", "1", "2", None, None, None),
        ("tue", "6", None, "5", "4", "7"),
    ]


def test_chains_close_after_watermark_passes(spark, frame, tmp_path):
    start_time = datetime(1969, 12, 1)
    input_dir = str(tmp_path / "events")
    chains = StreamedChains(str(tmp_path / "chains"), "key", "at", "value")
    for day_offsets in ([0, 2], [1], [20], [21], [22, 3]):
        batch_df = frame(
            [("a", start_time + timedelta(day), day) for day in day_offsets],
            "key string, at timestamp_ntz, value int",
        )
        batch_df.write.parquet(input_dir, mode="append")
        chains.follow(
            stream_table(spark, input_dir), lateness="5 days"
        ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{chains.path}/closed")) == [
        ("a", start_time, start_time + timedelta(2), 3, 3)
    ]
    assert collect_sorted_rows(chains.publish_open(spark), "events", "total") == [
        (3, 3),
        (3, 63),
    ]


def test_batch_writes_only_updated_windows(spark, frame, tmp_path):
    input_dir = str(tmp_path / "usage")
    peaks = StreamedPeaks(str(tmp_path / "peaks"), "key", "day", "value")
    for day, value in [(20, 1), (20, 2), (18, 9), (1, 5)]:
        batch_df = frame(
            [("a", date(2023, 1, day), value)], "key string, day date, value int"
        )
        batch_df.write.parquet(input_dir, mode="append")
        peaks.follow(
            stream_table(spark, input_dir), lateness="2 days"
        ).awaitTermination()
    daily_df = peaks.read(spark).filter("window_days = 1")
    assert collect_sorted_rows(daily_df, "window_start", "peak", "row_count") == [
        (date(2023, 1, 18), 9, 1),
        (date(2023, 1, 20), 2, 2),
    ]
    batch_log = BatchLog(spark, peaks.path)
    rows_before_compaction = collect_sorted_rows(peaks.read(spark))
    assert batch_log.read().count() == 3 * 8

    batch_log.fold(["key", "window_days", "window_start"])
    assert collect_sorted_rows(
        peaks.read(spark)
    ) == rows_before_compaction and batch_log.read().count() == len(
        rows_before_compaction
    )


def test_running_stream_ingests_new_files_without_leaking_session_config(
    spark, frame, tmp_path
):
    input_dir = str(tmp_path / "records")
    table_dir = str(tmp_path / "table")
    frame([(1,), (1,), (None,)], "id int").write.parquet(input_dir)
    streaming_query = stream_dedupe(
        stream_table(spark, input_dir),
        ["id"],
        table_dir,
        remember="1 day",
        every="1 second",
    )
    try:
        frame([(1,), (2,), (None,)], "id int").write.parquet(input_dir, mode="append")
        deadline = time.monotonic() + 120
        while (
            sum(progress["numInputRows"] for progress in streaming_query.recentProgress)
            < 6
        ):
            assert (
                not streaming_query.awaitTermination(1) and time.monotonic() < deadline
            )
    finally:
        streaming_query.stop()
    assert collect_sorted_rows(spark.read.parquet(table_dir)) == [(None,), (1,), (2,)]
    assert all(
        spark.conf.get(config_key, None) is None for config_key in STREAM_SETTINGS
    )
