import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakewright.llm import jobs
from lakewright.llm.sharding import (
    MULTIPLIER,
    assign_shards,
    jump_hash,
    rows_to_move,
    write_shards,
)
from tests.support import get_query_plan, collect_sorted_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * MULTIPLIER + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(frame):
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *np.random.default_rng(0).integers(-(2**63), 2**63, 300).tolist(),
    ]
    shard_counts = [1, 2, 17, 1000, 2**31 - 1]
    shard_cols = [
        jump_hash(F.col("key"), count).alias(f"of_{count}") for count in shard_counts
    ]
    expected = [
        (key, *(reference_jump_hash(key % 2**64, count) for count in shard_counts))
        for key in sorted(keys)
    ]
    assert (
        collect_sorted_rows(
            frame([(key,) for key in keys], "key long").select("key", *shard_cols)
        )
        == expected
    )
    with pytest.raises(ValueError):
        jump_hash(F.col("key"), 0)


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    moved_counts = (
        rows_to_move(spark.range(20_000), ["id"], 16, 20).groupBy("new_shard").count()
    )
    assert collect_sorted_rows(moved_counts) == [
        (shard, pytest.approx(1000, abs=120)) for shard in range(16, 20)
    ]


def test_slots_are_contiguous_with_null_keys_hot_keys_and_column_collisions(
    frame, tiny_slices
):
    rows = [
        (key, i, 7, 7)
        for i, key in enumerate([*map(str, range(200)), *["hot"] * 150, None, None, ""])
    ]
    df = frame([*rows, rows[0]], "row string, _slice int, number int, slot int")
    sharded = assign_shards(df, ["row"], 4, order=["_slice"])
    assert sharded.columns == ["row", "_slice", "number", "shard", "slot"]
    actual = sharded.toArrow().to_pandas().fillna("null")
    assert (
        actual.groupby("row")["shard"].nunique().max() == 1
        and (actual["number"] == 7).all()
        and len(actual) == 354
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in actual.groupby("shard")["slot"]
    )
    assert assign_shards(df.limit(0), ["row"], 4).count() == 0


def test_write_shards_preserves_rows_and_moves_them_only_to_new_shard(
    spark, frame, tmp_path
):
    rows = [(None, "no key"), *((key, f"text {key}") for key in range(300))]
    docs = frame(rows, "doc_id long, text string")
    output = str(tmp_path / "shards")

    def write_and_read_shards(num_shards: int) -> list[set]:
        assert (
            collect_sorted_rows(
                write_shards(docs, ["doc_id"], num_shards, output), "doc_id", "text"
            )
            == rows
        )
        return [
            set(
                collect_sorted_rows(
                    spark.read.parquet(f"{output}/shard={shard}"), "doc_id"
                )
            )
            for shard in range(num_shards)
        ]

    before, (*after, new_shard_ids) = write_and_read_shards(3), write_and_read_shards(4)
    assert new_shard_ids and after == [doc_ids - new_shard_ids for doc_ids in before]
    assert write_shards(docs.limit(0), ["doc_id"], 3, output).count() == 0


def test_manifest_matches_reference_and_uses_no_python_udfs(spark, data_dir, texts):
    expected, next_slot = [], defaultdict(int)
    for doc_id, text in texts.items():
        key = xxh64_intdigest(doc_id.to_bytes(8, "little"), seed=42)
        shard = reference_jump_hash(key, 16)
        data = text.encode()
        expected.append(
            (
                doc_id,
                len(data) + 1,
                zlib.crc32(data),
                "key",
                shard,
                next_slot[shard],
                reference_jump_hash(key, 17),
            )
        )
        next_slot[shard] += 1
    manifest = jobs.document_shards(spark, data_dir)
    assert collect_sorted_rows(manifest) == expected
    assert not any(
        keyword in get_query_plan(manifest)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
