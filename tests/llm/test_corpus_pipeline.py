from pathlib import Path

import numpy as np
import pyarrow as pa

import corpus_pipeline
from lakewright.llm.packing import TOKEN_TYPE
from lakewright.sources.scans import load_table
from lakewright.storage.scratch import stage
from tests.llm.support import (
    expected_components,
    jaccard_edges,
    random_text,
    repeated_masks,
    runs_of,
)
from tests.support import query, collect_sorted_rows


def remove_repeated_spans(texts: dict[int, str]) -> dict[int, str]:
    cleaned_texts = {}
    for (doc_id, text), mask in repeated_masks(texts.items()).items():
        if not mask.all():
            parts = [text.encode()[run["start"] : run["end"]] for run in runs_of(~mask)]
            cleaned_texts[doc_id] = "".join(
                part.decode(errors="ignore") for part in parts
            )
    return cleaned_texts


def test_packed_corpus_matches_brute_force_deduplication_of_filtered_documents(
    spark, small_data, tokenizer
):
    docs = load_table(spark, small_data, "documents")
    filtered = dict(
        collect_sorted_rows(
            corpus_pipeline.keep_good_documents(spark, docs, small_data),
            "doc_id",
            "text",
        )
    )
    labels = collect_sorted_rows(
        query(small_data, "SELECT doc_id, quality FROM labels")
    )
    assert (
        np.mean([(doc_id in filtered) == quality for doc_id, quality in labels]) >= 0.98
    )

    deduped = {
        doc_id: filtered[doc_id]
        for doc_id, _, _, is_kept in expected_components(
            filtered, jaccard_edges(filtered)
        )
        if is_kept
    }
    cleaned = remove_repeated_spans(deduped)
    assert len(deduped) < len(filtered) and cleaned != deduped
    expected_ids = tokenizer.load()(pa.array(cleaned.values())).to_pylist()
    pieces = (
        corpus_pipeline.run(spark, small_data)
        .toArrow()
        .to_pandas()
        .sort_values("start")
    )
    actual = pieces.groupby("doc_id")["token_bytes"].agg(b"".join).to_dict()
    assert actual == {
        doc_id: np.array([*ids, 1], TOKEN_TYPE).tobytes()
        for doc_id, ids in zip(cleaned, expected_ids)
    }


def run_stages(spark, docs, data_dir: Path) -> list:
    results = [docs]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], str(data_dir))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_stages_preserve_schema_and_handle_edge_cases_and_empty_tables(
    spark, frame, tmp_path
):
    frame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    long_text = random_text(20_000, 0)
    short_text = random_text(100, 1)
    texts = [
        (1, long_text),
        (1, long_text),
        (2, f"{long_text} more"),
        (3, f"{short_text}|{long_text[:300]}"),
        (4, None),
        (5, ""),
        (None, short_text),
    ]
    schema = "doc_id long, text string, n_chars long, score string, kept int, _repeated_spans int, offset int"
    docs = frame(
        [(doc_id, text, None, "x", None, 1, 2) for doc_id, text in texts], schema
    )

    *_, cleaned_df, pieces = run_stages(spark, docs, tmp_path)
    expected = [
        (None, short_text),
        (1, long_text),
        (3, f"{short_text}|"),
        (4, None),
        (5, ""),
    ]
    assert collect_sorted_rows(cleaned_df) == [
        (doc_id, text, None if text is None else len(text), "x", None, 1, 2)
        for doc_id, text in expected
    ]
    assert collect_sorted_rows(pieces.select("doc_id").distinct()) == [
        (doc_id,) for doc_id, _ in expected
    ]
    assert run_stages(spark, docs.limit(0), tmp_path)[-1].count() == 0
