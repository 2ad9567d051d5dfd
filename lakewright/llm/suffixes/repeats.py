"""Find and remove passages that occur in an earlier document.

A byte is *repeated* if it lies in a substring of ``min_bytes`` bytes that also occurs in a document
with a smaller id. Texts are compared as UTF-8 bytes, matches never cross document boundaries, and
all matching is done against the original input. The result is exact: hashes are only used to select
anchors and assign partitions, while matches are determined by comparing bytes.

* Null texts, texts shorter than ``min_bytes`` and empty tables have no repeats.
* Duplicates within a single document, or between rows with the same id, are kept.
* Rows with a null id are excluded from matching and left unchanged.
* Long texts are processed in chunks, so there is no length limit.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import (
    ColumnOrName,
    as_column,
    as_columns,
    unique_column_name,
)
from lakewright.functions.hashing import uniform
from lakewright.llm.ragged import to_ragged_lists
from lakewright.llm.suffixes.exchange import (
    SuffixSort,
    merge_spans,
    round_strides,
    suffix_blocks,
)
from lakewright.llm.suffixes.records import SPAN, SortKeyLayout, SuffixPartitioner
from lakewright.llm.suffixes.runs import deduplicate_suffixes, sort_suffixes
from lakewright.operators.reshape import union_all
from lakewright.session import get_parallelism
from lakewright.storage.scratch import stage, workspace

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Expected sample count for a hot seed, i.e. one that would fill a quarter of a range.
_HOT_SEED_HITS = 64
# Caps the list sent to every task. Seeds over the cap stay in a single range, which does not affect the result.
_MAX_HOT_SEEDS = 250_000


def _find_hot_seeds(
    documents: DataFrame, layout: SortKeyLayout, block_size: int
) -> np.ndarray:
    """Return the sorted hashes of skewed seeds (those with many distinct suffixes), estimated from a sample."""
    partitioner = SuffixPartitioner(layout, 1, np.empty(0, np.uint64))

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in suffix_blocks(batches, partitioner, block_size):
            distinct, _ = deduplicate_suffixes(sort_suffixes(block), layout)
            seeds, hits = np.unique(
                partitioner.seeds(distinct.suffixes), return_counts=True
            )
            yield pa.record_batch({"seed": seeds.view(np.int64), "hits": hits})

    fraction = min(1.0, 4 * _HOT_SEED_HITS / block_size)
    counts = documents.filter(uniform("hot seeds", "id") < fraction).mapInArrow(
        count_seeds, "seed long, hits long"
    )
    hot_df = (
        counts.groupBy("seed")
        .agg(F.sum("hits").alias("hits"))
        .filter(F.col("hits") >= fraction * block_size / 4)
    )
    top_seeds = hot_df.orderBy(F.desc("hits"), "seed").limit(_MAX_HOT_SEEDS).toArrow()
    return np.sort(top_seeds["seed"].to_numpy().view(np.uint64))


def _maximal_spans(lists: pa.Array) -> pa.Array:
    """Sort each list of spans and merge overlapping or adjacent spans."""
    flat = pc.list_flatten(lists)
    spans = np.zeros(len(flat), SPAN)
    spans["id"], spans["start"], spans["end"] = (
        pc.list_parent_indices(lists),
        flat.field("start"),
        flat.field("end"),
    )
    spans = merge_spans(spans)
    merged = pa.StructArray.from_arrays(
        [spans["start"].copy(), spans["end"].copy()], ["start", "end"]
    )
    return to_ragged_lists(
        merged, np.searchsorted(spans["id"], np.arange(len(lists) + 1))
    )


def _find_spans(
    documents: DataFrame,
    num_bytes: int,
    layout: SortKeyLayout,
    block_size: int,
    fan_out: int,
) -> DataFrame:
    """Return ``(id, variant, spans)`` for documents with repeats. ``num_bytes`` is the total input text size.

    Each shuffle round writes its suffixes to disk. The ranges are therefore sorted in as many
    passes as there are rounds, which keeps disk usage per byte of text constant at any scale.
    """
    num_tasks = get_parallelism(documents.sparkSession)
    merge_udf = F.arrow_udf(_maximal_spans, SPANS_TYPE)
    blocks = math.ceil(2 * max(num_bytes, 1) / (layout.reach + 2) / block_size)
    passes = len(round_strides(blocks, fan_out))
    range_count = num_tasks * math.ceil(blocks / passes / num_tasks)
    hot_seeds = _find_hot_seeds(documents, layout, block_size)

    def aggregate_spans(df: DataFrame, spans: Column) -> DataFrame:
        return (
            df.repartition("id", "variant")
            .groupBy("id", "variant")
            .agg(merge_udf(spans).alias("spans"))
        )

    with workspace(documents.sparkSession, "repeats") as stage_temp:
        span_dfs = []
        for pass_idx in range(passes):
            sort = SuffixSort(
                SuffixPartitioner(layout, range_count, hot_seeds, passes, pass_idx),
                block_size,
                fan_out,
            )
            span_dfs.append(
                stage_temp(
                    aggregate_spans(
                        sort.repeats(documents),
                        F.collect_list(F.struct("start", "end")),
                    )
                )
            )
        return stage(
            aggregate_spans(union_all(span_dfs), F.flatten(F.collect_list("spans"))),
            "repeats",
        )


def with_repeated_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 50,
    output: str = "repeated_spans",
    block_size: int = 200_000,
    fan_out: int = 512,
) -> DataFrame:
    """Add an ``output`` column with each row's maximal repeated spans, as sorted ``(start, end)`` byte offsets.

    An existing column of that name is replaced; all others are preserved. ``block_size`` is the number
    of suffixes a task sorts or merges at a time, using about 1 KB of memory each. ``fan_out`` is the
    number of runs a task splits them into. Neither affects the result.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    layout = SortKeyLayout(min_bytes)
    doc_id = as_column(id_column).cast("long")
    text = as_column(text_column)
    num_bytes, num_rows, num_ids = docs.agg(
        F.sum(F.octet_length(text)), F.count(doc_id), F.count_distinct(doc_id)
    ).first()
    # When ids are unique, use a constant variant, which adds no shuffle cost.
    variant = F.xxhash64(text) if num_ids < num_rows else F.lit(0).cast("long")
    documents = docs.select(
        doc_id.alias("id"), variant.alias("variant"), text.alias("text")
    ).dropna()

    id_alias, variant_alias, spans_alias = (
        unique_column_name(docs, name) for name in ("id", "variant", "spans")
    )
    repeats = _find_spans(documents, num_bytes or 0, layout, block_size, fan_out).toDF(
        id_alias, variant_alias, spans_alias
    )

    # Rows with a null id never match, so spread them across partitions to avoid skew.
    join_key = F.coalesce(doc_id, F.xxhash64(text))
    join_condition = (
        (join_key == F.col(id_alias))
        & (variant == F.col(variant_alias))
        & doc_id.isNotNull()
    )
    joined = docs.join(repeats.hint("shuffle_hash"), join_condition, "left")
    joined = joined.withColumn(
        output, F.coalesce(spans_alias, F.array().cast(SPANS_TYPE))
    )
    return joined.select(*as_columns(dict.fromkeys([*docs.columns, output])))


def _slices_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _cut(text: ColumnOrName, spans: ColumnOrName, whole_characters: bool) -> Column:
    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        parts = _slices_outside_spans(text, spans)
        return b"".join(
            [part.decode(errors="ignore").encode() for part in parts]
            if whole_characters
            else parts
        )

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.and_(
            pc.fill_null(pc.greater(pc.list_value_length(spans), 0), False),
            texts.is_valid(),
        )
        cleaned = map(
            remove_spans,
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(cleaned, texts.type))

    # Avoid serialising texts without spans to the Python worker.
    data, spans = as_column(text).cast("binary"), as_column(spans)
    return F.coalesce(
        F.arrow_udf(remove_spans_batch, "binary")(
            F.when(F.size(spans) > 0, data), spans
        ),
        data,
    )


def bytes_outside_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Concatenate the UTF-8 bytes of a text that fall outside all spans. Nulls are preserved."""
    return _cut(text, spans, whole_characters=False)


def text_outside_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Remove every character that overlaps a span, so the result is valid UTF-8. Nulls are preserved."""
    return _cut(text, spans, whole_characters=True).cast("string")


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 50,
) -> DataFrame:
    """Remove repeated passages from each text and drop rows whose text is entirely repeated."""
    spans = unique_column_name(docs, "repeated_spans")
    marked = with_repeated_spans(docs, id_column, text_column, min_bytes, spans)
    first_span = F.get(spans, 0)
    all_repeated = F.coalesce(
        first_span["end"] - first_span["start"]
        == F.octet_length(as_column(text_column)),
        F.lit(False),
    )
    return (
        marked.filter(~all_repeated)
        .withColumn(text_column, text_outside_spans(text_column, spans))
        .drop(spans)
    )
