"""Token statistics, fixed-width token IDs and packed token blocks."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_null
from lakewright.functions.text import split_tokens
from lakewright.operators.ordered import WindowFrames, OrderedGroups, running_sum
from lakewright.operators.partitioning import spread
from lakewright.operators.profiling import build_column_structs
from lakewright.operators.quantiles import (
    PositionFn,
    order_statistics,
    rounded_position,
)
from lakewright.operators.sequences import collect_in_order
from lakewright.session import run_concurrently
from lakewright.storage.scratch import materialize

# Converts a text column to an array of tokens. May be a built-in expression or a pandas UDF.
Tokeniser = Callable[[Column], Column]

# Special token IDs and the first vocabulary ID. Training losses ignore labels of -100.
PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_WORD_ID = 2
IGNORED_LABEL = -100

# Target bytes of text per packing task. Document sizes are measured in pages when balancing slices.
TEXT_BYTES_PER_TASK = 32 * 2**20
_PAGE_BYTES = 4_096

LENGTH_PLACES: Mapping[str, PositionFn] = {
    "min_tokens": lambda size: F.lit(0),
    "median_tokens": lambda size: F.floor(size / 2),
    "p99_tokens": rounded_position(0.99),
    "p999_tokens": rounded_position(0.999),
    "max_tokens": lambda size: size - 1,
}


def length_stats(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    positions: Mapping[str, PositionFn] = LENGTH_PLACES,
    tokenise: Tokeniser = split_tokens,
) -> DataFrame:
    """Return the non-null text count ``n`` and exact token count statistics per key and ``column_name``."""
    counts = build_column_structs(
        columns,
        lambda name: {
            "tokens": F.when(F.col(name).isNotNull(), F.size(tokenise(F.col(name))))
        },
    )
    return order_statistics(
        df.select(*keys, F.inline(counts)), [*keys, "column_name"], "tokens", positions
    )


def top_tokens(
    df: DataFrame, columns: Sequence[str], size: int, tokenise: Tokeniser = split_tokens
) -> list[str]:
    """Return the ``size`` most frequent tokens across ``columns``, breaking ties by code point order."""
    tokens = (
        df.select(F.explode(F.array(*columns)).alias("text"))
        .dropna()
        .select(F.explode(tokenise(F.col("text"))).alias("token"))
    )
    return [
        row.token
        for row in tokens.groupBy("token")
        .count()
        .orderBy(F.desc("count"), "token")
        .take(size)
    ]


def _pad_array(values: Column, width: int, pad_value: int) -> Column:
    return F.concat(values, F.array_repeat(F.lit(pad_value), width - F.size(values)))


@dataclass(frozen=True)
class Seq2SeqEncoding:
    """A fixed-size vocabulary and the widths that inputs and targets are truncated or padded to."""

    vocabulary: list[str]
    input_width: int
    target_width: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs: str,
        targets: str,
        tokenise: Tokeniser = split_tokens,
        vocabulary_size: int = 5_000,
        coverage: float = 0.99,
        max_width: int = 512,
    ) -> "Seq2SeqEncoding":
        """Fit the vocabulary and set each width to the ``coverage`` token count quantile, capped at ``max_width``."""
        texts = df.select(inputs, targets).fillna("")
        positions = {"width": rounded_position(coverage)}
        vocabulary, widths = run_concurrently(
            df.sparkSession,
            lambda: top_tokens(texts, texts.columns, vocabulary_size, tokenise),
            lambda: dict(
                length_stats(texts, [], texts.columns, positions, tokenise)
                .drop("n")
                .collect()
            ),
        )
        return cls(
            vocabulary,
            *[min(widths.get(name, 0), max_width) for name in (inputs, targets)],
        )

    def transform(
        self,
        df: DataFrame,
        inputs: str,
        targets: str,
        tokenise: Tokeniser = split_tokens,
    ) -> DataFrame:
        """Replace the input and target text columns with ``input_ids``, ``attention_mask`` and ``labels``."""
        vocabulary = pa.array(self.vocabulary, pa.string())

        # Spark scans a map literal linearly; Arrow does a vectorised hash lookup for the whole batch.
        @F.arrow_udf("array<int>")
        def token_ids(tokens: pa.Array) -> pa.Array:
            ids = pc.add(
                pc.index_in(tokens.flatten(), vocabulary), FIRST_WORD_ID
            ).fill_null(UNKNOWN_ID)
            return pa.ListArray.from_arrays(
                pc.subtract(tokens.offsets, tokens.offsets[0]), ids.cast(pa.int32())
            )

        widths = {inputs: self.input_width, targets: self.target_width}
        ids = {
            name: token_ids(F.slice(tokenise(fill_null(name, "")), 1, width))
            for name, width in widths.items()
        }
        encoded = {
            "input_ids": _pad_array(F.col(inputs), self.input_width, PADDING_ID),
            "attention_mask": _pad_array(
                F.array_repeat(F.lit(1), F.size(inputs)), self.input_width, 0
            ),
            "labels": _pad_array(F.col(targets), self.target_width, IGNORED_LABEL),
        }
        return df.withColumns(ids).withColumns(encoded).drop(inputs, targets)

    def rows_per_file(self, max_bytes: int) -> int:
        """Return a conservative row limit per Parquet file, assuming five bytes per value before compression."""
        return max(
            1, max_bytes // (5 * (2 * self.input_width + self.target_width) + 32)
        )


def _slice_shards_by_bytes(
    df: DataFrame, shard: str, order: str, text: str
) -> tuple[OrderedGroups, int]:
    """Split shards into slices of roughly equal byte size, and return them with the required task count."""
    sizes = materialize(
        df.select(shard, order, fill_null(F.octet_length(text), 0).alias("_bytes"))
    )
    pages = (F.col("_bytes") / _PAGE_BYTES).cast("int") + 1
    page_count, byte_count = (
        total or 0 for total in sizes.agg(F.sum(pages), F.sum("_bytes")).first()
    )
    num_tasks = math.ceil(byte_count / TEXT_BYTES_PER_TASK)
    page_rows = sizes.select(
        shard, order, F.explode(F.sequence(F.lit(1), pages)).alias("_page")
    )
    return (
        OrderedGroups.of(page_rows, [shard], [order], page_count, num_tasks),
        num_tasks,
    )


def pack_tokens(
    df: DataFrame,
    shard: str,
    order: str,
    text: str,
    block_size: int,
    tokenise: Tokeniser = split_tokens,
) -> DataFrame:
    """Concatenate each shard's tokens in ``order`` and split them into fixed-size blocks, dropping the remainder.

    The text is shuffled once, by shard and, for skewed shards, by slice. A running token count maps
    each document to its blocks, which are built within the slice's partition. Only blocks that cross
    a slice boundary are shuffled again. ``order`` must be unique. Tokens must not contain spaces,
    because they are shuffled as a space-delimited string, a third of the size of an array.
    Larger inputs increase the number of slices and tasks rather than their size.
    Returns the shard, a zero-based ``block_number``, ``first_<order>`` and ``tokens``.
    """
    groups, num_tasks = _slice_shards_by_bytes(df, shard, order, text)
    tokenised = spread(df.select(shard, order, text), num_tasks).withColumn(
        "_tokens", tokenise(F.col(text))
    )
    serialised = tokenised.select(
        shard,
        order,
        F.size("_tokens").alias("_size"),
        F.concat_ws(" ", "_tokens").alias("_text"),
    )
    partitioned = groups.deal(serialised)
    with_offsets = groups.scan(
        partitioned, {"_end": running_sum("_size")}, scan_follows=True
    ).where(F.col("_size") > 0)

    start = F.col("_end") - F.col("_size")
    end = F.col("_end")
    first_block = F.floor(start / block_size)
    last_block = F.floor((end - 1) / block_size)
    slice_window = WindowFrames(groups.partition, [order]).whole
    inner_bounds = {
        "_inner_first": F.ceil(F.min(start).over(slice_window) / block_size)
    }
    with_offsets = with_offsets.withColumns(
        inner_bounds
        | {"_inner_last": F.floor(F.max(end).over(slice_window) / block_size) - 1}
    )

    def is_inner(block: Column) -> Column:
        return block.between(F.col("_inner_first"), F.col("_inner_last"))

    def build_fragment(block: Column) -> Column:
        low = F.greatest(block * block_size, start)
        high = F.least((block + 1) * block_size, end)
        tokens = F.slice(
            "_tokens", (low - start + 1).cast("int"), (high - low).cast("int")
        )
        return F.struct(
            block.alias("block_number"), F.concat_ws(" ", tokens).alias("piece")
        )

    def explode_fragments(documents: DataFrame) -> DataFrame:
        fragments = F.inline(
            F.transform(F.sequence(first_block, last_block), build_fragment)
        )
        return documents.withColumn("_tokens", F.split("_text", " ")).select(
            "*", fragments
        )

    def assemble_blocks(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
        tokens = F.split(
            F.concat_ws(" ", collect_in_order("piece", [order])), " "
        ).alias("tokens")
        blocks = fragments.groupBy(*keys, "block_number").agg(
            F.min(order).alias(f"first_{order}"), tokens
        )
        return blocks.select(shard, "block_number", f"first_{order}", "tokens")

    inner_blocks = assemble_blocks(
        explode_fragments(with_offsets).where(is_inner(F.col("block_number"))),
        groups.partition,
    )
    if not groups.cuts:
        return inner_blocks
    boundary_fragments = explode_fragments(
        with_offsets.where(~is_inner(first_block) | ~is_inner(last_block))
    )
    boundary_blocks = assemble_blocks(
        boundary_fragments.where(~is_inner(F.col("block_number"))), [shard]
    )
    return inner_blocks.unionByName(
        boundary_blocks.where(F.size("tokens") == block_size)
    )
