import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakewright.operators import tokens
from lakewright.operators.denoising import SpanCorruption
from lakewright.operators.tokens import Seq2SeqEncoding, pack_tokens
from tests.support import collect_sorted_rows


def test_packing_spans_documents_and_drops_incomplete_blocks(frame, tiny_slices):
    rows = [
        (None, "a b"),
        ("short", "x y"),
        (None, None),
        (None, " "),
        (None, "c"),
        (None, "d e f g h i j"),
        (None, "k l m"),
    ]
    documents_df = frame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "id int, shard string, text string",
    )
    assert collect_sorted_rows(
        pack_tokens(documents_df, "shard", "id", "text", block_size=3)
    ) == [
        (None, 0, 0, list("abc")),
        (None, 1, 5, list("def")),
        (None, 2, 5, list("ghi")),
        (None, 3, 5, list("jkl")),
    ]


def test_packing_spreads_large_shard_across_partitions(frame, tiny_slices, monkeypatch):
    monkeypatch.setattr(tokens, "TEXT_BYTES_PER_TASK", 2_000)
    words = [f"w{index:05d}" for index in range(20_000)]
    rows = [
        (offset, "only", " ".join(words[offset : offset + 10]))
        for offset in range(0, len(words), 10)
    ]
    blocks_df = pack_tokens(
        frame(rows, "id int, shard string, text string"),
        "shard",
        "id",
        "text",
        block_size=5,
    )
    _, blocks, partition_ids = zip(
        *collect_sorted_rows(
            blocks_df.select("block_number", "tokens", F.spark_partition_id())
        )
    )
    assert [word for block in blocks for word in block] == words
    assert (
        len(set(partition_ids)) > 50
        and pd.Series(partition_ids).value_counts(normalize=True).max() < 0.06
    )


def test_seq2seq_encoding_with_custom_tokeniser_and_small_vocabulary(frame):
    @F.pandas_udf("array<string>")
    def tokenise_chars(texts: pd.Series) -> pd.Series:
        return texts.map(list)

    examples_df = frame(
        [("bbbaaz", "a"), ("z", None)], "question string, answer string"
    )
    encoding = Seq2SeqEncoding.fit(
        examples_df,
        "question",
        "answer",
        tokenise_chars,
        vocabulary_size=2,
        max_width=4,
    )
    assert encoding == Seq2SeqEncoding(["a", "b"], input_width=4, target_width=1)
    assert collect_sorted_rows(
        encoding.transform(examples_df, "question", "answer", tokenise_chars)
    ) == [
        ([1, 0, 0, 0], [1, 0, 0, 0], [-100]),
        ([3, 3, 3, 2], [1, 1, 1, 1], [2]),
    ]


def test_span_corruption_derives_lengths_and_rejects_wrong_block_size(frame):
    assert SpanCorruption.for_inputs() == SpanCorruption(568, 85, 28)
    corruption = SpanCorruption.for_inputs(9, hidden_share=0.4, mean_span=2)
    blocks_df = frame(
        [(block_id, list("abcdefghij")) for block_id in range(200)],
        "id int, tokens array<string>",
    )
    # There are 5 ways to split the 6 unmasked tokens into two spans, and 3 ways to split the 4 masked tokens.
    assert (
        corruption.apply(blocks_df, "tokens", ["id"], seed=1)
        .drop("id")
        .distinct()
        .count()
        == 15
    )
    with pytest.raises(PySparkException, match="does not have"):
        corruption.apply(
            blocks_df.withColumn("tokens", F.concat("tokens", "tokens")),
            "tokens",
            ["id"],
            seed=1,
        ).collect()
