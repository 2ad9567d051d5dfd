"""Mix, split, shuffle, profile and tokenise instruction and pretraining corpora."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null
from lakewright.functions.prompts import PLAIN_STYLE
from lakewright.functions.text import split_tokens
from lakewright.operators import sampling
from lakewright.operators.denoising import SpanCorruption
from lakewright.operators.numbering import add_shuffled_row_numbers
from lakewright.operators.partitioning import spread
from lakewright.operators.reshape import union_all
from lakewright.operators.tokens import (
    Seq2SeqEncoding,
    Tokeniser,
    length_stats,
    pack_tokens,
)
from lakewright.sources.compaction import TARGET_FILE_BYTES
from lakewright.sources.scans import load_table, scan_json
from lakewright.storage.filesystem import save_json
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.sinks import write_jsonl
from lakewright.storage.tables import VersionedFolder, write_folder

# Per-source mixture weights, and the fraction of rows retained when downsampling is enabled.
PROPORTIONS = {
    "general": 0.4,
    "prompted": 0.32,
    "crowd": 0.2,
    "reasoning": 0.05,
    "dialog": 0.03,
}
DOWNSAMPLE_RATES = {
    "general": 0.25,
    "prompted": 0.25,
    "crowd": 0.5,
    "reasoning": 0.5,
    "dialog": 0.5,
}
SAMPLED_WITH_REPLACEMENT = ("reasoning",)

BLOCK_TOKENS = 568


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "instruction_examples")


def write_mixture(
    examples: DataFrame,
    identity: Sequence[str],
    output: str,
    proportions: Mapping[str, float] = PROPORTIONS,
    size: int = 10_000_000,
    seed: int = 42,
    thin: bool = False,
    num_files: int = 32,
) -> DataFrame:
    """Sample each ``task_source`` to its proportion of ``size``, write shuffled JSON Lines, and read the result back.

    ``identity`` lists the unique key columns; those with a leading underscore are dropped before writing.
    """
    if thin:
        rates = {name: DOWNSAMPLE_RATES.get(name, 0.5) for name in proportions}
        examples = sampling.downsample_sources(
            examples, "task_source", rates, identity, seed
        )
    sampled = sampling.mixture(
        examples,
        "task_source",
        proportions,
        size,
        identity,
        seed,
        SAMPLED_WITH_REPLACEMENT,
    )
    shuffled = sampling.shuffle_rows(
        sampled, [*identity, "copy_number"], seed, num_files
    )
    shuffled = shuffled.drop(
        "copy_number", *[name for name in identity if name.startswith("_")]
    )
    with VersionedFolder(examples.sparkSession, output).new_version() as folder:
        write_jsonl(shuffled, folder)
    return scan_json(examples.sparkSession, folder, shuffled.schema)


def mix_folders(
    spark: SparkSession,
    folders: Mapping[str, Sequence[str]],
    output: str,
    **options: object,
) -> DataFrame:
    """Run :func:`write_mixture` on one or more Parquet folders per source. No ID column is required."""
    row_key = F.struct("_metadata.file_path", "_metadata.row_index")
    sources = [
        spark.read.parquet(*paths).withColumns(
            {"task_source": F.lit(name), "_place": row_key}
        )
        for name, paths in folders.items()
    ]
    return write_mixture(
        union_all(sources, allow_missing=True), ["_place"], output, **options
    )


def instruction_mixture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a training mixture at 10% of the corpus size, weighted so that large sources do not dominate."""
    examples = load_examples(spark, data_dir)
    return write_mixture(
        examples,
        ["example_id"],
        output or scratch_folder(spark, "mixture"),
        size=examples.count() // 10,
    )


def instruction_shuffle(spark: SparkSession, data_dir: str, seed: int = 4) -> DataFrame:
    """Render each question-answer pair as a training string and assign a reproducible shuffle position."""
    pairs = load_examples(spark, data_dir).filter(all_not_null("inputs", "targets"))
    texts = pairs.select(
        "example_id", PLAIN_STYLE.render("inputs", "targets").alias("training_text")
    )
    return add_shuffled_row_numbers(texts, ["example_id"], "shuffle_position", seed)


def four_way_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split examples into train, test and validation sets, plus a holdout for calibrating prediction sets."""
    split = sampling.random_split(
        {"train": 0.7, "test": 0.15, "valid": 0.075, "calibration": 0.075},
        seed,
        "example_id",
    )
    return load_examples(spark, data_dir).select(
        "example_id", "task_source", split.alias("split")
    )


def token_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact token length statistics of inputs and targets per source, for choosing context lengths."""
    stats = length_stats(
        load_examples(spark, data_dir), ["task_source"], ["inputs", "targets"]
    )
    return stats.withColumnsRenamed({"column_name": "text_column", "n": "texts"})


def seq2seq_tokenise(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokeniser: Tokeniser = split_tokens,
) -> DataFrame:
    """Write fixed-length token IDs, attention masks, labels and the vocabulary so training can skip tokenisation."""
    examples = spread(
        load_examples(spark, data_dir).select("example_id", "inputs", "targets")
    )
    encoding = Seq2SeqEncoding.fit(examples, "inputs", "targets", tokeniser)
    encoded = encoding.transform(examples, "inputs", "targets", tokeniser)
    with VersionedFolder(
        spark, output or scratch_folder(spark, "tokenised")
    ).new_version() as folder:
        save_json(spark, f"{folder}/encoding.json", vars(encoding))
        return write_folder(
            encoded,
            f"{folder}/examples",
            rows_per_file=encoding.rows_per_file(TARGET_FILE_BYTES),
        )


def token_block_packing(
    spark: SparkSession, data_dir: str, block_size: int = BLOCK_TOKENS
) -> DataFrame:
    """Pack each source's documents into fixed-size token blocks to avoid padding during pretraining."""
    return pack_tokens(
        load_table(spark, data_dir, "documents"), "source", "doc_id", "text", block_size
    )


def span_corruption(
    spark: SparkSession,
    data_dir: str,
    input_length: int = 512,
    noise_density: float = 0.15,
    mean_span_length: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Build denoising examples for pretraining by masking random spans in packed blocks and using them as targets."""
    corruption = SpanCorruption.for_inputs(
        input_length, noise_density, mean_span_length
    )
    blocks = token_block_packing(spark, data_dir, corruption.block_length).drop(
        "first_doc_id"
    )
    return corruption.apply(blocks, "tokens", ["source", "block_number"], seed)
