"""Four-stage pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, near-duplicate removal, substring deduplication, and tokenisation
with sequence packing. Each stage takes the Spark session, the documents from the previous stage,
and ``sf_dir``, the directory containing the input tables.

All stages support texts of any length and empty tables. The first three pass through all columns,
regardless of name; the last reads only ``doc_id`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm.jobs import fit_quality_classifier, pack_for_training
from lakewright.llm.similarity.chosen_path import drop_near_duplicates
from lakewright.llm.suffixes.repeats import remove_repeats
from lakewright.operators.partitioning import spread
from lakewright.sources.scans import load_table
from lakewright.storage.scratch import stage, workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    return fit_quality_classifier(spark, docs, sf_dir).keep_good(spread(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by word 5-gram Jaccard similarity >= 0.8 and keep the lowest ID per cluster.

    Rows with the same ID are deduplicated. Texts with no words and rows with a null ID are kept.
    """
    return drop_near_duplicates(spread(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a document with a lower ID, and update ``n_chars``.

    Documents made up entirely of such passages are dropped. Null or empty texts and rows with a null ID are kept.
    """
    deduped_df = remove_repeats(spread(docs))
    return (
        deduped_df.withColumn("n_chars", F.coalesce(F.char_length("text"), "n_chars"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return their segments. Null text is treated as empty."""
    return pack_for_training(spread(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each stage's output to Parquet for the next to read."""
    docs = load_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_step) = STAGES
    with workspace(spark, "corpus") as stage_intermediate:
        for _, step in cleaning_stages:
            docs = stage_intermediate(step(spark, docs, sf_dir))
        return stage(last_step(spark, docs, sf_dir), last_name)
