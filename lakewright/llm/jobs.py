"""Jobs that apply the LLM operators to full tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_null
from lakewright.llm.packing import pack_documents
from lakewright.llm.pieces.unigram import UnigramModel
from lakewright.llm.quality.classifier import QualityClassifier
from lakewright.llm.sharding import assign_shards, shard_id
from lakewright.llm.similarity.chosen_path import jaccard_classes
from lakewright.llm.similarity.lattice import cosine_classes
from lakewright.llm.suffixes.repeats import bytes_outside_spans, with_repeated_spans
from lakewright.llm.tokens import TextTokenizer, tokenizer_path
from lakewright.operators.partitioning import spread
from lakewright.sources.scans import load_table

# Vocabulary files in the TOKENIZER_DIR directory.
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
SHARDS = 16


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``doc_id`` and ``text`` for all documents, partitioned to use every core. Null texts become empty."""
    return spread(
        load_table(spark, data_dir, "documents").select(
            "doc_id", fill_null("text", "").alias("text")
        )
    )


def load_tokenizer(path: str | None = None) -> TextTokenizer:
    """Load the tokenizer at ``path``, defaulting to the byte-level BPE tokenizer."""
    return TextTokenizer.from_file(path or tokenizer_path(BYTE_BPE_FILE))


def is_held_out() -> Column:
    """Return whether a document is in the one-third split held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a classifier on the ``docs`` that have a quality label and are not held out."""
    return QualityClassifier.fit(
        docs, load_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def pack_for_training(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with a token id checksum in ``ids_crc32``."""
    pieces_df = pack_documents(
        docs, load_tokenizer(tokenizer), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_bytes",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.95), cluster and keep flag."""
    return cosine_classes(load_table(spark, data_dir, "embeddings"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links (word 5-gram Jaccard similarity >= 0.8), cluster and keep flag."""
    return jaccard_classes(load_texts(spark, data_dir))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return pack_for_training(load_texts(spark, data_dir), tokenizer)


def document_pieces(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, their count, and whether they decode back to the original text."""
    unigram_model = UnigramModel.from_file(model or tokenizer_path(PIECE_MODEL_FILE))
    return (
        load_texts(spark, data_dir)
        .withColumn("encoded", unigram_model.encode_checked("text"))
        .select(
            "doc_id",
            F.col("encoded.ids").alias("piece_ids"),
            F.size("encoded.ids").cast("long").alias("n_pieces"),
            "encoded.round_trips",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Held-out labels are excluded from training."""
    classifier = fit_quality_classifier(
        spark, load_table(spark, data_dir, "documents"), data_dir
    )
    score = classifier.score("text").alias("score")
    scored_df = load_texts(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of 50+ bytes seen in an earlier one, their total size and a hash of the rest."""
    spans_df = with_repeated_spans(load_texts(spark, data_dir))
    n_removed = F.aggregate(
        "repeated_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return spans_df.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans("text", "repeated_spans"), 256).alias("kept_sha256"),
        "repeated_spans",
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot, and its assignment after adding a shard.

    The ``law`` column is always ``key``: assignment depends only on the document id and the shard count.
    """
    text = fill_null("text", "")
    manifest_df = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest_df, ["doc_id"], shards).withColumn(
        "grown_shard", shard_id(["doc_id"], shards + 1)
    )
