"""Train a text quality classifier on labelled documents and use it to score corpora."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.functions.hashing import seeded_hash
from lakewright.llm.quality.network import CHUNK_SYMBOLS, ByteNetwork
from lakewright.llm.quality.training import Training, fit_network, sample_chunks
from lakewright.llm.ragged import byte_view, batch_texts_by_size, to_binaries
from lakewright.storage import filesystem


def _labelled_sample(
    texts_df: DataFrame, labels: DataFrame, training: Training
) -> pa.Table:
    """Collect labels and sampled chunks for the labelled documents with the lowest hashes, in deterministic order."""

    def sample_chunk_bytes(texts: pa.Array) -> pa.Array:
        samples = [
            sample_chunks(*byte_view(batch), training.max_chunks)
            for batch in batch_texts_by_size(texts)
        ]
        return pa.concat_arrays(
            [
                to_binaries(chunks.ravel(), bounds * CHUNK_SYMBOLS)
                for chunks, bounds in samples
            ]
        )

    id_hash = seeded_hash(training.seed, "id")
    valid_labels_df = (
        labels.filter(F.col("label").isin(0, 1))
        .join(texts_df.select("id"), "id", "left_semi")
        .distinct()
    )
    selected_df = valid_labels_df.orderBy(id_hash, "label").limit(
        training.max_documents
    )
    chunks = F.arrow_udf(sample_chunk_bytes, "binary")("text").alias("chunks")
    sample_df = (
        texts_df.join(F.broadcast(selected_df), "id")
        .select(id_hash.alias("draw"), "label", chunks)
        .distinct()
    )
    return (
        sample_df.orderBy("draw", "label", "chunks")
        .limit(training.max_documents)
        .toArrow()
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A byte-level convolutional classifier that uses the text as its only input."""

    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        training: Training = Training(),
    ) -> "QualityClassifier":
        """Train on up to ``training.max_documents`` documents labelled 0 or 1 in ``labels``.

        Other labels and null ids are ignored, and rows are deduplicated. The model does not
        depend on row order or partitioning. If either class has no examples, all texts get
        the same score; with no labels at all, that score is 0.5.
        """
        join_key = as_column(id_column).alias("id")
        texts_df = docs.select(join_key, as_column(text_column).alias("text"))
        labels_df = labels.select(
            join_key, as_column(label_column).try_cast("double").alias("label")
        )
        sample = _labelled_sample(texts_df, labels_df, training)
        data, bounds = byte_view(sample["chunks"].combine_chunks())
        chunks = data.view(np.int16).reshape(-1, CHUNK_SYMBOLS)
        return cls(
            fit_network(
                chunks,
                bounds // (2 * CHUNK_SYMBOLS),
                sample["label"].to_numpy(),
                training,
            )
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1, computed over the full text. Null is scored as an empty string."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = [
                self.network.probabilities(*byte_view(batch))
                for batch in batch_texts_by_size(texts)
            ]
            return pa.array(np.concatenate(scores))

        return F.arrow_udf(predict_batch, "double")(as_column(text))

    def keep_good(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving the schema unchanged.

        Identical texts get identical scores, so duplicates are kept or dropped together. Empty input returns no rows.
        """
        return docs.filter(self.score(text_column) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.save_arrays(spark, path, self.network.arrays())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        return cls(ByteNetwork(**filesystem.load_arrays(spark, path)))
