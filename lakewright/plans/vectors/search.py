"""Search, quantise, pool and export spell embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null
from lakewright.functions.vectors import is_nonzero, is_vector
from lakewright.models.quantiser import ProductQuantiser
from lakewright.models.search import topk_exact
from lakewright.models.vector_index import IndexSettings, VectorIndex
from lakewright.operators.aggregates import latest_per_key
from lakewright.operators.vectors import pool_sequence_embeddings, vector_mean
from lakewright.plans.states.spells import SPELL_KEY
from lakewright.sources.scans import load_table
from lakewright.sources.vector_export import export_vector_documents
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.tables import VersionedFolder, write_folder

SPELL_VECTOR_SIZE = 32
PREFIX_KEY = (*SPELL_KEY, "sequence_length")

_SEARCH_COLUMN_RENAMES = {"vector_id": "id", "embedding": "vector"}


def load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spell vectors, keeping only complete, finite embeddings."""
    return load_table(spark, data_dir, "spell_vectors").filter(
        is_vector("embedding", SPELL_VECTOR_SIZE)
    )


def load_latest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embeddings deduplicated by spell prefix, keeping the highest ``vector_id``."""
    return latest_per_key(
        load_vectors(spark, data_dir), PREFIX_KEY, ["vector_id"]
    ).select(*PREFIX_KEY, "embedding")


def _load_searchable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_vectors(spark, data_dir)
        .filter(is_nonzero("embedding"))
        .withColumnsRenamed(_SEARCH_COLUMN_RENAMES)
    )


def vector_topk_exact(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` spells nearest to each fault class centroid by cosine similarity."""
    candidates = _load_searchable_vectors(spark, data_dir)
    means = vector_mean(
        candidates.filter(all_not_null("fault_class")), ["fault_class"], "vector"
    )
    topk = topk_exact(
        means.filter(is_nonzero("vector")).withColumnRenamed("fault_class", "id"),
        candidates,
        k,
        "cosine",
    )
    return topk.withColumn("id", F.col("id").cast("int")).toDF(
        "query_class", "neighbour_rank", "vector_id", "cosine"
    )


def _build_and_search_index(
    vectors: DataFrame, output: str | None, settings: IndexSettings
) -> DataFrame:
    spark = vectors.sparkSession
    with VersionedFolder(
        spark, output or scratch_folder(spark, "vector-index")
    ).new_version() as folder:
        VectorIndex.build(vectors, folder, settings)
    neighbours = VectorIndex.load(spark, folder).search(
        vectors, settings.k, skip_self=True
    )
    return neighbours.withColumnRenamed("id", "vector_id")


def vector_index_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Build and save an approximate index, then query the saved index for each spell's nearest neighbours."""
    return _build_and_search_index(
        _load_searchable_vectors(spark, data_dir), output, settings
    )


def compressed_vector_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: IndexSettings = IndexSettings(code_bytes=8),
) -> DataFrame:
    """Find each spell's nearest neighbours using a saved index that stores 8-byte codes instead of raw vectors."""
    neighbours = _build_and_search_index(
        _load_searchable_vectors(spark, data_dir), output, settings
    )
    return neighbours.withColumnRenamed("score", "estimated_score")


def vector_quantisation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Product-quantise each vector to eight one-byte codes (16x compression), and save the codebooks and codes."""
    vectors = load_vectors(spark, data_dir)
    quantiser = ProductQuantiser.fit(vectors, "embedding", SPELL_VECTOR_SIZE)
    with VersionedFolder(
        spark, output or scratch_folder(spark, "quantised")
    ).new_version() as folder:
        quantiser.save(spark, f"{folder}/codebooks.npz")
        encoded = write_folder(
            vectors.select("vector_id", quantiser.encode("embedding").alias("codes")),
            f"{folder}/codes",
        )
    return encoded.withColumn("decoded", quantiser.decode("codes"))


def spell_vector_pooling(
    spark: SparkSession, data_dir: str, max_steps: int = 5
) -> DataFrame:
    """Pool the embeddings of each spell's first ``max_steps`` steps into one unit vector."""
    return pool_sequence_embeddings(
        load_latest_vectors(spark, data_dir),
        SPELL_KEY,
        "sequence_length",
        "embedding",
        max_steps,
    )


def vector_document_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the vectors as JSON documents for a search service, 1,500 per file, and return the exported rows."""
    vectors = load_vectors(spark, data_dir).select("vector_id", "node_id", "embedding")
    documents = export_vector_documents(
        vectors, "vector_id", output or scratch_folder(spark, "vector-documents")
    )
    return documents.select(
        "vector_id", "node_id", "group_index", "batch_number", "embedding"
    )
