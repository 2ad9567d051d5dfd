"""Export vectors as JSON documents for a search service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.numbering import add_row_numbers
from lakewright.sources.scans import scan_json
from lakewright.storage.tables import VersionedFolder


def export_vector_documents(
    df: DataFrame, id_column: str, path: str, batch_size: int = 1_500
) -> DataFrame:
    """Write one JSON object per row and one file per upload batch, and return a DataFrame over the output.

    ``group_index`` is a zero-based row number in ID order, and ``batch_number`` starts at 1. Each
    partition holds complete, sorted batches, so starting a new file every ``batch_size`` rows
    aligns files with batch boundaries. A rerun replaces the export.
    """
    documents_df = add_row_numbers(df, [id_column], "group_index", first=0)
    documents_df = documents_df.withColumn(
        "batch_number", F.floor(F.col("group_index") / batch_size) + 1
    )
    batched_df = documents_df.repartition("batch_number").sortWithinPartitions(
        "group_index"
    )
    with VersionedFolder(df.sparkSession, path).new_version() as folder:
        batched_df.write.option("maxRecordsPerFile", batch_size).json(
            folder, ignoreNullFields=False
        )
    return scan_json(df.sparkSession, folder, documents_df.schema)
