"""Strict parsing and full-scan schema inference for raw JSON files."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakewright.functions.json_text import parse_json_object
from lakewright.sources.files import file_text

# Maps variant schema types to storage types. All-null and mixed-type fields become strings.
_STORED_TYPES = {
    "OBJECT": "STRUCT",
    "VOID": "STRING",
    "VARIANT": "STRING",
    "DECIMAL": "DOUBLE",
}
_VARIANT_TYPE = re.compile(
    rf"`[^`]*`|\b({'|'.join(_STORED_TYPES)})\b(?!:)(?:\(\d+,\d+\))?"
)


def parse_documents(files_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Replace ``file_bytes`` with a parsed ``document`` column, which is null unless the file is a JSON object."""
    return (
        files_df.withColumn("_text", file_text())
        .withColumn("document", parse_json_object("_text", schema))
        .drop("file_bytes", "_text")
    )


def _merge_schemas(
    declared_schema: StructType, inferred_schema: StructType
) -> StructType:
    fields = {field.name: field for field in declared_schema}
    for field in inferred_schema:
        existing = fields.setdefault(field.name, field)
        if (
            existing is not field
            and isinstance(existing.dataType, StructType)
            and isinstance(field.dataType, StructType)
        ):
            fields[field.name] = StructField(
                field.name, _merge_schemas(existing.dataType, field.dataType)
            )
    return StructType(list(fields.values()))


def discover_json_schema(
    df: DataFrame, json_column: str, declared_ddl: str
) -> StructType:
    """Return the declared schema, extended with any other fields inferred from the objects in ``json_column``."""
    declared_schema = StructType.fromDDL(declared_ddl)
    objects_df = df.filter(F.col(json_column).rlike(r"\A\s*\{"))
    variant_ddl = objects_df.agg(
        F.schema_of_variant_agg(F.try_parse_json(json_column))
    ).first()[0]
    if not variant_ddl.startswith("OBJECT"):
        return declared_schema
    storage_ddl = _VARIANT_TYPE.sub(
        lambda match: _STORED_TYPES.get(match[1], match[0]), variant_ddl
    )
    return _merge_schemas(declared_schema, StructType.fromDDL(storage_ddl))
