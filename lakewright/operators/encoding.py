"""Categorical encoders that are fitted on the training set and applied to every split.

A fitted mapping grows with cardinality, so it is persisted as a table. Spark broadcasts it
only if its measured size is small enough; otherwise, skewed categories are salted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import (
    all_not_null,
    any_of,
    as_column,
    as_columns,
    fill_non_finite,
    fill_null,
)
from lakewright.functions.hashing import bucket
from lakewright.operators.aggregates import collapse_rare
from lakewright.operators.checks import assert_empty, require
from lakewright.operators.joins import lookup
from lakewright.operators.ordered import OrderedGroups, position
from lakewright.operators.profiling import build_column_structs
from lakewright.operators.salting import salted_lookup
from lakewright.storage.filesystem import load_json, save_json
from lakewright.storage.scratch import materialize, scratch_folder, stage
from lakewright.storage.tables import read_folder, write_folder

# Placeholder category for null values.
NULL_LABEL = "NAN_NULL"

MAX_ONE_HOT_WIDTH = 100_000


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal codes 1 to n for each column's training values. 0 is reserved for padding and n + 1 for unseen values."""

    mapping: DataFrame
    sizes: Mapping[str, int]
    null_label: str | None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str],
        folder: str | None = None,
        by_frequency: bool = False,
        null_label: str | None = NULL_LABEL,
    ) -> "CategoryCodes":
        """Assign codes in lexicographic or descending frequency order and save the mapping to ``folder``.

        If ``null_label`` is None, nulls are treated as unseen values.
        """
        spark = train.sparkSession
        folder = folder or scratch_folder(spark, "codes")
        column_structs = build_column_structs(
            columns,
            lambda name: {
                "value": fill_null(as_column(name).cast("string"), null_label)
            },
        )
        grouped = (
            train.select(F.inline(column_structs))
            .dropna()
            .groupBy("column_name", "value")
        )
        counts_df = materialize(grouped.agg(F.count("*").alias("train_rows")))
        cardinalities = dict.fromkeys(columns, 0) | dict(
            counts_df.groupBy("column_name").count().collect()
        )

        sortable_df = counts_df.withColumn("_rarity", -F.col("train_rows"))
        order_by = ["_rarity", "value"] if by_frequency else ["value"]
        groups = OrderedGroups.of(
            sortable_df, ["column_name"], order_by, sum(cardinalities.values())
        )
        indexed_df = groups.scan(sortable_df, {"code": position()}).withColumn(
            "code", F.col("code").cast("int")
        )
        mapping_df = write_folder(indexed_df.drop("_rarity"), f"{folder}/mapping")
        save_json(
            spark,
            f"{folder}/codes.json",
            {"sizes": cardinalities, "null_label": null_label},
        )
        return cls(mapping_df, cardinalities, null_label)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryCodes":
        return cls(
            read_folder(spark, f"{folder}/mapping"),
            **load_json(spark, f"{folder}/codes.json"),
        )

    def of_column(self, name: str) -> DataFrame:
        """Return the mapping (``value``, ``train_rows`` and ``code``) for one column."""
        return self.mapping.filter(F.col("column_name") == name).drop("column_name")

    def transform(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add encoded columns. ``output_cols`` maps each input column to its output column name."""
        for input_col, output_col in output_cols.items():
            codes_df = self.of_column(input_col).select(
                F.col("value").alias("_value"), F.col("code").alias(output_col)
            )
            df = df.withColumn(
                "_value",
                fill_null(as_column(input_col).cast("string"), self.null_label),
            )
            df = salted_lookup(
                df,
                codes_df,
                ["_value"],
                {output_col: self.sizes[input_col] + 1},
                table_rows=self.sizes[input_col],
            )
        return df.drop("_value")

    def embedding_shapes(self) -> dict[str, tuple[int, int]]:
        """Return each column's embedding table size and a heuristic embedding dimension."""
        return {
            name: (size + 2, min(50, (size + 3) // 2))
            for name, size in self.sizes.items()
        }


def assert_no_padding_code(df: DataFrame, code_cols: Sequence[str]) -> None:
    """Fail if a category code is null or 0, which models interpret as padding."""
    is_padding = any_of(fill_null(name, 0) == 0 for name in code_cols)
    assert_empty(
        df.filter(is_padding).select(*code_cols), "a category has the padding code 0"
    )


def _one_hot(code: Column, width: int) -> Column:
    zero = F.lit(0).cast("tinyint")
    one = F.lit(1).cast("tinyint")
    vector = F.concat(
        F.array_repeat(zero, code - 1), F.array(one), F.array_repeat(zero, width - code)
    )
    return F.when(code <= width, vector).otherwise(F.array_repeat(zero, width))


def one_hot_columns(
    df: DataFrame, train: DataFrame, columns: Sequence[str], spread: bool = False
) -> DataFrame:
    """Add a one-hot array ``<column>_hot``, ordered by descending training frequency, dropping the rarest category.

    The dropped category, nulls and unseen values are encoded as all zeros. ``spread`` also
    expands the array into the columns ``<column>_arr_0``, ``<column>_arr_1`` and so on.
    """
    encoder = CategoryCodes.fit(train, columns, by_frequency=True, null_label=None)
    widths = {name: max(size - 1, 0) for name, size in encoder.sizes.items()}
    require(
        max(widths.values()) <= MAX_ONE_HOT_WIDTH,
        f"too many categories to one-hot encode: {widths}",
    )
    indexed_df = encoder.transform(df, {name: f"{name}_hot" for name in columns})
    encoded_df = indexed_df.withColumns(
        {
            f"{name}_hot": _one_hot(F.col(f"{name}_hot"), widths[name])
            for name in columns
        }
    )
    if not spread:
        return encoded_df
    return encoded_df.withColumns(
        {
            f"{name}_arr_{index}": F.col(f"{name}_hot")[index]
            for name in columns
            for index in range(widths[name])
        }
    )


def _smoothed_mean(
    total: Column, row_count: Column, prior: Column, smoothing: float
) -> Column:
    return (total + smoothing * prior) / (row_count + smoothing)


def _label_mean(train: DataFrame, label_col: str) -> Column:
    return F.lit(train.agg(F.avg(label_col)).first()[0]).cast("double")


def count_target_encode(
    df: DataFrame,
    train: DataFrame,
    features: Mapping[str, Sequence[str]],
    label_col: str,
    smoothing: float = 10,
    min_rows: int = 1,
) -> DataFrame:
    """Add count (``_ce``) and smoothed target (``_te``) encodings fitted on the labelled training rows.

    A feature consists of one or more columns. Both encodings are 0 for values that are unseen or
    have a null component. The target encoding is 0 for values with fewer than ``min_rows`` rows.
    All features are fitted in a single pass.
    """

    def build_join_key(name: str) -> Column:
        return F.array(
            *[column.cast("string") for column in as_columns(features[name])]
        )

    column_structs = build_column_structs(
        list(features),
        lambda name: {
            "_value": F.when(all_not_null(*features[name]), build_join_key(name))
        },
    )
    grouped = (
        train.select(label_col, F.inline(column_structs))
        .filter(all_not_null(label_col, "_value"))
        .groupBy("column_name", "_value")
    )
    row_count = F.count("*")
    target_mean = F.when(
        row_count >= min_rows,
        _smoothed_mean(
            F.sum(label_col), row_count, _label_mean(train, label_col), smoothing
        ),
    )
    mapping_df = stage(
        grouped.agg(row_count.alias("ce"), target_mean.cast("float").alias("te")),
        "targets",
    )
    mapping_count = mapping_df.count()
    for name in features:
        lookup_df = (
            mapping_df.filter(F.col("column_name") == name)
            .drop("column_name")
            .toDF("_value", f"{name}_ce", f"{name}_te")
        )
        defaults = {f"{name}_ce": 0, f"{name}_te": F.lit(0).cast("float")}
        df = salted_lookup(
            df.withColumn("_value", build_join_key(name)),
            lookup_df,
            ["_value"],
            defaults,
            table_rows=mapping_count,
        )
    return df.drop("_value")


def out_of_fold_target_encode(
    train: DataFrame,
    column: str,
    label_col: str,
    identity: Sequence[str],
    num_folds: int = 10,
    seed: int = 42,
    smoothing: float = 10,
) -> DataFrame:
    """Add ``fold``, the out-of-fold target encoding ``<column>_te``, and its sample count ``other_rows``.

    Each row is encoded from rows with the same value in the other folds, to avoid target leakage.
    """
    df = train.withColumn("fold", bucket(num_folds, seed, *identity).cast("int"))
    fold_stats_df = df.groupBy(column, "fold").agg(
        F.count(label_col).alias("other_rows"),
        fill_null(F.sum(label_col), 0).alias("_total"),
    )
    category_window = Window.partitionBy(column)
    out_of_fold_df = fold_stats_df.withColumns(
        {
            name: F.sum(name).over(category_window) - F.col(name)
            for name in ("other_rows", "_total")
        }
    )
    target_mean = _smoothed_mean(
        F.col("_total"), F.col("other_rows"), _label_mean(train, label_col), smoothing
    )
    df = salted_lookup(
        df,
        out_of_fold_df,
        [column, "fold"],
        {"other_rows": 0, "_total": 0},
        scatter_by=identity,
    )
    return df.withColumn(f"{column}_te", target_mean).drop("_total")


def add_label_index_and_weights(
    df: DataFrame, train: DataFrame, label_col: str
) -> DataFrame:
    """Add a zero-based ``label_index``, ordered by descending training frequency, and a balanced ``class_weight``.

    The weights of the training rows sum to their row count. Unseen labels get the next index and a null weight.
    """
    encoder = CategoryCodes.fit(train, [label_col], by_frequency=True, null_label=None)
    num_classes = encoder.sizes[label_col]
    counts_df = encoder.of_column(label_col)
    weight = counts_df.agg(F.sum("train_rows")).scalar() / (
        num_classes * F.col("train_rows")
    )
    lookup_df = counts_df.select(
        F.col("value").alias("_value"),
        (F.col("code") - 1).alias("label_index"),
        weight.alias("class_weight"),
    )
    keyed_df = df.withColumn("_value", F.col(label_col).cast("string"))
    return lookup(keyed_df, lookup_df, ["_value"], {"label_index": num_classes}).drop(
        "_value"
    )


def prepare_label(
    df: DataFrame,
    is_train: Column,
    label_col: str,
    minimum: float = 0.01,
    other_label: str = "other",
) -> DataFrame:
    """Collapse classes below ``minimum`` (a fraction or count of training rows), then add label indices and weights."""
    collapsed_df = collapse_rare(
        df, label_col, minimum, other_label, fit_on=df.filter(is_train)
    )
    return add_label_index_and_weights(
        collapsed_df, collapsed_df.filter(is_train), label_col
    )


def assemble_feature_arrays(
    df: DataFrame, code_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Add the arrays ``x_cat`` (category codes) and ``x_cont`` (numeric features, 0 where null or non-finite)."""
    numeric_features = F.array(*[fill_non_finite(name, 0.0) for name in numeric_cols])
    return df.withColumns(
        {
            "x_cat": F.array(*code_cols).cast("array<int>"),
            "x_cont": numeric_features.cast("array<float>"),
        }
    )
