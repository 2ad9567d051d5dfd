"""Random forests and gradient-boosted trees for tables with numeric and categorical (string) features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_non_finite
from lakewright.operators.checks import require
from lakewright.operators.encoding import (
    CategoryCodes,
    assemble_feature_arrays,
    add_label_index_and_weights,
)
from lakewright.operators.joins import lookup
from lakewright.operators.metrics import compute_auc
from lakewright.operators.profiling import text_columns
from lakewright.operators.sampling import shuffle_rows
from lakewright.session import map_concurrently, get_parallelism
from lakewright.sources.scans import create_local_dataframe
from lakewright.storage.filesystem import load_json, save_json
from lakewright.storage.scratch import materialize, shared_folder

# Number of bins for numeric features, unless a categorical feature has a higher cardinality.
NUMERIC_BINS = 32


def _with_nominal_metadata(column: Column, name: str, num_classes: int) -> Column:
    """Attach the number of classes as metadata, which saves Spark ML a pass over the data."""
    return column.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": max(num_classes, 2)}}
    )


@dataclass(frozen=True)
class FeaturePacker:
    """Assembles categorical features into ``x_cat`` (indexed by training frequency) and numeric ones into ``x_cont``."""

    codes: CategoryCodes
    texts: Sequence[str]
    numbers: Sequence[str]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], label: str, folder: str
    ) -> "FeaturePacker":
        """Fit category codes for the string features and the label in one pass, and save them."""
        string_cols = [name for name in text_columns(train) if name in features]
        columns = {
            "texts": string_cols,
            "numbers": [name for name in features if name not in string_cols],
        }
        codes = CategoryCodes.fit(
            train, [*string_cols, label], folder, by_frequency=True
        )
        save_json(train.sparkSession, f"{folder}/features.json", columns)
        return cls(codes, **columns)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeaturePacker":
        return cls(
            CategoryCodes.load(spark, folder),
            **load_json(spark, f"{folder}/features.json"),
        )

    def pack(self, df: DataFrame) -> DataFrame:
        code_cols = {name: f"_code_{index}" for index, name in enumerate(self.texts)}
        assembled = assemble_feature_arrays(
            self.codes.transform(df, code_cols), list(code_cols.values()), self.numbers
        )
        return assembled.drop(*code_cols.values())

    @property
    def category_counts(self) -> list[int]:
        return [max(self.codes.sizes[name], 2) for name in self.texts]

    @property
    def bins(self) -> int:
        """A ``maxBins`` value large enough for the highest-cardinality categorical feature."""
        return max([NUMERIC_BINS, *self.category_counts])

    def for_trees(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` vector that combines both arrays, with the category codes marked as nominal.

        Every value seen in training has its own category. Unseen values map to the least frequent one.
        """
        counts = self.category_counts
        categories = F.zip_with(
            "x_cat",
            F.lit(counts).cast("array<int>"),
            lambda code, count: F.least(code, count) - 1,
        )
        attributes = {
            "nominal": [
                {"idx": index, "num_vals": count} for index, count in enumerate(counts)
            ],
            "numeric": [
                {"idx": len(self.texts) + index} for index in range(len(self.numbers))
            ],
        }
        non_empty_attrs = {
            kind: entries for kind, entries in attributes.items() if entries
        }
        metadata = {
            "ml_attr": {
                "attrs": non_empty_attrs,
                "num_attrs": len(self.texts) + len(self.numbers),
            }
        }
        vector = array_to_vector(F.concat(categories.cast("array<float>"), "x_cont"))
        return (
            self.pack(df)
            .select("*", vector.alias("features", metadata=metadata))
            .drop("x_cat", "x_cont")
        )


def _prepare_training_data(df: DataFrame, seed: int) -> DataFrame:
    """Order rows deterministically, since tree sampling depends on order, and materialize them for repeated passes."""
    return materialize(
        shuffle_rows(df, df.columns, seed, get_parallelism(df.sparkSession))
    )


def rank_features(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 50,
    depth: int = 5,
    seed: int = 42,
    top_n: int = 50,
    min_leaf_rows: int = 50,
    bins: int = 12,
) -> DataFrame:
    """Return the ``top_n`` numeric features by impurity-based importance in a class-weighted random forest.

    This measure is biased towards high-cardinality noise, especially when rare classes are heavily
    weighted. Using few ``bins`` and at least ``min_leaf_rows`` rows per leaf limits the bias, at the
    cost of missing signals that appear in fewer rows.
    """
    vector = array_to_vector(
        F.array(*[fill_non_finite(name, 0.0) for name in features])
    ).alias("features")
    weighted = add_label_index_and_weights(train, train, label)
    prepared = _prepare_training_data(
        weighted.select(vector, "label_index", "class_weight"), seed
    )
    max_label_index = prepared.agg(F.max("label_index")).first()[0]
    importances = []
    if max_label_index:
        params = {"maxBins": bins, "minInstancesPerNode": min_leaf_rows}
        forest = RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            seed=seed,
            weightCol="class_weight",
            **params,
        )
        labelled = prepared.select(
            "*",
            _with_nominal_metadata(F.col("label_index"), "label", max_label_index + 1),
        )
        importances = forest.fit(labelled).featureImportances.toArray()
    ranked = sorted(
        (-importance, name)
        for name, importance in zip(features, importances)
        if importance > 0
    )[:top_n]
    report = [
        (name, -neg_importance, rank)
        for rank, (neg_importance, name) in enumerate(ranked, 1)
    ]
    return create_local_dataframe(
        train.sparkSession,
        report,
        "feature string, importance double, feature_rank int",
    )


@dataclass(frozen=True)
class ForestClassifier:
    """A persisted random forest that predicts a string label."""

    packer: FeaturePacker
    forest: RandomForestClassificationModel
    label: str

    @classmethod
    def train(
        cls,
        train: DataFrame,
        features: Sequence[str],
        label: str,
        folder: str,
        trees: int = 12,
        depth: int = 8,
        seed: int = 42,
    ) -> None:
        packer = FeaturePacker.fit(train, features, label, folder)
        require(packer.codes.sizes[label] > 0, "there are no labelled rows to train on")
        encoded = packer.codes.transform(packer.for_trees(train), {label: "_class"})
        target = _with_nominal_metadata(
            F.col("_class") - 1, "label", packer.codes.sizes[label]
        )
        prepared = _prepare_training_data(encoded.select("features", target), seed)
        params = {
            "maxBins": packer.bins,
            "featureSubsetStrategy": "0.6",
            "minInstancesPerNode": 10,
        }
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, seed=seed, **params
        )
        forest.fit(prepared).save(f"{folder}/forest")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, label: str) -> "ForestClassifier":
        return cls(
            FeaturePacker.load(spark, folder),
            RandomForestClassificationModel.load(f"{folder}/forest"),
            label,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        scored = self.forest.transform(self.packer.for_trees(df)).drop(
            "features", "rawPrediction", "probability"
        )
        columns = [
            (F.col("code") - 1).cast("double").alias("prediction"),
            F.col("value").alias(output_col),
        ]
        return lookup(
            scored,
            self.packer.codes.of_column(self.label).select(*columns),
            ["prediction"],
        ).drop("prediction")


def _with_stage_probabilities(
    df: DataFrame, model: GBTClassificationModel
) -> DataFrame:
    """Add ``stages``, an array of the predicted probability after each boosting iteration."""
    tree_scores = []
    for index, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        df = tree.setPredictionCol(f"_tree_{index}").transform(df)
        tree_scores.append(weight * F.col(f"_tree_{index}"))
    margins = F.aggregate(
        F.array(*tree_scores),
        F.array(F.lit(0.0)),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )
    stages = F.transform(
        F.slice(margins, 2, len(tree_scores)),
        lambda margin: 1 / (1 + F.exp(-2 * margin)),
    )
    return df.withColumn("stages", stages).drop(
        *[f"_tree_{index}" for index in range(len(tree_scores))]
    )


BOOSTING_SETTINGS = (
    {"maxDepth": 6, "stepSize": 0.15},
    {"maxDepth": 3, "stepSize": 0.3},
)


@dataclass(frozen=True)
class BoostedClassifier:
    """A persisted gradient-boosted classifier for a 0/1 label. Scoring uses only the first ``trees`` trees."""

    packer: FeaturePacker
    model: GBTClassificationModel
    trees: int

    @classmethod
    def tune(
        cls,
        train: DataFrame,
        valid: DataFrame,
        features: Sequence[str],
        label: str,
        folder: str,
        settings: Sequence[Mapping[str, object]] = BOOSTING_SETTINGS,
        weight: str | None = None,
        max_trees: int = 500,
        seed: int = 42,
    ) -> DataFrame:
        """Train one model per hyperparameter set concurrently, save the best, and return all validation scores.

        Boosting stops when the validation loss plateaus, or after ``max_trees``. The area under the
        precision-recall curve on ``valid`` then selects each model's best iteration and the best model.
        If ``valid`` is empty, the first model is saved and all of its trees are used.
        """
        spark = train.sparkSession
        shared_folder(spark)
        packer = FeaturePacker.fit(train, features, label, folder)
        require(packer.codes.sizes[label] > 0, "there are no labelled rows to train on")
        combined = train.withColumn("is_valid", F.lit(False)).unionByName(
            valid.withColumn("is_valid", F.lit(True)), True
        )
        weights = (fill_non_finite(weight, 1.0) if weight else F.lit(1.0)).alias(
            "weight"
        )
        target = _with_nominal_metadata(F.col(label), "label", 2)
        prepared = _prepare_training_data(
            packer.for_trees(combined).select("features", target, weights, "is_valid"),
            seed,
        )
        col_params = {"weightCol": "weight"} | (
            {} if valid.isEmpty() else {"validationIndicatorCol": "is_valid"}
        )
        defaults = {
            "maxIter": max_trees,
            "seed": seed,
            "minInstancesPerNode": 20,
            "validationTol": 0.005,
        }

        def run_trial(
            params: Mapping[str, object],
        ) -> tuple[GBTClassificationModel, int, float | None]:
            model = GBTClassifier(
                **{"maxBins": packer.bins, **defaults, **params, **col_params}
            ).fit(prepared)
            staged = _with_stage_probabilities(
                prepared.filter("is_valid"), model
            ).select("label", F.posexplode("stages"))
            stage_auc = compute_auc(staged, ["pos"], "label", "col").dropna(
                subset="pr_area"
            )
            best = stage_auc.orderBy(F.desc("pr_area"), "pos").first()
            return (
                (model, best.pos + 1, best.pr_area)
                if best
                else (model, model.getNumTrees, None)
            )

        trials = map_concurrently(spark, run_trial, settings)
        model, num_trees, _ = max(trials, key=lambda result: result[2] or 0.0)
        model.save(f"{folder}/trees")
        save_json(spark, f"{folder}/used_trees.json", num_trees)
        scores = [
            (str(dict(params)), *result[1:], result[0] is model)
            for params, result in zip(settings, trials)
        ]
        return create_local_dataframe(
            spark, scores, "setting string, trees int, pr_area double, is_best boolean"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedClassifier":
        model = GBTClassificationModel.load(f"{folder}/trees")
        return cls(
            FeaturePacker.load(spark, folder),
            model,
            load_json(spark, f"{folder}/used_trees.json"),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted``, which is 1 if the probability exceeds 0.5 and 0 otherwise."""
        staged = _with_stage_probabilities(self.packer.for_trees(df), self.model)
        scored = staged.withColumn(
            "probability", F.element_at("stages", self.trees)
        ).drop("features", "stages")
        return scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
