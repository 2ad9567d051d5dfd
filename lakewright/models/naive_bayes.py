"""Naive Bayes over text, categorical and binned numeric features.

Term counts stay in a DataFrame so the vocabulary can scale with the data, and each term stores only the
classes it occurs in. A bounded set of the most frequent terms is broadcast; the rest are joined to the
input rows. Per-class scores are only materialized inside the task that computes the argmax.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, as_column, as_columns, number
from lakewright.functions.text import matches
from lakewright.operators.joins import lookup
from lakewright.operators.quantiles import order_statistics, rounded_position
from lakewright.operators.salting import salted_lookup
from lakewright.session import map_concurrently
from lakewright.storage.scratch import stage

NUMBER_CUTS = {
    "lower": rounded_position(0.25),
    "median": rounded_position(0.5),
    "upper": rounded_position(0.75),
}
# Fixed-point scale for log odds. Integer sums give the same result in any order.
_SCALE = 10**6
# Maximum number of weights to broadcast (24 MB). Each term's string counts as a few extra weights.
MAX_BROADCAST_WEIGHTS = 2_000_000
_WEIGHTS_PER_TEXT = 4
_SCORES_PER_STEP = 1_000_000


@dataclass(frozen=True)
class Terms:
    """Feature extractor for tokens in ``texts``, values in ``categories`` and numeric columns binned by ``cuts``."""

    texts: Sequence[str]
    categories: Sequence[str]
    cuts: Mapping[str, Sequence[float]]

    def of_row(self) -> Column:
        """Return the row's distinct terms, each prefixed with its column name. Nulls and NaNs are skipped."""

        def add_prefix(name: str, values: Column) -> Column:
            return F.transform(
                values, lambda value: F.concat(F.lit(f"{name}="), value.cast("string"))
            )

        def get_bin_index(name: str) -> Column:
            lower_cuts = F.filter(
                F.lit(np.array(self.cuts[name], float)), lambda cut: cut < number(name)
            )
            return F.when(number(name).isNotNull(), F.size(lower_cuts))

        words = [
            add_prefix(name, matches(F.lower(as_column(name)), r"[\p{L}\p{N}]+"))
            for name in self.texts
        ]
        categories = [
            add_prefix(name, F.array(as_column(name))) for name in self.categories
        ]
        bins = [add_prefix(name, F.array(get_bin_index(name))) for name in self.cuts]
        return F.array_distinct(F.array_compact(F.concat(*words, *categories, *bins)))


def _predict_class_indices(
    terms: pa.ListArray,
    rare_weights: pa.ListArray,
    frequent: pa.Table,
    priors: np.ndarray,
) -> np.ndarray:
    """Return each row's top class index, summing priors, ``frequent`` term weights and pre-joined ``rare_weights``."""
    lengths = terms.value_lengths().fill_null(0).to_numpy()
    bounds = np.append(0, np.cumsum(lengths))
    term_indices = pc.index_in(terms.flatten(), frequent["term"])
    predictions = np.zeros(len(terms), np.int32)
    starts = np.unique(
        np.cumsum(lengths + 1) * len(priors) // _SCORES_PER_STEP, return_index=True
    )[1]
    for start, stop in zip(starts, [*starts[1:], len(terms)]):
        scores = np.tile(priors, stop - start)
        row_offsets = np.arange(stop - start) * len(priors)
        frequent_weights = (
            frequent["weights"]
            .take(term_indices[bounds[start] : bounds[stop]])
            .combine_chunks()
        )
        for offsets, lists in (
            (np.repeat(row_offsets, lengths[start:stop]), frequent_weights),
            (row_offsets, rare_weights[start:stop]),
        ):
            class_ids, weights = (
                field.to_numpy() for field in lists.flatten().flatten()
            )
            np.add.at(
                scores,
                np.repeat(offsets, lists.value_lengths().fill_null(0).to_numpy())
                + class_ids,
                weights,
            )
        predictions[start:stop] = scores.reshape(-1, len(priors)).argmax(axis=1)
    return predictions


@dataclass(frozen=True)
class NaiveBayes:
    """Fitted classifier. ``weights`` holds each ``term``, its training row count (``rows``) and its ``weights``.

    Term weights are sparse log likelihoods, where ``place`` is the index into ``classes``. Omitted classes default to 0.
    """

    terms: Terms
    classes: Column
    priors: np.ndarray
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        label: str,
        texts: Sequence[str],
        categories: Sequence[str] = (),
        numbers: Sequence[str] = (),
        smoothing: float = 5.0,
    ) -> "NaiveBayes":
        """Fit the model by counting terms per class over the labelled rows.

        Each term's class distribution is smoothed towards the class priors with a pseudocount of ``smoothing`` rows.
        """
        labelled = train.filter(all_not_null(label))

        def compute_cuts(name: str) -> list[float]:
            values = labelled.select(
                F.lit(name).alias("column_name"), number(name).alias("value")
            )
            quartiles = order_statistics(
                values, ["column_name"], "value", NUMBER_CUTS
            ).first()
            return [quartiles[cut] for cut in NUMBER_CUTS] if quartiles else []

        terms = Terms(
            texts,
            categories,
            dict(
                zip(
                    numbers, map_concurrently(train.sparkSession, compute_cuts, numbers)
                )
            ),
        )
        sizes = (
            labelled.groupBy(as_column(label))
            .agg(F.count("*").alias("_rows"))
            .orderBy(as_column(label))
            .collect()
        )
        class_probs = np.array([row["_rows"] for row in sizes]) / max(
            sum(row["_rows"] for row in sizes), 1
        )
        classes = F.array(*[F.lit(row[label]) for row in sizes]).cast(
            f"array<{dict(train.dtypes)[label]}>"
        )

        labelled_terms = labelled.select(
            as_column(label).alias("label"), F.explode(terms.of_row()).alias("term")
        )
        counts = labelled_terms.groupBy("term", "label").count()
        counts = counts.withColumn(
            "place", F.array_position(classes, F.col("label")).cast("int") - 1
        )
        log_weight = F.log1p(
            F.col("count") / (smoothing * F.get(F.lit(class_probs), F.col("place")))
        )
        class_weights = F.collect_list(
            F.struct("place", F.round(_SCALE * log_weight).cast("long").alias("weight"))
        )
        weights = counts.groupBy("term").agg(
            F.sum("count").alias("rows"), class_weights.alias("weights")
        )
        priors = np.array(
            [round(_SCALE * math.log(prob)) for prob in class_probs], np.int64
        )
        return cls(terms, classes, priors, stage(weights, "term-weights"))

    def _frequent(self) -> tuple[Column, int]:
        """Return a filter for the most frequent terms that fit in a broadcast, and the size of the rest in weights."""
        freq_bucket = F.floor(4 * F.log2("rows"))
        sizes = (
            self.weights.groupBy(freq_bucket)
            .agg(F.sum(F.size("weights") + _WEIGHTS_PER_TEXT))
            .collect()
        )
        total_size = sum(size for _, size in sizes)
        rare_size = 0
        min_bucket = 0
        for bucket_id, size in sorted(sizes):
            if total_size - rare_size > MAX_BROADCAST_WEIGHTS:
                rare_size = rare_size + size
                min_bucket = bucket_id + 1
        return freq_bucket >= min_bucket, rare_size

    def predict(self, df: DataFrame, identity: Sequence[str], output: str) -> DataFrame:
        """Add the most likely class as ``output``, or null if the model has no classes.

        Ties resolve to the smallest label. ``identity`` must be a unique key.
        """
        if not len(self.priors):
            return df.withColumn(output, F.get(self.classes, 0))
        is_frequent, rare_size = self._frequent()
        frequent, rare = (
            self.weights.filter(condition).drop("rows")
            for condition in (is_frequent, ~is_frequent)
        )
        if rare_size:
            terms = df.select(
                *as_columns(identity), F.explode(self.terms.of_row()).alias("term")
            )
            terms = terms.join(
                F.broadcast(frequent.select("term")), "term", "left_anti"
            )
            weighted_terms = salted_lookup(
                terms, rare, ["term"], scatter_by=identity, table_rows=rare_size
            )
            weights_agg = F.flatten(F.collect_list("weights")).alias("_joined")
            enriched = lookup(
                df,
                weighted_terms.groupBy(*as_columns(identity)).agg(weights_agg),
                identity,
            )
        else:
            enriched = df.withColumn(
                "_joined", F.array().cast(rare.schema["weights"].dataType)
            )
        frequent_bc = df.sparkSession.sparkContext.broadcast(
            frequent.toArrow().combine_chunks()
        )
        priors = self.priors

        @F.arrow_udf("int")
        def classify(batch_terms: pa.Array, rare_weights: pa.Array) -> pa.Array:
            return pa.array(
                _predict_class_indices(
                    batch_terms, rare_weights, frequent_bc.value, priors
                )
            )

        return enriched.withColumn(
            output, F.get(self.classes, classify(self.terms.of_row(), "_joined"))
        ).drop("_joined")
