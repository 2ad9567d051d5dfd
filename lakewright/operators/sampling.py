"""Reproducible sampling, mixing, shuffling and splitting, determined by a seed and each row's ID columns."""

import json
import math
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, map_values
from lakewright.functions.hashing import bucket, seeded_hash, uniform
from lakewright.operators.joins import join_on
from lakewright.operators.ordered import OrderedGroups, position
from lakewright.operators.salting import salted_lookup
from lakewright.operators.sequences import expand_over_spine


def _poisson_inverse_cdf(rate: float, draw: Column) -> Column:
    """Convert a uniform draw to a Poisson count using a precomputed, truncated CDF table."""
    half_width = 8 * math.sqrt(rate) + 10
    counts = range(max(0, math.floor(rate - half_width)), math.ceil(rate + half_width))
    probabilities = [
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in counts
    ]
    return counts.start + F.size(
        F.filter(F.lit(np.cumsum(probabilities)), lambda bound: bound <= draw)
    )


def _sample_count(rate: float, with_replacement: bool, draw: Column) -> Column:
    return (
        _poisson_inverse_cdf(rate, draw)
        if with_replacement and rate > 0
        else (draw < rate).cast("int")
    )


def sample_rows(
    df: DataFrame,
    rate: float,
    id_columns: Sequence[str],
    seed: int,
    with_replacement: bool = False,
) -> DataFrame:
    """Sample each row ``rate`` times on average. ``copy_number`` distinguishes copies of the same row."""
    return expand_over_spine(
        df,
        "copy_number",
        F.lit(1),
        _sample_count(rate, with_replacement, uniform(seed, *id_columns)),
    )


def downsample_sources(
    df: DataFrame,
    source: str,
    rates: Mapping[str, float],
    id_columns: Sequence[str],
    seed: int,
) -> DataFrame:
    """Downsample each source to the fraction given in ``rates``."""
    return df.filter(uniform(f"thin {seed}", *id_columns) < map_values(source, rates))


def count_rows_by_source(
    df: DataFrame, source: str, names: Collection[str]
) -> dict[str, int]:
    """Return the row count of each source in ``names``, omitting sources with no rows."""
    return dict(
        df.filter(F.col(source).isin(list(names))).groupBy(source).count().collect()
    )


def mixture(
    df: DataFrame,
    source: str,
    proportions: Mapping[str, float],
    size: int,
    id_columns: Sequence[str],
    seed: int,
    always_replace: Collection[str] = (),
) -> DataFrame:
    """Sample each source to its proportion of ``size`` rows, in one sampling pass without a shuffle.

    A source smaller than its quota is sampled with replacement; sources without a proportion are ignored.
    """
    draw = uniform(seed, source, *id_columns)
    sample_counts = {}
    for name, row_count in count_rows_by_source(df, source, proportions).items():
        quota = math.floor(Fraction(str(proportions[name])) * size)
        sample_counts[name] = _sample_count(
            quota / row_count, name in always_replace or row_count < quota, draw
        )
    return expand_over_spine(
        df, "copy_number", F.lit(1), map_values(source, sample_counts).cast("int")
    )


def shuffle_rows(
    df: DataFrame, id_columns: Sequence[str], seed: int, num_partitions: int
) -> DataFrame:
    """Shuffle rows reproducibly by repartitioning and sorting each partition on a seeded hash."""
    shuffle_key = seeded_hash(f"shuffle {seed}", *id_columns)
    return df.repartition(num_partitions, shuffle_key).sortWithinPartitions(shuffle_key)


def random_split(
    weights: Mapping[str, float], seed: int, *id_columns: ColumnOrName
) -> Column:
    """Return a split name sampled according to ``weights``. Rows with the same ID get the same split."""
    draw = uniform(f"split {seed}", *id_columns) * sum(weights.values())
    *names, last = weights
    return F.coalesce(
        *[
            F.when(draw < bound, name)
            for name, bound in zip(names, accumulate(weights.values()))
        ],
        F.lit(last),
    )


def group_split(
    df: DataFrame,
    group: str,
    weights: Mapping[str, float],
    seed: int,
    always_train: Column | None = None,
) -> DataFrame:
    """Assign one ``split`` per group. Groups with any row matching ``always_train`` are assigned to train."""
    sampled_split = random_split(weights, seed, group)
    if always_train is None:
        return df.withColumn("split", sampled_split)
    forced_train_groups = (
        df.filter(always_train)
        .select(group)
        .distinct()
        .withColumn("split", F.lit("train"))
    )
    return salted_lookup(
        df, forced_train_groups, [group], {"split": sampled_split}, nulls_match=True
    )


def curriculum_ratios(progress: Fraction) -> dict[str, Fraction]:
    """Return the fraction of the training set to sample per level, shifting from easy to hard with ``progress``."""
    return {
        "low": Fraction("0.7") * (1 - progress),
        "medium": max(Fraction("0.2") * (1 - progress), Fraction("0.1")),
        "high": Fraction("0.1") * progress,
    }


def curriculum_sample(
    df: DataFrame, level: str, row_id: str, epochs: int, seed: int
) -> DataFrame:
    """Sample row IDs uniformly with replacement for each ``epoch`` and level, indexed by ``draw_number``.

    A level's sample size is its :func:`curriculum_ratios` fraction of all rows, capped at its own
    row count. Rows are numbered once, and each draw is hashed to a row number used as the join key.
    """
    levels = list(curriculum_ratios(Fraction(0)))
    total, *counts = df.agg(
        F.count("*"), *[F.count_if(F.col(level) == name) for name in levels]
    ).first()
    sizes = dict(zip(levels, counts))
    schedule = [
        {
            "epoch": epoch,
            level: name,
            "size": sizes[name],
            "draws": min(math.floor(ratio * total), sizes[name]),
        }
        for epoch in range(1, epochs + 1)
        for name, ratio in curriculum_ratios(Fraction(epoch, epochs)).items()
    ]
    entries = F.from_json(
        F.lit(json.dumps(schedule)),
        f"array<struct<epoch int, {level} string, size long, draws long>>",
    )
    draw_numbers = df.sparkSession.range(
        1, max(entry["draws"] for entry in schedule) + 1
    ).toDF("draw_number")
    draws = draw_numbers.select("draw_number", F.inline(entries)).filter(
        F.col("draw_number") <= F.col("draws")
    )
    samples = draws.withColumn(
        "_place",
        bucket(F.greatest("size", F.lit(1)), seed, "epoch", level, "draw_number") + 1,
    )

    candidates = df.filter(F.col(level).isin(levels)).select(level, row_id)
    numbered = OrderedGroups.of(candidates, [level], [row_id], sum(counts)).scan(
        candidates, {"_place": position()}
    )
    return join_on(samples, numbered, [level, "_place"]).select(
        "epoch", level, "draw_number", row_id
    )


def curriculum_counts(samples: DataFrame, level: str) -> DataFrame:
    """Count the samples per epoch and level, as ``draws``."""
    return samples.groupBy("epoch", level).agg(F.count("*").alias("draws"))
