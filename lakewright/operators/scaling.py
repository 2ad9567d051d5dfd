"""Impute and standardise numeric columns using training set statistics. NaN is treated as null throughout."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import as_column, number, fill_null
from lakewright.operators.profiling import build_column_structs
from lakewright.operators.quantiles import interpolated_quantile
from lakewright.storage.filesystem import load_json, save_json


class _JsonStateMixin:
    """JSON persistence for small fitted state (a few numbers per column)."""

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**load_json(spark, path))


@dataclass(frozen=True)
class Imputer(_JsonStateMixin):
    """Impute missing values with a per-column fill value, which is None if the column had no training values."""

    fills: Mapping[str, float | None]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        median: Sequence[str] = (),
        max_times: Mapping[str, float] | None = None,
    ) -> Self:
        """Compute the exact median of ``median`` columns and a multiple of the maximum of ``max_times`` columns."""
        fills = dict.fromkeys(median)
        if median:
            unpivoted = train.select(
                F.inline(
                    build_column_structs(median, lambda name: {"value": number(name)})
                )
            )
            fills |= dict(
                interpolated_quantile(
                    unpivoted, ["column_name"], "value", 0.5
                ).collect()
            )
        if max_times:
            sentinels = [
                (F.max(number(name)) * factor).alias(name)
                for name, factor in max_times.items()
            ]
            fills |= train.agg(*sentinels).first().asDict()
        return cls(fills)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: fill_null(number(name), fill) for name, fill in self.fills.items()}
        )


@dataclass(frozen=True)
class Standardiser(_JsonStateMixin):
    """Standardise columns by their training mean and standard deviation (stored as 0 when undefined)."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(
        cls, train: DataFrame, columns: Sequence[str], sample_deviation: bool = False
    ) -> Self:
        def compute_moments(name: str) -> Column:
            value = number(name)
            stddev = F.stddev_samp(value) if sample_deviation else F.stddev_pop(value)
            # Rounding error can give a constant column a tiny nonzero stddev, which would inflate its scaled values.
            return F.struct(F.avg(value), F.when(F.min(value) < F.max(value), stddev))

        stats = dict(zip(columns, train.agg(*map(compute_moments, columns)).first()))
        return cls(
            means={name: mean or 0.0 for name, (mean, _) in stats.items()},
            deviations={name: stddev or 0.0 for name, (_, stddev) in stats.items()},
        )

    def scaled(self, name: str) -> Column:
        """Return the z-score, (value - mean) / stddev, or 0 if the stddev is 0. Nulls are preserved."""
        if not self.deviations[name]:
            return F.when(number(name).isNotNull(), 0.0)
        return (number(name) - self.means[name]) / self.deviations[name]

    def transform(self, df: DataFrame, as_type: str = "double") -> DataFrame:
        return df.withColumns(
            {name: self.scaled(name).cast(as_type) for name in self.means}
        )

    def inverse(self, df: DataFrame, whole_numbers: bool = False) -> DataFrame:
        """Restore standardised columns to their original scale."""
        values = {
            name: as_column(name) * self.deviations[name] + mean
            for name, mean in self.means.items()
        }
        return df.withColumns(
            {
                name: F.rint(value) if whole_numbers else value
                for name, value in values.items()
            }
        )
