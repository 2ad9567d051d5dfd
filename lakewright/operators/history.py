"""Type 2 slowly changing dimensions (SCD2): one row per version of a key, with its effective date range."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import as_column, as_columns, fill_null
from lakewright.functions.times import date_key
from lakewright.operators.checks import assert_unique
from lakewright.operators.joins import join_on, lookup
from lakewright.operators.numbering import assign_surrogate_keys
from lakewright.operators.ordered import (
    OrderedGroups,
    differs_from_previous,
    following,
    ordered_scan,
)
from lakewright.operators.reshape import evolve_schema, union_all
from lakewright.session import run_concurrently
from lakewright.storage.scratch import materialize

VERSION_COLUMNS = ("effective_date", "expiration_date", "current_version")

# The expiration date of a version that is still current.
OPEN_END_DATE_KEY = 20991231


def version_columns(effective: Column, expiration: Column) -> dict[str, Column]:
    """Build the version columns from two date keys. A null expiration marks the current version."""
    return dict(
        zip(
            VERSION_COLUMNS,
            (
                effective,
                fill_null(expiration, OPEN_END_DATE_KEY),
                expiration.isNull().cast("tinyint"),
            ),
        )
    )


def build_scd2_history(
    changes_df: DataFrame, keys: Sequence[str], timestamp_col: str, tiebreak_col: str
) -> DataFrame:
    """Build SCD2 history from a change log. Each version expires the day before the next one starts.

    Rows are deduplicated on keys, timestamp and tiebreaker, so every key has exactly one current
    version. If a key changes twice on the same day, the first version gets an empty date range.
    """
    versions_df = ordered_scan(
        changes_df,
        keys,
        [timestamp_col, tiebreak_col],
        {"_next": following(timestamp_col)},
        drop_copies=True,
    )
    expiration_date = F.date_sub(F.col("_next").cast("date"), 1)
    return versions_df.withColumns(
        version_columns(date_key(timestamp_col), date_key(expiration_date))
    ).drop("_next")


def build_scd2_from_snapshots(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    timestamp_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Build SCD2 history from snapshots whose attributes changed. Each version expires the day the next one starts."""
    groups = OrderedGroups.of(snapshots_df, keys, [timestamp_col, tiebreak_col])
    has_changed = differs_from_previous(F.struct(*as_columns(attributes)), first=True)
    changes_df = groups.scan(
        snapshots_df, {"_starts": has_changed}, drop_copies=True, scan_follows=True
    ).filter("_starts")
    versions_df = groups.scan(changes_df, {"_next": following(timestamp_col)})
    return versions_df.withColumns(
        version_columns(date_key(timestamp_col), date_key("_next"))
    ).drop("_starts", "_next")


def classify_changes(
    current_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    is_updatable: Column | bool = True,
) -> DataFrame:
    """Add ``change_kind`` (insert, update or unchanged) and ``changed_columns`` to each change record.

    ``current_df`` must have one row per key. Its rows that do not satisfy ``is_updatable`` are
    treated as unchanged. Key and attribute comparisons are null-safe.
    """
    current_struct = F.struct(
        F.lit(is_updatable).alias("_may_change"), *as_columns(attributes)
    )
    lookup_df = current_df.select(*as_columns(keys), current_struct.alias("_present"))
    current_row = F.col("_present")
    changed_cols = [
        F.when(
            current_row["_may_change"] & ~current_row[name].eqNullSafe(as_column(name)),
            name,
        )
        for name in attributes
    ]
    change_kind = (
        F.when(current_row.isNull(), "insert")
        .when(F.size("changed_columns") > 0, "update")
        .otherwise("unchanged")
    )
    return (
        lookup(changes_df, lookup_df, keys, nulls_match=True)
        .withColumn(
            "changed_columns",
            F.array_compact(F.array(*changed_cols).cast("array<string>")),
        )
        .withColumn("change_kind", change_kind)
        .drop("_present")
    )


@dataclass(frozen=True)
class MergeColumns:
    """Column roles in an SCD2 merge: business key, surrogate key, and stored columns excluded from change detection."""

    keys: Sequence[str]
    surrogate_key: str
    housekeeping: Sequence[str] = ()

    def attributes(self, changes_df: DataFrame) -> list[str]:
        return [
            name
            for name in changes_df.columns
            if name not in (*self.keys, *self.housekeeping)
        ]


def select_merge_candidates(
    current_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    effective_date: date,
    target_filter: Column | None = None,
) -> DataFrame:
    """Return the current rows whose keys are in the change set, with a ``_may_change`` flag.

    ``target_filter`` is pushed down to the scan. For rows it excludes, only the keys are read, so
    that they are not misclassified as inserts. A small change set is broadcast, avoiding a shuffle.
    """
    is_updatable = F.col("effective_date") <= date_key(F.lit(effective_date))
    candidates_df = current_df.withColumn("_may_change", is_updatable)
    if target_filter is not None:
        excluded_df = current_df.filter(~fill_null(target_filter, False)).select(
            *as_columns(keys), F.lit(False).alias("_may_change")
        )
        candidates_df = union_all(
            [candidates_df.filter(target_filter), excluded_df], allow_missing=True
        )
    return join_on(
        candidates_df, changes_df.select(*as_columns(keys)), keys, "left_semi"
    )


def get_upserts(
    current_df: DataFrame | None,
    changes_df: DataFrame,
    columns: MergeColumns,
    effective_date: date,
    target_filter: Column | None,
) -> DataFrame:
    """Return the inserts and updates, running change detection only once. Fail if the change set has duplicate keys."""
    if current_df is None:
        assert_unique(changes_df, columns.keys)
        return changes_df
    candidates_df = select_merge_candidates(
        evolve_schema(current_df, changes_df.schema),
        changes_df,
        columns.keys,
        effective_date,
        target_filter,
    )
    classified_df = classify_changes(
        candidates_df,
        changes_df,
        columns.keys,
        columns.attributes(changes_df),
        F.col("_may_change"),
    )
    upserts_df = classified_df.filter(F.col("change_kind") != "unchanged").drop(
        "change_kind", "changed_columns"
    )
    actions = lambda: materialize(upserts_df), lambda: assert_unique(
        changes_df, columns.keys
    )
    return run_concurrently(changes_df.sparkSession, *actions)[0]


def apply_scd2_changes(
    current_df: DataFrame | None,
    upserts_df: DataFrame,
    columns: MergeColumns,
    effective_date: date,
    max_surrogate_key: int,
) -> DataFrame:
    """Expire the current rows that match an upsert and append a new version for every upsert."""
    keys = columns.keys
    effective_key = date_key(F.lit(effective_date))
    new_versions_df = assign_surrogate_keys(
        upserts_df, keys, columns.surrogate_key, max_surrogate_key
    )
    new_versions_df = new_versions_df.withColumns(
        version_columns(effective_key, F.lit(None).cast("int"))
    )
    if current_df is None:
        return new_versions_df
    existing_df = lookup(
        current_df,
        upserts_df.select(*as_columns(keys), effective_key.alias("_expires")),
        keys,
        nulls_match=True,
    )
    existing_df = existing_df.withColumns(
        version_columns(F.col("effective_date"), F.col("_expires"))
    ).drop("_expires")
    return union_all([existing_df, new_versions_df], allow_missing=True)


def scd2_merge(
    target_df: DataFrame,
    changes_df: DataFrame,
    columns: MergeColumns,
    effective_date: date,
    target_filter: Column | None = None,
) -> DataFrame:
    """Merge a change set into an SCD2 table, inserting new keys and expiring and replacing changed rows.

    Fail if the change set has duplicate keys. New columns are added to the target schema.
    Current rows that do not match ``target_filter`` are left unchanged. So are rows newer
    than ``effective_date``, which makes it safe to replay an old load.
    """
    current_df, expired_df = (
        target_df.filter(F.col("current_version") == flag) for flag in (1, 0)
    )
    upserts_df = get_upserts(
        current_df, changes_df, columns, effective_date, target_filter
    )
    max_surrogate_key = (
        target_df.agg(F.max(as_column(columns.surrogate_key))).first()[0] or 0
    )
    return union_all(
        [
            expired_df,
            apply_scd2_changes(
                current_df, upserts_df, columns, effective_date, max_surrogate_key
            ),
        ],
        allow_missing=True,
    )
