"""Upsert planning: join source rows to a target table to find inserts, updates and deletes."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.operators.joins import (
    ROW_LOCATION_COLUMNS,
    broadcast_if_small,
    is_broadcastable,
    prefilter_by_keys,
    with_keys,
    without_keys,
)
from roamledger.operators.ranking import count_rows_and_keys
from roamledger.storage.scratch import Scratch


@dataclass(frozen=True)
class MergeRule:
    """The update condition for matched rows: SQL over source ``_new`` and target ``_old`` values.

    ``value`` is evaluated before any shuffle, so the comparison only shuffles it and the key.
    ``reads`` lists the columns that ``value`` depends on.
    """

    replaces: str
    value: str = "0"
    reads: tuple[str, ...] = ()


ALWAYS_REPLACE = MergeRule("true")
NEVER_REPLACE = MergeRule("false")


def replace_if_greater(column: str) -> MergeRule:
    """Replace a row only if the new value is greater, e.g. a later timestamp. Nulls sort first."""
    return MergeRule("_new > _old", f"struct({column})", (column,))


def replace_if_changed(*columns: str) -> MergeRule:
    """Replace a row only if one of these columns changes."""
    return MergeRule("_new != _old", row_hash_expr(columns), columns)


def row_hash_expr(columns: Sequence[str]) -> str:
    """Return SQL for a null-aware 64-bit hash of the columns, used for change detection."""
    return f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})"


class DuplicateKeyError(ValueError):
    """Raised when multiple source rows have the same key."""


@dataclass(frozen=True)
class ChangeSet:
    """The planned changes of an upsert, computed before the table is modified.

    Attributes:
        written: The inserted and updated rows.
        count: The number of keys inserted, updated or deleted.
        outdated: The key, location and tracked columns of replaced or deleted target rows, if any.
        base_commit: The commit the changes were planned against; 0 if the table didn't exist.
        arranged: Whether the written rows are already clustered by partition and need no shuffle.
    """

    key: Sequence[str]
    written: DataFrame
    count: int
    outdated: DataFrame | None = None
    base_commit: int = 0
    arranged: bool = False

    def remaining(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows that are neither updated nor deleted."""
        if self.outdated is None:
            return target_df
        return without_keys(target_df, self.outdated.selectExpr(*self.key))

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows with these changes applied."""
        return self.remaining(target_df).unionByName(
            self.written, allowMissingColumns=True
        )

    def affected(self, column: str) -> DataFrame:
        """Return the distinct old and new values of a tracked column across the changed rows."""
        values_df = self.written.select(column)
        if self.outdated is not None:
            values_df = values_df.union(self.outdated.select(column))
        return values_df.distinct()


def plan_insert_only(source_df: DataFrame, key: Sequence[str]) -> ChangeSet:
    """Check for duplicate keys and plan an insert of all rows, assuming none match the target."""
    row_count, key_count = count_rows_and_keys(source_df, key)
    if row_count != key_count:
        raise DuplicateKeyError(
            f"{row_count - key_count} incoming rows repeat a value of {', '.join(key)}"
        )
    return ChangeSet(key, source_df, row_count)


def plan_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    scratch: Scratch,
    *,
    key: Sequence[str],
    rule: MergeRule,
    scope: DataFrame | None,
    track: Sequence[str],
) -> ChangeSet:
    """Plan an upsert with a null-safe key join of materialized source rows to the target.

    ``target_df`` must include the row location columns ``_file`` and ``_row``.
    Source-only columns are added to the schema. Target-only columns keep their existing values.
    """
    source_count = plan_insert_only(source_df, key).count
    target_only_columns = [
        name
        for name in target_df.columns
        if name not in (*source_df.columns, *ROW_LOCATION_COLUMNS)
    ]
    old_df = _add_missing_columns(target_df, source_df)
    key_expr = f"{_key_struct_expr(key)} AS _key"
    new_df = source_df.selectExpr(key_expr, "true AS _arrived", f"{rule.value} AS _new")
    retained_columns = [
        *dict.fromkeys([*key, *track, *target_only_columns]),
        *ROW_LOCATION_COLUMNS,
    ]
    scope_columns = [
        name
        for name in (scope.columns if scope else ())
        if name not in retained_columns
    ]
    old_value_expr = f"{rule.value} AS _old"
    if scope is not None:
        old_df = with_keys(
            old_df.selectExpr(
                *retained_columns, *scope_columns, key_expr, old_value_expr
            ),
            scope,
        )
        joined_df = old_df.join(broadcast_if_small(new_df), "_key", "left")
    elif is_broadcastable(new_df):
        # A broadcast join doesn't shuffle the target, so compute the value only for matched rows.
        joined_df = old_df.selectExpr("*", key_expr).join(F.broadcast(new_df), "_key")
        joined_df = joined_df.selectExpr("*", old_value_expr)
    else:
        old_df = prefilter_by_keys(old_df, source_df.selectExpr(*key))
        joined_df = old_df.selectExpr(*retained_columns, key_expr, old_value_expr).join(
            new_df, "_key"
        )

    action_expr = f"""CASE WHEN _arrived IS NULL THEN 'deleted'
                    WHEN {rule.replaces} THEN 'replaced' ELSE 'kept' END AS _fate"""
    actions_df = scratch.save_bulk(joined_df.selectExpr(*retained_columns, action_expr))
    action_counts = Counter(dict(actions_df.groupBy("_fate").count().collect()))

    upserts_df = source_df
    if action_counts["kept"]:
        upserts_df = without_keys(
            upserts_df, actions_df.filter("_fate = 'kept'").selectExpr(*key)
        )
    if target_only_columns:
        existing_values_df = actions_df.selectExpr(key_expr, *target_only_columns)
        upserts_df = (
            upserts_df.selectExpr("*", key_expr)
            .join(existing_values_df, "_key", "left")
            .drop("_key")
        )
    outdated_df = (
        actions_df.filter("_fate != 'kept'")
        if action_counts.total() > action_counts["kept"]
        else None
    )
    change_count = source_count - action_counts["kept"] + action_counts["deleted"]
    return ChangeSet(key, upserts_df, change_count, outdated_df)


def _key_struct_expr(key: Sequence[str]) -> str:
    """Return SQL that wraps the key in a struct, which makes equality null-safe."""
    return f"struct({', '.join(key)})"


def _add_missing_columns(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    target_types = dict(target_df.dtypes)
    for name, dtype in source_df.dtypes:
        if target_types.get(name, dtype) != dtype:
            raise TypeError(
                f"{name} is stored as {target_types[name]}, not {dtype}; rebuild the table"
            )
    return target_df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in source_df.dtypes
            if name not in target_types
        }
    )
