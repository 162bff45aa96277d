"""Batch validation of integrity constraints.

Every ``check_*`` function returns its input with a ``rule`` column containing the name of the first
rule the row violated, or null. Chain the checks in priority order, then use :func:`accepted` and
:func:`rejected` to split the result into valid and invalid rows without dropping any.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    octet_length,
    raise_error,
    when,
)
from pyspark.sql.types import StringType

from crewledger.operators.joins import join_aggregate
from crewledger.session import materialize, repartition_by_row_count

RULE_COLUMN = "rule"


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def is_missing(rows: DataFrame, column: str) -> Column:
    """Return true for nulls and for empty strings, which tables store as null."""
    value = col(column)
    is_string = isinstance(rows.schema[column].dataType, StringType)
    return value.isNull() | (value == "") if is_string else value.isNull()


def exceeds_max_bytes(column: str, max_bytes: int) -> Column:
    """Return true for strings longer than ``max_bytes`` UTF-8 bytes."""
    return octet_length(column) > max_bytes


def is_not_in(column: str, values: Iterable[str]) -> Column:
    """Return true for non-null values that are not in ``values``."""
    return ~col(column).isin(*values)


def flag_violations(rows: DataFrame, **rules: Column) -> DataFrame:
    """Flag each row with the name of the first rule whose condition is true, keeping prior flags."""
    prior_violations = [col(RULE_COLUMN)] if RULE_COLUMN in rows.columns else []
    violations = [when(condition, name) for name, condition in rules.items()]
    return rows.withColumn(RULE_COLUMN, coalesce(*prior_violations, *violations))


def check_not_null(
    rows: DataFrame, columns: Sequence[str], rule: str = "missing"
) -> DataFrame:
    """Flag rows with a null or empty value in any of ``columns``."""
    return flag_violations(
        rows, **{rule: _any_of(is_missing(rows, column) for column in columns)}
    )


def validate_integers(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast string ``columns`` to integers and flag failed casts as ``unreadable_<column>``.

    The original string is preserved in ``<column>_text``. Nulls are allowed.
    """
    typed = rows.withColumns({f"{name}_text": col(name) for name in columns})
    typed = typed.withColumns({name: col(name).try_cast("bigint") for name in columns})
    cast_failures = (
        col(f"{name}_text").isNotNull() & col(name).isNull() for name in columns
    )
    return flag_violations(
        typed,
        **{
            f"unreadable_{name}": failed for name, failed in zip(columns, cast_failures)
        },
    )


def check_length(
    rows: DataFrame, limits: Mapping[str, int], rule: str = "too_long"
) -> DataFrame:
    """Flag rows where a string exceeds its column's byte limit. Nulls are allowed."""
    return flag_violations(
        rows, **{rule: _any_of(exceeds_max_bytes(*limit) for limit in limits.items())}
    )


def check_domain(
    rows: DataFrame, column: str, values: Iterable[str], rule: str = "outside_domain"
) -> DataFrame:
    """Flag rows whose ``column`` is not in ``values``. Nulls are allowed."""
    return flag_violations(rows, **{rule: is_not_in(column, values)})


def check_foreign_key(
    rows: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    rule: str = "unknown_key",
    fetch: Sequence[str] = (),
) -> DataFrame:
    """Flag rows whose key is not in ``parent``. Null keys are allowed.

    Keys must be unique in ``parent``. The same join adds the parent columns listed in ``fetch``.
    """
    parent_lookup = parent.select(*keys, *fetch, lit(True).alias("_known"))
    joined = rows.join(parent_lookup, list(keys), "left")
    is_orphan = col("_known").isNull() & ~_any_of(col(key).isNull() for key in keys)
    return flag_violations(joined, **{rule: is_orphan}).drop("_known")


def _flag_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], rule: str
) -> DataFrame:
    """Flag rows whose key is already in ``existing``, shuffling only the key columns to find them.

    The rows are then joined to the new keys or the conflicting keys, whichever set is smaller. For
    a batch that is mostly new or mostly already loaded, that set is small enough to broadcast.
    """
    incoming_keys, existing_keys = accepted(rows).select(*keys), existing.select(*keys)
    incoming_count = incoming_keys.count()
    row_count = max(incoming_count, existing_keys.count())
    incoming_keys, existing_keys = (
        repartition_by_row_count(df, row_count, *keys)
        for df in (incoming_keys, existing_keys)
    )

    def build_key_lookup(how: str) -> DataFrame:
        filtered_keys = incoming_keys.join(
            existing_keys.hint("shuffle_hash"), list(keys), how
        )
        return materialize(filtered_keys.distinct()).withColumn("_listed", lit(True))

    key_lookup = build_key_lookup("left_anti")
    key_exists = col("_listed").isNull()
    if 2 * key_lookup.count() > incoming_count:
        key_lookup = build_key_lookup("left_semi")
        key_exists = col("_listed")
    return flag_violations(
        rows.join(key_lookup, list(keys), "left"), **{rule: key_exists}
    ).drop("_listed")


def check_primary_key(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    existing: DataFrame | None = None,
    rule: str = "duplicate_key",
    fetch: Sequence[str] = (),
) -> DataFrame:
    """Flag null keys, keys already in ``existing``, and duplicates after a key's first occurrence.

    The first occurrence is the row with the smallest ``position``, which must be unique, among
    those not already flagged. Rows with a duplicated key get its position and ``fetch`` columns,
    prefixed with ``holder_``. An aggregate is used instead of a window so that a key with millions
    of duplicates is partially aggregated before the shuffle.
    """
    rows = check_not_null(rows, keys, "missing_key")
    if existing is not None:
        rows = _flag_existing_keys(rows, existing, keys, rule)
    first_values = (
        min_by(name, position).alias(f"holder_{name}") for name in (position, *fetch)
    )
    first_occurrences = (
        accepted(rows).groupBy(*keys).agg(*first_values, count("*").alias("_copies"))
    )
    duplicate_keys = first_occurrences.filter(col("_copies") > 1).drop("_copies")
    is_duplicate = col(position) != col(f"holder_{position}")
    return flag_violations(
        join_aggregate(rows, duplicate_keys, keys, "left"), **{rule: is_duplicate}
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed all checks."""
    return validated_df.filter(col(RULE_COLUMN).isNull()).drop(RULE_COLUMN)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with the name of the violated rule."""
    return validated_df.filter(col(RULE_COLUMN).isNotNull())


def require_valid(validated_df: DataFrame) -> DataFrame:
    """Return all rows unchanged, but fail the job on the first rule violation."""
    error = raise_error(concat(lit("a row breaks the rule "), col(RULE_COLUMN)))
    return validated_df.filter(when(col(RULE_COLUMN).isNull(), True).otherwise(error))
