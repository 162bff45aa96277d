"""Row numbering and running aggregates that stay parallel on skewed keys.

A standard window sends all rows for a key to one task. Here, rows are range-partitioned by key and
sort order into evenly sized blocks, so a hot key spans many of them. Each block is scanned
independently and then combined with a carry value that aggregates the preceding blocks. Blocks are
checkpointed because range boundaries are sampled and would change on recomputation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
)

from crewledger.session import checkpoint

_BLOCK_COLUMN = "_block"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


class MergeableAggregate(NamedTuple):
    """An aggregate function paired with a null-safe function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = MergeableAggregate(F.max, greatest)
MIN = MergeableAggregate(F.min, least)


@dataclass(frozen=True)
class OrderedBlocks:
    """Rows range-partitioned into ordered blocks. Create with :func:`split_into_blocks`."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    count: int

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal block ID."""
        return self.frame.drop(_BLOCK_COLUMN)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedBlocks:
        """Apply a function that filters rows or adds columns, preserving the blocks."""
        return replace(self, frame=func(self.frame))

    def preceding(
        self, name: str, agg: MergeableAggregate, value: Column
    ) -> OrderedBlocks:
        """Aggregate ``value`` over the key's preceding rows as ``name``, null for the first row."""
        return self._scan(name, agg, value, asc)

    def following(
        self, name: str, agg: MergeableAggregate, value: Column
    ) -> OrderedBlocks:
        """Aggregate ``value`` over the key's following rows as ``name``, null for the last row."""
        return self._scan(name, agg, value, desc)

    def _scan(
        self,
        name: str,
        agg: MergeableAggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> OrderedBlocks:
        def build_window(
            partition_by: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        scanned = self.frame.withColumn(
            name,
            agg.aggregate(value).over(
                build_window([_BLOCK_COLUMN, *self.keys], self.order)
            ),
        )
        if self.count <= 1:
            return replace(self, frame=scanned)

        # Struct comparison treats null fields as equal, which makes the join null-safe.
        join_key = struct(_BLOCK_COLUMN, *self.keys).alias("_place")
        carry = agg.aggregate(col("_total")).over(
            build_window(self.keys, [_BLOCK_COLUMN])
        )
        carries = (
            self.frame.groupBy(_BLOCK_COLUMN, *self.keys)
            .agg(agg.aggregate(value).alias("_total"))
            .select(join_key, carry.alias("_carry"))
            .filter(col("_carry").isNotNull())
        )
        # Safe to broadcast: at most one key spans each boundary, so there are fewer carries than blocks.
        joined = scanned.select("*", join_key).join(
            broadcast(carries), "_place", "left"
        )
        combined = joined.withColumn(name, agg.combine(col("_carry"), col(name)))
        return replace(self, frame=combined.drop("_place", "_carry"))


def split_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedBlocks:
    """Range-partition ``rows`` into blocks. The ``order`` columns must be unique within each key."""
    df = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
    )
    return OrderedBlocks(df, tuple(keys), tuple(order), df.rdd.getNumPartitions())


def row_number_per_group(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each key."""
    counted = split_into_blocks(rows, keys, order).preceding(name, SUM, lit(1)).rows
    return counted.withColumn(name, coalesce(col(name), lit(0)) + 1)


def assign_identity(
    rows: DataFrame,
    name: str,
    order: Sequence[str | Column],
    after: int = 0,
    keep_supplied: bool = False,
) -> DataFrame:
    """Add column ``name`` with consecutive surrogate keys in ``order``, starting at ``after + 1``.

    With ``keep_supplied``, keys are only generated where ``name`` is null, and are also greater
    than every supplied key.
    """
    if keep_supplied:
        rows_with_key = rows.filter(col(name).isNotNull())
        after = max(after, get_max_key(rows_with_key, name))
        rows_without_key = rows.filter(col(name).isNull())
        return rows_with_key.unionByName(
            assign_identity(rows_without_key, name, order, after)
        )
    df = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _BLOCK_COLUMN: spark_partition_id(),
                name: monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1,
            }
        )
    )
    num_blocks = df.rdd.getNumPartitions()
    block_sizes = (
        dict(df.groupBy(_BLOCK_COLUMN).count().collect()) if num_blocks > 1 else {}
    )
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(num_blocks - 1)), initial=after
    )
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        col(_BLOCK_COLUMN)
    ]
    return df.withColumn(name, col(name) + offset).drop(_BLOCK_COLUMN)


def get_max_key(rows: DataFrame, key: str) -> int:
    """Return the maximum value of an identity column, or 0 for an empty table."""
    return rows.agg(coalesce(F.max(key), lit(0))).first()[0]
