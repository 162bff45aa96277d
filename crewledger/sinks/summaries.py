"""Summary tables that are updated incrementally with each batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from crewledger.functions.dates import month_start
from crewledger.session import checkpoint
from crewledger.sinks.store import Commit


@dataclass(frozen=True)
class SummaryTable:
    """A table of mergeable aggregates, partitioned by the month of ``date_column``.

    ``measures`` maps each measure column to the aggregate function that merges its partial values.
    All other columns form the grouping key.
    """

    table: str
    date_column: str
    measures: Mapping[str, Callable[[str], Column]]

    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        keys = [name for name in partials_df.columns if name not in self.measures]
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        )
        return partials_df.groupBy(*keys).agg(*agg_exprs)

    def merge(self, commit: Commit, totals_df: DataFrame) -> None:
        """Upsert a batch's totals (one row per key), reading and writing only affected months."""
        month = month_start(col(self.date_column)).cast("string")
        columns = totals_df.columns
        affected_months = set()
        if commit.before.has(self.table):
            totals_df = checkpoint(totals_df)
            affected_months = {
                row[0] for row in totals_df.select(month).distinct().collect()
            }
            totals_df = self.combine(
                totals_df.unionByName(commit.before.read(self.table, affected_months))
            )
        commit.replace_parts(
            self.table, totals_df.select(*columns), month, stale=affected_months
        )
