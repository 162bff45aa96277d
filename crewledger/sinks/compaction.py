"""Compaction of the small table parts created by streaming micro-batch appends."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql.functions import lit

from crewledger.sinks.store import Store, get_part_group
from crewledger.sources.filesystem import Location

SMALL_PART_BYTES = 64 << 20


def compact(store: Store, tables: Iterable[str], least_parts: int) -> None:
    """Compact the small parts in each part group that has at least ``least_parts`` of them."""
    with store.commit() as commit:
        for table in tables:
            paths, parts_by_group = commit.before.folders(table), defaultdict(list)
            for part in paths:
                parts_by_group[get_part_group(part)].append(part)
            for group, parts in parts_by_group.items():
                if len(parts) < least_parts:
                    continue
                small_parts = {
                    p
                    for p in parts
                    if Location(store.spark, paths[p]).size() < SMALL_PART_BYTES
                }
                if len(small_parts) >= least_parts:
                    df = commit.before.read(table, small_parts).hint("rebalance")
                    commit.append(
                        table, df, lit(group) if group else None, instead_of=small_parts
                    )
