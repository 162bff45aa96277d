"""Reference SQL specifications of job results, written in DuckDB SQL over the input tables.

Each ``sql/<name>.sql`` file next to a job defines the job's expected output as simply as possible,
without regard for performance. A statement may reference other statements by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_spec_names() -> list[str]:
    """Return the sorted names of all SQL specs."""
    return sorted(_load_statements())


def get_spec(name: str) -> str:
    """Build the query for the named spec, with its dependencies as CTEs in topological order."""
    statements = _load_statements()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = [ref for ref in table_refs if ref in statements]
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = (
        f"{cte_name} AS (\n{statements[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
