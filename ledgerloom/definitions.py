"""Reference SQL definitions of the queries, used to validate results on an independent engine.

Each package has one DuckDB ``SELECT`` per relation in its ``sql`` directory. They favour clarity over
scalability, and no Spark job runs them. Two header lines declare how they depend on each other:

    -- uses: customer_dimension, reporting_date      the definitions that this one depends on
    -- with: landed_transactions = landing_append    overrides a relation, including in those dependencies
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache
from pathlib import Path


def names() -> frozenset[str]:
    """Return the names of the relations that have a SQL definition."""
    return frozenset(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a relation, with its dependencies as common table expressions."""
    overrides = dict(entry.split(" = ") for entry in _parse_header_field(name, "with"))
    ctes = {
        relation: build_statement(replacement)
        for relation, replacement in overrides.items()
    }
    for dependency in _resolve_dependencies(name, overrides):
        ctes[dependency] = (
            build_statement(dependency)
            if _parse_header_field(dependency, "with")
            else _load_sql_files()[dependency]
        )
    ctes[name] = _load_sql_files()[name]
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}\n"
    )


def _resolve_dependencies(name: str, overridden: Collection[str]) -> list[str]:
    """Return the transitive dependencies of ``name``, upstream first.

    A definition with its own overrides is not expanded, because its statement already includes its dependencies.
    """
    lineage = []
    for dependency in _parse_header_field(name, "uses"):
        if dependency not in overridden:
            lineage += (
                [dependency]
                if _parse_header_field(dependency, "with")
                else [*_resolve_dependencies(dependency, overridden), dependency]
            )
    return lineage


def _parse_header_field(name: str, field: str) -> list[str]:
    prefix = f"-- {field}: "
    lines = [
        line.removeprefix(prefix)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(prefix)
    ]
    return [entry for line in lines for entry in line.split(", ")]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
