"""Helpers for building SQL expressions from configuration."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

Constant = str | int | float | date | None


def literal(value: Constant) -> str:
    """Render a Python value as a SQL literal, preserving full float precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def format_literals(values: Iterable[Constant]) -> str:
    """Render values as a comma-separated list, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def between(expression: str, low: Constant, high: Constant) -> str:
    """Check whether ``expression`` is between ``low`` and ``high``, inclusive."""
    return f"({expression} BETWEEN {literal(low)} AND {literal(high)})"


def lookup(key: str, table: Mapping[Constant, Constant]) -> str:
    """Build a ``CASE`` expression that looks up ``key`` in a small static mapping. Unmatched keys yield null."""
    branches = " ".join(
        f"WHEN {literal(match)} THEN {literal(value)}" for match, value in table.items()
    )
    return f"CASE {key} {branches} END"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the label of the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that explodes each input row into one row per record of named expressions."""
    structs = (
        ", ".join(f"{sql} AS `{name}`" for name, sql in record.items())
        for record in records
    )
    return "inline(array(" + ", ".join(f"struct({fields})" for fields in structs) + "))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, each aliased to its keyword."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
