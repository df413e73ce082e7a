"""What each query returns, stated independently in plain DuckDB SQL. Tests compare the two.

A ``.sql`` file here may use any other one as a table of that name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def definitions() -> dict[str, str]:
    """The text of every definition, by name."""
    found = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in found
    }


def _resolve_dependencies(name: str) -> list[str]:
    used = (
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", definitions()[name])
        if table in definitions()
    )
    return list(
        dict.fromkeys(
            [
                *(needed for table in used for needed in _resolve_dependencies(table)),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """One self-contained statement over the input tables."""
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{definitions()[step]})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
