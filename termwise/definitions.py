"""Reference SQL definitions of each result, written for DuckDB.

The definitions live in each package's `sql` directory. They implement the business rules literally
and are not optimized, so they serve as documentation and as the test oracle for the Spark jobs.

A definition reads raw feeds by name and its parameters from the single-row `settings` table. It can
include another definition as `$name`, and override that definition's input by first declaring a
table with the same name as the input.
"""

from __future__ import annotations

from dataclasses import asdict
from pathlib import Path
from string import Template

from termwise.functions.columns import literal
from termwise.settings import DEFAULT_SETTINGS, Settings

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
NAMES = frozenset(_SQL_FILES)


def render_definition(name: str, settings: Settings = DEFAULT_SETTINGS) -> str:
    """Render the named definition as a self-contained query."""
    return expand_definitions(f"SELECT * FROM ${name}", settings)


def expand_definitions(query: str, settings: Settings = DEFAULT_SETTINGS) -> str:
    """Make a query self-contained by inlining its `$name` references and prepending the `settings` CTE."""
    parameters = ", ".join(
        f"{literal(value)} AS {name}" for name, value in asdict(settings).items()
    )
    return f"WITH settings AS (SELECT {parameters})\nSELECT * FROM {_render_subquery(query)}"


def _render_subquery(query: str) -> str:
    template = Template(query)
    subqueries = {
        name: _render_subquery(_SQL_FILES[name].read_text())
        for name in template.get_identifiers()
    }
    return f"(\n{template.substitute(subqueries)}\n)"
