"""The queries' results stated a second time, in plain SQL for DuckDB, as a check on the first.

The statements lie in the ``sql`` folders beside the queries and expect the source tables as
views. They are written for clarity, not for scale. Two kinds of placeholder keep them short:
``$run_date`` and ``$loaded_by`` stand for dates, and ``{{name}}`` or ``{{name run_date=...}}``
for another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

from marketlens.settings import DEFAULT_RUN_DATE

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}

_DEFAULT_DATES = {"run_date": DEFAULT_RUN_DATE.isoformat(), "loaded_by": "infinity"}
_SUBQUERY = re.compile(r"\{\{(\w+)([^}]*)\}\}")


def statement(name: str, **dates: str) -> str:
    """The complete statement in the file ``<name>.sql``."""
    return render_sql(SQL_FILES[name].read_text(encoding="utf-8"), **dates)


def render_sql(text: str, **dates: str) -> str:
    """Fill in a statement's placeholders."""
    dates = {**_DEFAULT_DATES, **dates}

    def subquery(match: re.Match[str]) -> str:
        overrides = dict(pair.split("=") for pair in match[2].split())
        return f"(\n{statement(match[1], **{**dates, **overrides})})"

    literals = {name: f"DATE '{day}'" for name, day in dates.items()}
    return _SUBQUERY.sub(subquery, Template(text).safe_substitute(literals))
