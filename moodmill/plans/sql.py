"""DuckDB reference queries used to independently verify the results of the Spark jobs.

The queries expect the input tables as views of the same names. ``{{name}}`` includes the contents of ``name.sql``,
so the parsing, tokenization and metrics logic is defined only once.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_job_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its includes."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    return _INCLUDE_PATTERN.sub(lambda match: load_job_sql(match[1]), sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PLANS_DIR.rglob("*.sql")}
