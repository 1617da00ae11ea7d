"""Queries and jobs for the giveaway tables.

Each takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
files also take ``output_dir``, which defaults to a new subdirectory of the shared directory.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def sql_definition(query: Callable) -> str | None:
    """Return the reference DuckDB SQL stored next to a query's module, or ``None`` if absent.

    Each ``-- include <file>`` directive is replaced with the contents of that file.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"-- include (\S+)\n",
        lambda match: _expand_includes(path.parent / match[1]),
        sql,
    )
