"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside this module states in plain SQL (DuckDB
dialect, input tables as views under their own names) what the job of the
same name returns. A file may embed another with ``{{other_name}}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The SQL text of ``name``, with embedded files expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def reference_sql_names() -> list[str]:
    """Names of all reference SQL files, fragments included."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))
