"""Plain SQL statements of what some jobs compute, for cross-checking.

Each ``<job>.sql`` file beside this module is a DuckDB query over the source
tables registered as views under their own names.  Parameters are written
``$name`` and filled in by ``reference_sql``.
"""

from __future__ import annotations

import os
from string import Template

_HERE = os.path.dirname(__file__)


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def reference_sql(name: str, **params) -> str:
    """The reference statement of job ``name`` with ``params`` filled in."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return Template(text).substitute({k: str(v) for k, v in params.items()})
