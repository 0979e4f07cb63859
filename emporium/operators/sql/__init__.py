"""Reference SQL, in DuckDB's dialect, stating what each query returns.

Each ``<query>.sql`` file is one statement over the raw tables registered
as views under their own names. The staging and mart relations it may use
are defined once in ``layers.sql`` and placed in front of it as common table
expressions. A file either starts with ``SELECT`` or with further table
expressions of its own. The library's tests run these statements with DuckDB
and compare their rows with the Spark queries.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

_LAYERS = "layers"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _first_word(text: str) -> str:
    for line in text.splitlines():
        s = line.strip()
        if s and not s.startswith("--"):
            return s.split()[0].upper()
    return ""


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The complete reference statement for query ``name``."""
    body = _read(name)
    joiner = "\n" if _first_word(body) == "SELECT" else ",\n"
    return f"WITH\n{_read(_LAYERS).rstrip()}{joiner}{body}"


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] != _LAYERS)
