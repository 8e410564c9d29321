"""Reference SQL of the reporting queries, one file per query in ``sql/``.

Each file states, in plain SQL over the input tables registered as views under
their names, what one query returns. The tests run it in DuckDB and compare it
with the Spark result; the SQL is the specification, not the implementation.
A name in braces stands for the SQL of that query, so shared parts are stated once.
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    sql = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda used: f"(\n{reference_sql(used[1])}\n)", sql)
