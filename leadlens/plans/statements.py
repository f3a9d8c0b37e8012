"""Reference implementations of the plans in DuckDB SQL, over views named after the source tables.

The queries are written for clarity rather than scale and are used to cross-check the Spark code. A
file declares its dependencies in a first line such as `-- uses: ping_log, stage_list`.
An entry `a as b` substitutes file `a` for `b` in all dependencies listed after it.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def list_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def resolve_sql_dependencies(sql: str) -> str:
    """Return `sql` with its direct and transitive dependencies prepended as common table expressions."""
    files = list_statement_files()
    ctes: dict[str, str] = {}

    def resolve(query: str) -> str:
        uses_match = _USES_PATTERN.match(query)
        for dependency in uses_match.group(1).split(", ") if uses_match else ():
            file_stem, _, alias = dependency.partition(" as ")
            if (name := alias or file_stem) not in ctes:
                ctes[name] = resolve(files[file_stem].read_text(encoding="utf-8"))
        return _USES_PATTERN.sub("", query)

    body = resolve(sql)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{query})" for name, query in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})" if ctes else body


def load_statement(name: str) -> str:
    """Load a plan's SQL with its dependencies resolved."""
    return resolve_sql_dependencies(
        list_statement_files()[name].read_text(encoding="utf-8")
    )
