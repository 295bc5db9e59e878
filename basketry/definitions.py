"""Reference definitions of each dataset and report, in plain SQL for DuckDB.

The `sql` folder of each package has one file per definition. The queries favour obvious correctness
over speed, share no code with the Spark jobs, and are used to cross-check their output.

A definition references landing tables and other definitions by name. The prefix `early_` evaluates any
definition as of the first of two replayed loads, and `corrected_` evaluates it over the corrected orders.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = tuple(sorted(Path(__file__).parent.glob("*/sql")))

_VARIANT_PATTERN = re.compile("(early_|corrected_|)(.*)")
_RELATION_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")


def build_definition_sql(name: str, folders: Sequence[Path] = SQL_FOLDERS) -> str:
    """Build a single query for the named definition, with its dependencies as common table expressions."""
    files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        if cte_name in files:
            sql = files[cte_name].read_text()
        else:
            prefix, base_name = _VARIANT_PATTERN.match(cte_name).groups()
            base_sql = files[base_name].read_text()
            sql = _RELATION_PATTERN.sub(
                lambda m: f"{m[1]} {prefix}{m[2]}" if m[2] in files else m[0], base_sql
            )
        for _, relation in _RELATION_PATTERN.findall(sql):
            if _VARIANT_PATTERN.match(relation)[2] in files:
                add_cte(relation)
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
