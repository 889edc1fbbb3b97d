"""Reference implementations in DuckDB SQL, for cross-checking results on data that fits on one machine.

Most results have a ``.sql`` file next to their code that computes the same result as simply as possible, without
regard for scale. A file may select from another by name, and may call the macros in ``macros.sql``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_MACRO_FILE = _PACKAGE_DIR / "functions" / "macros.sql"


def build_crosscheck_sql(name: str) -> str:
    """Build the named query as a single statement that depends only on the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            for dependency in re.findall(
                r"\b(?:FROM|JOIN) (\w+)", _load_statements()[cte_name]
            ):
                if dependency in _load_statements():
                    add_cte(dependency)
            ctes[cte_name] = _inline_macros(_load_statements()[cte_name])

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: _read_sql(path)
        for path in _PACKAGE_DIR.rglob("*.sql")
        if path != _MACRO_FILE
    }


@cache
def _load_macros() -> dict[str, str]:
    return dict(
        re.findall(
            r"CREATE MACRO (\w+)\(arg\) AS\s+(.*?);\n",
            _read_sql(_MACRO_FILE),
            re.DOTALL,
        )
    )


def _read_sql(path: Path) -> str:
    return re.sub(r"(?m)^\s*--.*\n", "", path.read_text(encoding="utf-8"))


def _inline_macros(sql: str) -> str:
    while call := re.search(rf"\b({'|'.join(_load_macros())})\(", sql):
        end, depth = call.end(), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[end], 0)
            end += 1
        body = f"({sql[call.end() : end - 1]})".join(
            re.split(r"\barg\b", _load_macros()[call[1]])
        )
        sql = f"{sql[: call.start()]}({body}){sql[end:]}"
    return sql
