"""What the jobs compute, stated as plain DuckDB SQL with no regard for scale. The tests compare the two.

Each file in `sql/` is one SELECT over the input tables. It may build on other files, which it names
in a line `-- uses: first, second` and then reads like tables. `<<name>>` stands for the expression
in `sql/expressions/name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def names() -> set[str]:
    """The names of all statements."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def build_statement(name: str) -> str:
    """A statement that stands alone, with everything it uses put in front as common table expressions."""
    parts: dict[str, str] = {}

    def add(part: str) -> None:
        text = _read(_SQL_DIR / f"{part}.sql")
        for line in re.findall("^-- uses: (.+)$", text, re.MULTILINE):
            for used in line.split(", "):
                add(used)
        parts.setdefault(part, text)

    add(name)
    tables = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH {tables}\nSELECT * FROM {name}"


def _read(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub(
        r"<<(\w+)>>",
        lambda found: _read(_SQL_DIR / "expressions" / f"{found[1]}.sql"),
        text,
    )
