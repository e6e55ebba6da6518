"""Plain SQL definitions of what the queries return, in DuckDB's dialect.

Each lies in the `sql` folder beside the code that it describes, and the tests compare the two. They favour
being obviously right over being fast. In a definition, `@name` stands for the rows of another one.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def _files(more_roots: tuple[Path, ...]) -> dict[str, Path]:
    return {
        path.stem: path
        for root in (_PACKAGE, *more_roots)
        for path in root.glob("*/sql/*.sql")
    }


def defined_names(*more_roots: Path) -> set[str]:
    """The names that have a definition, in this package or in others laid out like it."""
    return set(_files(more_roots))


def sql_definition(name: str, *more_roots: Path) -> str:
    """One self-contained statement over the input tables, which must be visible under their own names."""
    files = _files(more_roots)

    def expanded(included: str) -> str:
        text = files[included].read_text(encoding="utf-8")
        return re.sub(r"@(\w+)", lambda other: f"(\n{expanded(other.group(1))})", text)

    return expanded(name)
