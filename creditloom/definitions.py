"""Reference SQL definitions that the tests use to verify job output.

Each definition is a file in the ``sql`` directory next to the job's code. It runs on DuckDB against
the input tables and is written for clarity rather than scale. A ``-- uses: a, b`` line declares its
dependencies on other definitions.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_load_definitions())


def build_statement(name: str) -> str:
    """Build a standalone query over the input tables, inlining dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        dep
        for line in _USES_PATTERN.findall(_load_definitions()[name])
        for dep in line.split(", ")
    )
    all_deps = (
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    )
    return list(dict.fromkeys([*all_deps, name]))
