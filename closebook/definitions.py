"""Load the reference SQL definitions stored alongside the reports.

Each `<report>.sql` specifies a report's exact output in DuckDB SQL and is not optimized for scale.
The tests validate the Spark plans against these definitions.
"""

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def defined_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {path.stem for path in _PACKAGE.rglob("*.sql")}


def definition(name: str) -> str:
    """Return the SQL for `name`, with each `${dependency}` inlined as a subquery."""
    path = next(_PACKAGE.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition of {name}")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{definition(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
