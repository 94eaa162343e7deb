"""DuckDB reference implementations of the queries with their default options.

Each is stored in the `sql` directory next to its query. They implement the rules directly, without
optimizing for scale, to document the expected results and independently verify the Spark jobs.

A file's `-- uses:` line lists the statements it references as tables. `$run_date` and
`$earlier_run_date` are date placeholders, and `$earlier_mart` expands to the earlier run's mart.
"""

from __future__ import annotations

import re
from datetime import date
from functools import cache
from pathlib import Path
from string import Template

from firstdue.plans.options import EARLIER_RUN_DATE, RUN_DATE

_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def names() -> list[str]:
    """Return the names of all SQL statements."""
    return list(_load_sql_files())


def build_statement(name: str, run_date: date = RUN_DATE) -> str:
    """Build a self-contained SQL statement that reads only the five raw inputs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]}\n)"
        for cte in _resolve_dependencies(name)
    )
    template = Template(f"WITH {ctes}\nSELECT * FROM {name}")
    params = {
        "run_date": f"DATE '{run_date}'",
        "earlier_run_date": f"DATE '{EARLIER_RUN_DATE}'",
    }
    if "earlier_mart" in template.get_identifiers():
        params["earlier_mart"] = build_statement("default_mart", EARLIER_RUN_DATE)
    return template.safe_substitute(params)


@cache
def _resolve_dependencies(name: str) -> tuple[str, ...]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    direct_deps = [
        dep
        for line in _DEPENDENCY_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return tuple(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
