"""Reference implementations of the jobs in plain DuckDB SQL over the source tables.

The `.sql` files live next to the jobs. They define each result as directly as possible, without
regard for scalability, and the tests compare the Spark jobs against them. A `-- uses: a, b` line
declares the other files that a statement references as tables.
"""

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the statement in `<name>.sql` with its dependencies expanded."""
    return expand_ctes(_text(name))


def expand_ctes(sql: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for line in _USES.findall(text):
            for name in line.split(", "):
                if name not in dependencies:
                    collect_dependencies(_text(name))
                    dependencies[name] = _text(name)

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{text})" for name, text in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _text(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
