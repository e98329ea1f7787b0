"""What the named queries must return, stated a second time as plain SQL for DuckDB.

A query's statement is `sql/<name>.sql` in the query's package, and may use the relations in
`shared_relations.sql`. It is written for clarity rather than scale; the tests compare the two.
"""

from pathlib import Path

_ROOT = Path(__file__).parent


def with_shared_ctes(statement: str) -> str:
    """Complete a statement so that it needs nothing but views of the six input tables."""
    relations = (_ROOT / "shared_relations.sql").read_text(encoding="utf-8")
    return f"WITH\n{relations}SELECT * FROM (\n{statement})"


def expected_statements() -> dict[str, str]:
    """The complete statement of every query whose result SQL can state, by the query's name."""
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(_ROOT.glob("*/sql/*.sql"))
    }
