"""Reference SQL implementations of the queries, in the DuckDB dialect.

They use brute-force all-pairs comparisons, so they only suit small datasets: they serve as a readable
test oracle for the Spark jobs. Each is stored in a ``sql`` directory next to its query's code.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PREFIX = "-- uses: "


def statement_names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Return a statement's SQL, with the dependencies from its ``-- uses:`` line prepended as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(statement_name: str) -> None:
        sql = _SQL_FILES[statement_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(", "):
                    load_with_dependencies(dependency)
        sql_by_name.setdefault(statement_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f'"{cte_name}" AS (\n{sql})' for cte_name, sql in sql_by_name.items()
    )
    return f'WITH {ctes}\nSELECT * FROM "{name}"'
