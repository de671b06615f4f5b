"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favour clarity over scalability, share no code with the jobs, and provide the expected results for
the tests. A file declares the other files it depends on in its first line: ``-- uses: a, b``.
"""

from importlib import resources

_FOLDER = resources.files(__name__)
_USES_DIRECTIVE = "-- uses:"


def names() -> set[str]:
    return {
        file.name.removesuffix(".sql")
        for file in _FOLDER.iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a self-contained ``SELECT``, inlining the file's dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FOLDER.joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            dependencies, _, sql = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
