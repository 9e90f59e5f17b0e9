"""Plain SQL statements of what each query returns, written for an
embedded analytical database over the same tables registered as views under
their names.  The test suite runs them next to the Spark jobs and compares
results; the jobs themselves never use these files."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all stored statements."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
