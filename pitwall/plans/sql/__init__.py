"""Expected-result SQL (DuckDB dialect) stating what a query returns, over views named as the raw
tables. Tests run it next to the Spark job and compare the results."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
