"""Reference SQL for the reports whose result SQL can state, keyed by report name.

Each statement runs in DuckDB over the tables registered as views under their
own names (``point_lines``, ``seed_lines``, ``vector_datasets``,
``round_vectors``, ``host_records``).  The statements live in ``.sql`` files
beside the plan modules, one per report, named after it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one report."""
    return resources.files("vectorlab.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("vectorlab.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


QUERIES: dict[str, str] = {name: load(name) for name in available()}
