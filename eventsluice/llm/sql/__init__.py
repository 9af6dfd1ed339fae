"""DuckDB reference implementations of the exact queries over ``documents`` and ``benchmark``.

They use brute force, without sketches or indexes, so they are only suitable for small tables.
Tests compare each one with the query of the same name.
"""

from importlib.resources import files


def read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
