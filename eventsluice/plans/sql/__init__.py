"""DuckDB statements of what some plans return, over the data folder's tables. Tests compare the two.

Plans that parse payloads have none, as DuckDB's JSON dialect accepts and refuses other documents.
"""

from importlib.resources import files


def read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
