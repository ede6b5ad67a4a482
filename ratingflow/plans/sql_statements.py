"""Plain SQL statements of what the jobs compute, for checking them against another engine.

``sql/base_tables.sql`` states the intermediate tables (ratings R, probe
pairs Q, labelled probe P, training set T, model vectors V, scored rows S)
as common table expressions over the raw line tables; each
``sql/<job>.sql`` file selects one job's result from them.  The statements
are written for DuckDB with the raw tables registered as views under their
own names.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "base_tables"


def _read(folder: Path, name: str) -> str:
    return (folder / f"{name}.sql").read_text().strip()


def _base_ctes() -> str:
    lines = [ln for ln in _read(SQL_DIR, BASE).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def compose(select: str) -> str:
    """Prefix a final select (which may open with its own WITH) by the base tables."""
    select = select.strip()
    if select.upper().startswith("WITH "):
        return f"WITH {_base_ctes()},\n{select[5:]}"
    return f"WITH {_base_ctes()}\n{select}"


def statement(name: str, folder: Path = SQL_DIR) -> str:
    """The full SQL statement of job ``name``."""
    return compose(_read(folder, name))


def available(folder: Path = SQL_DIR) -> list[str]:
    """Jobs that have a SQL statement in ``folder``."""
    return sorted(p.stem for p in folder.glob("*.sql") if p.stem != BASE)
