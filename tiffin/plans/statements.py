"""Independent SQL statements of what the jobs return, for checking them with another engine.

Each ``sql/<job>.sql`` file states the result of the job of the same name in
plain SQL (DuckDB dialect) over the stored tables, registered as views named
``restaurants``, ``customers``, ``riders``, ``food_orders``, ``deliveries``,
``order_feed``, ``rider_shifts`` and ``events``. A job's name in braces stands for that
job's statement. Approximate, model-based and export jobs have none.
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files("tiffin.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement of job ``name``."""
    text = resources.files("tiffin.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda found: f"({statement(found[1])})", text)
