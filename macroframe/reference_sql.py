"""Reference SQL for DuckDB, kept beside each query's code as ``<query>.sql``.

Every file states a query's result directly over the landed tables
(registered as views under their own names), in plain SQL with no shared
code with the Spark plans, so comparing the two catches a misreading on
either side.  ``/*PANEL_CHAIN*/`` stands for the CTE list of
``plans/panel_chain.sql``, the panel build written out in SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_CHAIN = "panel_chain.sql"
# Queries whose result equals another query's result.
ALIASES = {
    "food_cpi_stream": "food_cpi_annual",
    "house_price_stream": "bis_house_price_feed",
    "wage_stream": "wage_dedup_mean",
}


def _chain() -> str:
    lines = (_HERE / "plans" / _CHAIN).read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    name = ALIASES.get(name, name)
    for folder in ("operators", "plans"):
        path = _HERE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text().replace("/*PANEL_CHAIN*/", _chain())
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    names = [
        p.stem
        for folder in ("operators", "plans")
        for p in sorted((_HERE / folder).glob("*.sql"))
        if p.name != _CHAIN
    ]
    out = {n: reference_sql(n) for n in names}
    out.update({alias: reference_sql(target) for alias, target in ALIASES.items()})
    return out
