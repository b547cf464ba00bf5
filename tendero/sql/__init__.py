"""Reference SQL (DuckDB dialect) stating what each result holds.

Each file is one query over the landed tables registered as views under their
own names.  A first line ``-- with: a b`` names shared building blocks
(``_a.sql``, ``_b.sql``), which ``reference_sql`` prepends as common table
expressions.  Every query reads the landed tables through ``*_utc`` blocks
that turn their UTC instants into plain timestamps, as Spark shows them.  The
tests run these in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# The landed tables with their instant column as a plain UTC timestamp.
UTC_BLOCKS = [
    ("sales_utc", "sales_feed", "loaded_at"),
    ("products_utc", "product_feed", "fetched_at"),
    ("stock_utc", "stock_levels", "counted_at"),
    ("payloads_utc", "catalog_payloads", "received_at"),
    ("counts_utc", "stock_counts", "counted_at"),
]


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every query that has reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete SQL of ``name`` with its building blocks inlined."""
    body = _text(name)
    first = body.splitlines()[0] if body else ""
    blocks = [f"{name} AS (SELECT * REPLACE (timezone('UTC', {col}) AS {col}) FROM {table})"
              for name, table, col in UTC_BLOCKS]
    if first.startswith("-- with:"):
        for block in first[len("-- with:"):].split():
            blocks.append(f"{block} AS (\n{_text('_' + block).strip()}\n)")
    body = body.strip()
    lines = [ln for ln in body.splitlines() if not ln.startswith("-- with:")]
    body = "\n".join(lines).strip()
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(blocks) + ",\n" + body[5:]
    return "WITH " + ",\n".join(blocks) + "\n" + body
