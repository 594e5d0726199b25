"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

The statements are written independently of the Spark code: a shared
``WITH`` clause (``plans/warehouse.sql``) derives cleaned and warehouse
tables from views named after the raw feeds, and one file per result,
beside the code that computes it, finishes the statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = (_HERE.parent / "operators", _HERE, _HERE.parent / "sources")

# Job name -> reference statement file, where the two names differ.
_FILE_FOR = {
    "clean_all_tables": "cleaning_log",
    "load_warehouse_lenient": "warehouse_load_counts",
    "refresh_all": "refresh_counts",
    "export_reports": "report_row_counts",
    "run_named_report": "report_revenue",
    "stream_clean_order_items": "clean_order_items",
    "stream_monthly_revenue": "monthly_revenue",
    "stream_validate_raw_tables": "validate_raw_tables",
    "incremental_orders_merge": "clean_orders",
    "incremental_warehouse_refresh": "warehouse_load_counts",
    "ingest_raw_files": "raw_row_counts",
}


def _body(name: str) -> str | None:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def reference_sql(job: str) -> str | None:
    """The full DuckDB statement for ``job``, or None when its result has no exact statement."""
    body = _body(_FILE_FOR.get(job, job))
    if body is None:
        return None
    return (_HERE / "warehouse.sql").read_text() + "\n" + body


def reference_jobs() -> list[str]:
    """Every job name that has a reference statement."""
    names = set(_FILE_FOR)
    for folder in _FOLDERS:
        names.update(p.stem for p in folder.glob("*.sql") if p.stem != "warehouse")
    return sorted(n for n in names if reference_sql(n) is not None)
