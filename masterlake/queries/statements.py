"""DuckDB SQL reference implementations of the queries, which share no code with the Spark jobs."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_FILE = "shared_views.sql"
# Queries that read from a landing zone other than ``landing_files``.
_LANDING_ZONE_OVERRIDES = {"gold_posting_facts": "ledger_files"}


def load_sql_statements() -> dict[str, str]:
    """Load the available self-contained SQL statements by query name. They expect views named after the tables."""
    statements = {
        f.name.removesuffix(".sql"): f.read_text(encoding="utf-8")
        for f in _SQL_DIR.iterdir()
        if f.name != _SHARED_VIEWS_FILE
    }
    # An incremental refresh must produce the same counts as a full refresh.
    statements["nightly_incremental_refresh"] = statements["nightly_full_refresh"]
    return {
        name: with_shared_views(
            statements[name], _LANDING_ZONE_OVERRIDES.get(name, "landing_files")
        )
        for name in sorted(statements)
    }


def with_shared_views(statement: str, landing_table: str) -> str:
    """Prefix ``statement`` with the shared views that parse the files in ``landing_table``."""
    shared_views_sql = (
        (_SQL_DIR / _SHARED_VIEWS_FILE)
        .read_text(encoding="utf-8")
        .replace("FROM landing_files", f"FROM {landing_table}")
    )
    return f"{shared_views_sql}\nSELECT * FROM (\n{statement}\n)"
