"""DuckDB reference SQL over the export tables, used to verify query results independently of Spark."""

import re
from importlib.resources import files

_SQL_FOLDER = files("fleetgauge.plans") / "sql"


def build_reference_sql(name: str, **overrides: str) -> str:
    """Build a single statement for ``sql/<name>.sql``, with the SQL files it depends on as preceding CTEs.

    ``overrides`` maps CTE names to SQL to use instead of the corresponding files.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = overrides.get(cte_name) or (_SQL_FOLDER / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency not in ctes and (_SQL_FOLDER / f"{dependency}.sql").is_file():
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _build_report_readings_sql(*load_predicates: str) -> str:
    """Build SQL for the report summaries after each load, given one cumulative ``exported_at`` predicate per load."""
    capture_queries = [
        f"SELECT DISTINCT * FROM server_info WHERE exported_at {predicate}"
        for predicate in load_predicates
    ]
    summary_queries = [
        build_reference_sql("report_reach", complete_captures=captures_sql)
        for captures_sql in capture_queries
    ]
    return "\nUNION ALL\n".join(
        f"SELECT {load_number} AS load_number, * FROM ({sql})"
        for load_number, sql in enumerate(summary_queries, start=1)
    )


# Expected report summaries after each of two morning runs, and then after loading all captures.
REPORT_READINGS_SQL = _build_report_readings_sql(
    "<= '2024-03-09 06:00:00'", "<= '2024-03-10 06:00:00'", "IS NOT NULL"
)

# Expected report summaries before and after loading the last export batch.
LAST_DELIVERY_READINGS_SQL = _build_report_readings_sql(
    "< (SELECT max(exported_at) FROM server_info)", "IS NOT NULL"
)
