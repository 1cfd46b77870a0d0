"""Independent DuckDB SQL for loading and validating the raw extracts, over the raw tables as
views."""

from emporium.plans.quality.suite import ORDER_STATUSES
from emporium.sources.extracts import REQUIRED_COLUMNS
from emporium.sources.schemas import RAW_TABLES, TIMESTAMP_COLUMNS

LOAD_RAW_EXTRACTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'loaded' AS status, count(*) AS rows_loaded FROM {t}" for t in RAW_TABLES)


def _valid(table: str) -> str:
    tests = [f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS[table]]
    if table == "order_headers":
        statuses = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
        tests.append(f"order_status IN ({statuses})")
    tests += [f"({c} IS NULL OR try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)" for c in TIMESTAMP_COLUMNS.get(table, ())]
    return " AND ".join(tests) if tests else "true"


VALIDATE_RAW_EXTRACTS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE {_valid(t)}) AS rows_valid,
       count(*) - count(*) FILTER (WHERE {_valid(t)}) AS rows_quarantined FROM {t}""" for t in RAW_TABLES)
