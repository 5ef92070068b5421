"""DuckDB reference queries for the ``publishing`` jobs."""

from newslake.jobs.drills_sql import MONTHLY_LOAD_RESTART
from newslake.schemas import STORE_TABLES

PUBLISH_STORE_CATALOG = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, {position} AS position,
        '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count(*) - count("{column.name}") AS null_count, count(*) FILTER ("{column.name}"::VARCHAR = '') AS empty_count,
        count(DISTINCT "{column.name}") AS distinct_count
    FROM {table}
    """
    for table, schema in STORE_TABLES.items()
    for position, column in enumerate(schema, start=1)
)

UPDATE_STORE_CATALOG = (
    f"SELECT table_name, rows_before, rows_added FROM ({MONTHLY_LOAD_RESTART})"
)
