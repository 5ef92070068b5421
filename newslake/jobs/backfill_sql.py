"""DuckDB SQL equivalents of the backfill jobs that do not parse Python literals."""

COMPLETE_ARCHIVE_ROWS = """
SELECT first_row AS row_no, _id, copies FROM (
    SELECT * EXCLUDE (row_no), min(row_no) AS first_row, count(*) AS copies
    FROM archive_rows WHERE COLUMNS(* EXCLUDE (row_no)) <> '' GROUP BY ALL
)
"""

ARCHIVE_ARTICLE_SECTIONS = """
SELECT DISTINCT ON (_id) _id, nullif(section_name, '') AS section_name FROM archive_rows WHERE _id <> '' ORDER BY row_no
"""
