"""The expected results of the ``discovery`` jobs in DuckDB SQL."""

from newslake.schemas import DELIVERY_TABLES

DISCOVER_FEED_FIELDS = """
WITH RECURSIVE bodies AS MATERIALIZED (SELECT poll_id, body FROM daily_pages WHERE json_valid(body)),
nodes AS MATERIALIZED (SELECT poll_id, n.id, n.parent, n.key, n.type FROM bodies, json_tree(body) n),
paths AS (
    SELECT poll_id, id, type, '$' AS path FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.poll_id, n.id, n.type, p.path || CASE p.type WHEN 'ARRAY' THEN '[]' ELSE '.' || n.key END
    FROM paths p JOIN nodes n ON n.poll_id = p.poll_id AND n.parent = p.id
)
SELECT path,
    CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
        WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
    count(*) AS num_values, count(DISTINCT poll_id) AS num_polls,
    min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id
FROM paths GROUP BY ALL
"""

_COLUMNS = [name for name in DELIVERY_TABLES["archive_rows"].names if name != "row_no"]

INFER_ARCHIVE_TYPES = rf"""
WITH header AS (SELECT unnest({_COLUMNS}) AS column_name, generate_subscripts({_COLUMNS}, 1)::INTEGER AS position),
filled AS (FROM archive_rows UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no)))) WHERE cell <> ''),
given AS (
    SELECT column_name, trim(cell, ' ') AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN TRY_CAST(bare AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(bare AS DOUBLE) END AS number
    FROM filled WHERE cell NOT IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null')
), counted AS (
    SELECT column_name, position, (SELECT count(*) FROM archive_rows) - count(bare) AS missing_count,
        count(bare) - count(whole) AS bigint_misfits,
        count(bare) - count(*) FILTER (isfinite(number)) AS double_misfits,
        count(bare) - count(*) FILTER (lower(bare) IN ('true', 'false')) AS boolean_misfits,
        CASE 0 WHEN count(bare) THEN 'string' WHEN bigint_misfits THEN 'bigint' WHEN double_misfits THEN 'double'
            WHEN boolean_misfits THEN 'boolean' ELSE 'string' END AS inferred_type,
        min(number) AS lowest, max(number) AS highest
    FROM header LEFT JOIN given USING (column_name) GROUP BY column_name, position
)
SELECT * EXCLUDE (lowest, highest),
    CASE WHEN inferred_type <> 'string' THEN missing_count
        ELSE (SELECT count(*) FROM archive_rows) - (SELECT count(*) FROM filled f WHERE f.column_name = c.column_name)
    END AS stored_nulls,
    CASE WHEN inferred_type IN ('bigint', 'double') THEN lowest END AS min_value,
    CASE WHEN inferred_type IN ('bigint', 'double') THEN highest END AS max_value
FROM counted c
"""
