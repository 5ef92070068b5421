"""DuckDB reference query for ``incremental``: a full recompute that the incremental counts must match."""

from newslake.sources.deliveries_sql import instant, month

INCREMENTAL_REPORT_REFRESH = f"""
WITH fresh AS (
    SELECT DISTINCT ON (_id) * FROM monthly_docs ANTI JOIN articles USING (_id) WHERE _id <> ''
    ORDER BY archive_year, archive_month, doc_seq
)
SELECT {month("pub_date")} AS publication_month, type_of_material,
    count(*) AS num_articles, count(*) FILTER (added) AS added_articles
FROM (
    SELECT pub_date, type_of_material, false AS added FROM articles
    UNION ALL SELECT {instant("pub_date")}, type_of_material, true FROM fresh
)
GROUP BY ALL
"""
