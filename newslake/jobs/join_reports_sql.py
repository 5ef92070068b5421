"""DuckDB reference query for ``join_reports`` that fully recomputes the reports for each load year."""

from newslake.sources.deliveries_sql import to_utc

_LOAD_YEAR = f"coalesce(year({to_utc('loaded_at')}), 0)::INTEGER"

MAINTAIN_JOIN_REPORTS = f"""
WITH a AS (SELECT *, {_LOAD_YEAR} AS y FROM articles), s AS (SELECT *, {_LOAD_YEAR} AS y FROM sections),
    w AS (SELECT *, {_LOAD_YEAR} AS y FROM authors), l AS (SELECT *, {_LOAD_YEAR} AS y FROM article_authors),
    f AS (SELECT article_id, section_id, coalesce(y, 0) AS y FROM article_facts LEFT JOIN a ON _id = article_id),
    years(load_year) AS (SELECT y FROM a UNION SELECT y FROM s UNION SELECT y FROM w UNION SELECT y FROM l
        UNION SELECT y FROM f)
SELECT load_year, 'articles_by_section' AS report, section_name AS group_key, NULL::VARCHAR AS firstname,
    NULL::VARCHAR AS lastname, count(article_id) AS num_articles, NULL::DOUBLE AS avg_word_count
FROM f JOIN s USING (section_id) JOIN years ON greatest(f.y, s.y) <= load_year
GROUP BY load_year, section_name
UNION ALL
SELECT load_year, 'author_stats', authorid, firstname, lastname, count(*), avg(word_count)
FROM l JOIN a ON _id = articleid JOIN w USING (authorid) JOIN years ON greatest(l.y, a.y, w.y) <= load_year
GROUP BY load_year, authorid, firstname, lastname
UNION ALL
SELECT load_year, 'top_author_per_desk', news_desk, firstname, lastname, count(*), NULL
FROM f JOIN s USING (section_id) JOIN l ON articleid = article_id JOIN w USING (authorid)
    JOIN years ON greatest(f.y, s.y, l.y, w.y) <= load_year
WHERE news_desk IS NOT NULL
GROUP BY load_year, news_desk, firstname, lastname
QUALIFY row_number() OVER (
    PARTITION BY load_year, news_desk ORDER BY count(*) DESC, firstname NULLS LAST, lastname NULLS LAST
) = 1
"""
