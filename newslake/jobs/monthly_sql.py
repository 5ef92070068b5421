"""DuckDB reference queries for the expected results of the monthly loads."""

from newslake.sources.deliveries_sql import (
    ENTRIES_CTE,
    instant,
    names,
    new_archive_documents,
    to_utc,
)

MONTHLY_LOAD = f"""
WITH {new_archive_documents("archive_year = 2024 AND archive_month = 4")}, {ENTRIES_CTE}
SELECT _id, {instant("pub_date")} AS pub_date, word_count, section_name, news_desk, headline.main,
    (SELECT count(DISTINCT (firstname, middlename, lastname)) FROM persons p WHERE p._id = fresh._id) AS num_authors,
    (SELECT count(DISTINCT (name, value)) FROM uses u WHERE u._id = fresh._id) AS num_keywords
FROM fresh
"""

MONTHLY_STAGE_DOCUMENTS = f"""
SELECT doc_seq, _id, strftime({to_utc(instant("pub_date"))}, '%Y-%m-%dT%H:%M:%SZ') AS pub_date,
    section_name, news_desk, word_count, headline.main, headline.kicker,
    coalesce(list_count(keywords), 0) AS keyword_rows, coalesce(list_count(byline.person), 0) AS person_rows
FROM monthly_docs
"""

# Expected output of ``monthly_load_authors``, excluding the IDs of new authors, which are opaque.
NEW_AUTHOR_LINKS = f"""
WITH {new_archive_documents()}, {ENTRIES_CTE},
known AS (SELECT {names("authors")}, min(authorid) AS stored_authorid FROM authors GROUP BY ALL)
SELECT _id AS articleid, firstname, middlename, lastname, min(coalesce(rank, 0)) AS ranking, stored_authorid
FROM persons LEFT JOIN known USING (firstname, middlename, lastname) GROUP BY ALL
"""

MONTHLY_LOAD_KEYWORDS = f"""
WITH {new_archive_documents()}, {ENTRIES_CTE}, known AS (
    SELECT DISTINCT ON (term) [keyword_name, keyword_value] AS term, keyword_id, major FROM keywords ORDER BY keyword_id
), used AS (SELECT _id, doc_seq, place, [name, value] AS term, major FROM uses JOIN fresh USING (_id)),
created AS (
    SELECT term,
        (SELECT coalesce(max(keyword_id), 0) FROM keywords) + row_number() OVER (ORDER BY doc_seq, place) AS keyword_id,
        major
    FROM (SELECT DISTINCT ON (term) * FROM used ANTI JOIN known USING (term) ORDER BY doc_seq, place)
)
SELECT DISTINCT _id AS article_id, keyword_id, term[1] AS keyword_name, term[2] AS keyword_value, k.major, is_new
FROM used JOIN (SELECT *, false AS is_new FROM known UNION ALL SELECT *, true FROM created) k USING (term)
"""

MONTHLY_LOAD_FACTS = f"""
WITH {new_archive_documents()}, matched AS (
    SELECT *, min(doc_seq) OVER (PARTITION BY section_name, news_desk) AS first_use, (
        SELECT min(section_id) FROM sections s
        WHERE s.section_name IS NOT DISTINCT FROM f.section_name AND s.news_desk IS NOT DISTINCT FROM f.news_desk
    ) AS known_id
    FROM fresh f
)
SELECT _id AS article_id,
    coalesce(known_id, (SELECT coalesce(max(section_id), 0) FROM sections)
        + dense_rank() OVER (PARTITION BY known_id ORDER BY first_use)) AS section_id,
    (SELECT coalesce(max(highlight_id), 0) FROM headlines) + row_number() OVER (ORDER BY doc_seq) AS highlight_id,
    known_id IS NULL AS new_section, headline.main
FROM matched
"""

MONTHLY_CATCH_UP = f"""
WITH delivered AS (SELECT archive_year * 100 + archive_month AS batch, * FROM monthly_docs),
fresh AS (SELECT DISTINCT ON (_id) * FROM delivered WHERE _id <> '' ORDER BY batch, doc_seq), {ENTRIES_CTE},
credits AS (SELECT DISTINCT batch, _id, firstname, middlename, lastname FROM persons JOIN fresh USING (_id)),
tags AS (SELECT DISTINCT batch, _id, name, value FROM uses JOIN fresh USING (_id)),
new_sections AS (SELECT min(batch) AS batch FROM fresh GROUP BY section_name, news_desk),
new_authors AS (SELECT min(batch) AS batch FROM credits GROUP BY firstname, middlename, lastname),
new_keywords AS (SELECT min(batch) AS batch FROM tags GROUP BY name, value)
SELECT archive_year, archive_month, delivered,
    (SELECT count(*) FROM fresh WHERE batch = m.batch) AS added_articles,
    (SELECT count(*) FROM new_sections WHERE batch = m.batch) AS added_sections,
    (SELECT count(*) FROM fresh WHERE batch = m.batch) AS added_headlines,
    (SELECT count(*) FROM fresh WHERE batch = m.batch) AS added_article_facts,
    (SELECT count(*) FROM new_authors WHERE batch = m.batch) AS added_authors,
    (SELECT count(*) FROM credits WHERE batch = m.batch) AS added_article_authors,
    (SELECT count(*) FROM new_keywords WHERE batch = m.batch) AS added_keywords,
    (SELECT count(*) FROM tags WHERE batch = m.batch) AS added_article_keywords
FROM (SELECT batch, archive_year, archive_month, count(*) AS delivered FROM delivered GROUP BY ALL) m
"""
