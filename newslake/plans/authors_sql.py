"""DuckDB SQL equivalents of the author analyses."""

from newslake.plans.views_sql import ARTICLE_SECTIONS_CTE, components

AUTHOR_PROFILES = f"""
WITH {ARTICLE_SECTIONS_CTE}, credits AS (
    SELECT authorid, articleid, pub_date, coalesce(bool_or(ranking = 1), false) AS leads,
        count(*) OVER (PARTITION BY articleid) = 1 AS solo
    FROM article_authors JOIN authors USING (authorid) JOIN articles ON articleid = _id
    GROUP BY authorid, articleid, pub_date
), homes AS (
    SELECT DISTINCT ON (authorid) authorid, news_desk, count(*) AS n
    FROM credits JOIN placed ON article_id = articleid WHERE news_desk <> ''
    GROUP BY ALL ORDER BY n DESC, news_desk
)
SELECT authorid, count(*) AS num_articles, count(*) FILTER (leads) AS lead_articles,
    count(*) FILTER (solo) AS solo_articles, min(pub_date) AS first_published, max(pub_date) AS last_published,
    news_desk AS home_desk, coalesce(n, 0) AS home_desk_articles
FROM credits LEFT JOIN homes USING (authorid) GROUP BY ALL
"""

AUTHOR_SPELLING_GROUPS = """
WITH grouped AS (
    SELECT authorid, firstname, middlename, lastname,
        min(authorid) OVER alike AS group_id, count(*) OVER alike AS group_size
    FROM authors
    WINDOW alike AS (PARTITION BY lower(strip_accents(coalesce(firstname, ''))),
        lower(strip_accents(coalesce(middlename, ''))), lower(strip_accents(coalesce(lastname, ''))))
), reach AS (
    SELECT group_id, count(DISTINCT articleid) AS group_articles
    FROM grouped LEFT JOIN article_authors USING (authorid) GROUP BY ALL
)
SELECT grouped.*, group_articles FROM grouped JOIN reach USING (group_id) WHERE group_size > 1
"""

AUTHOR_IDENTITY_GROUPS = f"""
WITH RECURSIVE desks AS (
    SELECT DISTINCT authorid, news_desk, lower(firstname) AS given, lower(lastname) AS family,
        left(lower(coalesce(middlename, '')), 1) AS initial
    FROM authors JOIN article_authors USING (authorid) JOIN article_facts ON article_id = articleid
        JOIN sections USING (section_id)
    WHERE news_desk <> '' AND firstname <> '' AND lastname <> ''
), matched_ids AS (
    SELECT x.authorid AS a, y.authorid AS b FROM desks x JOIN desks y USING (news_desk, given, family)
    WHERE x.initial = y.initial OR x.initial = '' OR y.initial = ''
), {components("matched_ids")}
SELECT authorid, coalesce(component, authorid) AS person_id, count(*) OVER (PARTITION BY person_id) AS group_size
FROM authors LEFT JOIN components ON node = authorid
"""
