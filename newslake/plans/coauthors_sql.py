"""DuckDB SQL equivalents of the coauthorship graph analyses."""

from newslake.plans.views_sql import components

_WEIGHTS_CTE = """credits AS (SELECT DISTINCT articleid, authorid FROM article_authors JOIN authors USING (authorid)),
weights AS (
    SELECT x.authorid AS a, y.authorid AS b, count(*) / sum(count(*)) OVER (PARTITION BY x.authorid) AS portion
    FROM credits x JOIN credits y ON x.articleid = y.articleid AND x.authorid <> y.authorid
    GROUP BY x.authorid, y.authorid
)"""

COAUTHOR_PAIRS = """
WITH credits AS (
    SELECT articleid, authorid, pub_date, count(*) OVER (PARTITION BY authorid) AS n
    FROM article_authors JOIN authors USING (authorid) JOIN articles ON articleid = _id
    GROUP BY articleid, authorid, pub_date
)
SELECT x.authorid AS author_a, y.authorid AS author_b, count(*) AS shared_articles,
    count(*) / (x.n + y.n - count(*)) AS overlap, min(x.pub_date) AS first_shared, max(x.pub_date) AS last_shared
FROM credits x JOIN credits y ON x.articleid = y.articleid AND x.authorid < y.authorid
GROUP BY x.authorid, y.authorid, x.n, y.n
"""

COAUTHOR_GROUPS = f"""
WITH RECURSIVE {_WEIGHTS_CTE}, {components("weights")}
SELECT authorid, coalesce(component, authorid) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM authors LEFT JOIN components ON node = authorid
"""

AUTHOR_INFLUENCE = f"""
WITH RECURSIVE {_WEIGHTS_CTE}, members AS (SELECT a AS authorid, count(*) AS coauthors FROM weights GROUP BY a),
scores(iteration, authorid, score) AS (
    SELECT 0, authorid, 1 / (SELECT count(*) FROM members) FROM members
    UNION ALL
    SELECT iteration + 1, b, 0.15 / (SELECT count(*) FROM members) + 0.85 * sum(score * portion)
    FROM scores JOIN weights ON a = authorid WHERE iteration < 20 GROUP BY iteration, b
)
SELECT authorid, coauthors, score FROM scores JOIN members USING (authorid) WHERE iteration = 20
"""
