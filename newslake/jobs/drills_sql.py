"""Row counts that an uninterrupted load adds to each table, in DuckDB SQL. The recovery drills must match them."""

from newslake.sources.deliveries_sql import (
    ENTRIES_CTE,
    FEED_CTE,
    names,
    new_archive_documents,
)


def _rows_added_sql(
    section_key: str, source_keyword_key: str, target_keyword_key: str
) -> str:
    added_rows_queries = {
        "articles": "FROM fresh",
        "sections": f"SELECT {section_key} FROM fresh EXCEPT SELECT {section_key} FROM sections",
        "headlines": "FROM fresh",
        "article_facts": "FROM fresh",
        "authors": f"SELECT {names('persons')} FROM persons EXCEPT SELECT {names('authors')} FROM authors",
        "article_authors": f"SELECT DISTINCT _id, {names('persons')} FROM persons",
        "keywords": f"SELECT {source_keyword_key} FROM uses EXCEPT SELECT {target_keyword_key} FROM keywords",
        "article_keywords": f"SELECT DISTINCT _id, {source_keyword_key} FROM uses",
    }
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before, "
        f"(SELECT count(*) FROM ({query})) AS rows_added"
        for table, query in added_rows_queries.items()
    )


MONTHLY_LOAD_RESTART = f"""
WITH {new_archive_documents()}, {ENTRIES_CTE}
SELECT *, 0::BIGINT AS added_by_replay
FROM ({_rows_added_sql("section_name, news_desk", "name, value", "keyword_name, keyword_value")})
"""

DAILY_LOAD_RESTART = (
    f"WITH {FEED_CTE}, fresh AS (FROM first_fed ANTI JOIN articles USING (_id)), {ENTRIES_CTE}\n"
    + _rows_added_sql(
        "section_name, subsection_name, news_desk",
        "coalesce(name, ''), coalesce(value, ''), rank, coalesce(major, '')",
        "coalesce(keyword_name, ''), coalesce(keyword_value, ''), keyword_rank, coalesce(major, '')",
    )
)
