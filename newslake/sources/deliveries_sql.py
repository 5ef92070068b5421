"""DuckDB SQL fragments for parsing the recorded deliveries, shared by the ``*_sql`` modules.

Those modules are simple reference implementations that are not designed to scale. Tests compare job output to them.
"""


def instant(expr: str) -> str:
    """Return SQL that parses an ISO datetime with a UTC offset into a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:?\d\d)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def leading_date(expr: str) -> str:
    """Return SQL that parses the date at the start of a string, or null if missing or invalid."""
    return rf"TRY_CAST(regexp_extract({expr}, '^\d{{4}}-\d\d-\d\d') AS DATE)"


def rounded_count(expr: str) -> str:
    """Return SQL that rounds a plain decimal string to the nearest 32-bit integer, or null if invalid."""
    rounded_expr = f"TRY_CAST(round(TRY_CAST({expr} AS DECIMAL(38, 18))) AS INTEGER)"
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)') THEN {rounded_expr} END"


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"timezone('UTC', {timestamp_expr})"


def month(timestamp_expr: str) -> str:
    """Return SQL that formats a timestamp's UTC month as ``yyyy-MM``."""
    return f"strftime({to_utc(timestamp_expr)}, '%Y-%m')"


def names(alias: str) -> str:
    """Return SQL that selects the three author name columns from ``alias``, coalescing nulls to ``''``."""
    return ", ".join(
        f"coalesce({alias}.{name}, '') AS {name}"
        for name in ("firstname", "middlename", "lastname")
    )


def new_archive_documents(condition: str = "true") -> str:
    """Return the ``fresh`` CTE: the first document matching ``condition`` for each article not yet in the store."""
    return f"""fresh AS (
    SELECT * FROM monthly_docs
    WHERE {condition} AND _id <> '' AND _id NOT IN (SELECT _id FROM articles)
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY doc_seq) = 1
)"""


_DOCUMENTS_JSON_SCHEMA = """[{
    "_id": "VARCHAR", "abstract": "VARCHAR", "web_url": "VARCHAR", "snippet": "VARCHAR",
    "lead_paragraph": "VARCHAR", "source": "VARCHAR", "pub_date": "VARCHAR", "document_type": "VARCHAR",
    "type_of_material": "VARCHAR", "word_count": "INTEGER", "uri": "VARCHAR", "print_section": "VARCHAR",
    "print_page": "VARCHAR", "section_name": "VARCHAR", "subsection_name": "VARCHAR", "news_desk": "VARCHAR",
    "headline": {"main": "VARCHAR", "kicker": "VARCHAR", "content_kicker": "VARCHAR",
        "print_headline": "VARCHAR", "name": "VARCHAR", "seo": "VARCHAR", "sub": "VARCHAR"},
    "keywords": [{"name": "VARCHAR", "value": "VARCHAR", "rank": "INTEGER", "major": "VARCHAR"}],
    "byline": {"original": "VARCHAR", "organization": "VARCHAR", "person": [{"firstname": "VARCHAR",
        "middlename": "VARCHAR", "lastname": "VARCHAR", "qualifier": "VARCHAR", "title": "VARCHAR",
        "role": "VARCHAR", "organization": "VARCHAR", "rank": "INTEGER"}]}
}]"""

# CTEs: ``polls`` (docs is null for a failed poll), ``fed`` (all documents) and ``first_fed`` (deduplicated by _id).
FEED_CTE = f"""polls AS MATERIALIZED (
    SELECT poll_id, fetched_at,
        CASE WHEN json_valid(body) THEN from_json(json_extract(body, '$.response.docs'), '{_DOCUMENTS_JSON_SCHEMA}') END AS docs
    FROM daily_pages
), fed AS (
    SELECT poll_id, fetched_at, position::INTEGER AS position, doc.*
    FROM (SELECT poll_id, fetched_at, generate_subscripts(docs, 1) AS position, unnest(docs) AS doc FROM polls)
), first_fed AS (
    SELECT * FROM fed WHERE _id <> '' QUALIFY row_number() OVER (PARTITION BY _id ORDER BY poll_id, position) = 1
)"""

# CTEs: ``persons`` and ``uses`` unnest the non-null byline and keyword entries. Requires the ``fresh`` CTE.
ENTRIES_CTE = f"""persons AS (
    SELECT _id, {names("p")}, p.rank FROM (SELECT _id, unnest(byline.person) AS p FROM fresh) WHERE p IS NOT NULL
), uses AS (
    SELECT _id, place, k.*
    FROM (SELECT _id, generate_subscripts(keywords, 1) AS place, unnest(keywords) AS k FROM fresh)
    WHERE k IS NOT NULL
)"""
