"""The expected results of the CSV export imports in DuckDB SQL."""

from newslake.sources.deliveries_sql import leading_date, rounded_count

_CSV_FIELD_PATTERN = r',("(?:[^"]|"")*"|[^",\n][^,\n]*|)'

# Parses each line into the field list ``f``, which is null if the line is not valid CSV.
_RECORDS_CTE = f"""lines AS (
    SELECT *, ',' || if(file_name = 'keywords.csv', left(line_text, -1), line_text) AS fields FROM export_lines
), records AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(fields, '({_CSV_FIELD_PATTERN})+') THEN [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(fields, '{_CSV_FIELD_PATTERN}', 1)
    ] END AS f
    FROM lines
), flawed AS (
    SELECT *, CASE
        WHEN len(f) IS DISTINCT FROM 15 THEN 'malformed'
        WHEN f[3] = 'web_url' AND f[11] = 'lead_paragraph' THEN 'header'
        WHEN f[14] IS NULL THEN 'blank_id'
        WHEN f[6] IS NOT NULL AND f[6] NOT IN (
            SELECT f[4] FROM records WHERE file_name = 'section.csv' AND len(f) = 4 AND f[4] IS NOT NULL
        ) THEN 'unknown_section'
    END AS flaw
    FROM records WHERE file_name = 'article.csv'
), screened AS (SELECT *, min(line_no) OVER (PARTITION BY flaw, f[14]) AS first_line FROM flawed)"""


def _parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS {data_type}) END"


def _rejects_sql(
    file_name: str, fields: int, id_field: int, blank: str = "false"
) -> str:
    return f"""
WITH {_RECORDS_CTE}, numbered AS (
    SELECT *, if(len(f) = {fields}, {_parse_integer_sql(f"f[{id_field}]")}, NULL) AS id
    FROM records WHERE file_name = '{file_name}'
), judged AS (
    SELECT *, min(line_no) OVER (PARTITION BY id) AS first_line, CASE
        WHEN len(f) IS DISTINCT FROM {fields} THEN 'malformed'
        WHEN id IS NULL THEN 'unnumbered'
        WHEN line_no > first_line THEN 'repeated_id'
        WHEN {blank} THEN 'blank'
    END AS reason
    FROM numbered
)
SELECT line_no, reason, if(reason = 'repeated_id', first_line, NULL) AS kept_line_no, line_text
FROM judged WHERE reason IS NOT NULL
"""


KEYWORD_EXPORT_REJECTS = _rejects_sql("keywords.csv", fields=6, id_field=1)
SECTION_EXPORT_REJECTS = _rejects_sql(
    "section.csv", fields=4, id_field=4, blank="list_count(f[1:3]) = 0"
)

IMPORT_SECTION_EXPORT = f"""
WITH {_RECORDS_CTE}
FROM (
    SELECT DISTINCT ON (section_id) {_parse_integer_sql("f[4]")} AS section_id,
        f[1] AS section_name, f[2] AS subsection_name, f[3] AS news_desk
    FROM records WHERE file_name = 'section.csv' AND len(f) = 4 ORDER BY line_no
)
WHERE section_id IS NOT NULL AND coalesce(section_name, subsection_name, news_desk) IS NOT NULL
"""

IMPORT_ARTICLE_EXPORT = f"""
WITH {_RECORDS_CTE}
SELECT f[14] AS _id, f[1] AS snippet, {rounded_count("f[2]")} AS word_count, f[3] AS web_url,
    f[4] AS print_section, f[5] AS uri, section_id, f[8] AS source, f[9] AS document_type,
    f[10] AS type_of_material, f[11] AS lead_paragraph, {leading_date("f[12]")} AS pub_date, f[13] AS abstract,
    f[15] AS print_page
FROM screened LEFT JOIN ({IMPORT_SECTION_EXPORT}) ON section_id = {_parse_integer_sql("f[6]")}
WHERE flaw IS NULL AND line_no = first_line
"""

ARTICLE_EXPORT_REJECTS = f"""
WITH {_RECORDS_CTE}
SELECT line_no, coalesce(flaw, 'repeated_id') AS reason, if(flaw IS NULL, first_line, NULL) AS kept_line_no, line_text
FROM screened WHERE flaw IS NOT NULL OR line_no > first_line
"""

IMPORT_KEYWORD_EXPORT = f"""
WITH {_RECORDS_CTE}
FROM (
    SELECT DISTINCT ON (keyword_id) {_parse_integer_sql("f[1]")} AS keyword_id, f[6] AS article_id, f[2] AS keyword_name,
        f[3] AS keyword_value, {_parse_integer_sql("f[4]", "INTEGER")} AS keyword_rank, f[5] AS major
    FROM records WHERE file_name = 'keywords.csv' AND len(f) = 6 ORDER BY line_no
)
WHERE keyword_id IS NOT NULL AND article_id IN (SELECT f[14] FROM flawed WHERE flaw IS NULL OR flaw = 'unknown_section')
"""

LOAD_EXPORTS_INTO_STORE = f"""
SELECT _id, pub_date, word_count, section_name, subsection_name, news_desk, count(keyword_id) AS num_keywords
FROM ({IMPORT_ARTICLE_EXPORT}) ANTI JOIN articles USING (_id)
    LEFT JOIN ({IMPORT_SECTION_EXPORT}) USING (section_id) LEFT JOIN ({IMPORT_KEYWORD_EXPORT}) ON article_id = _id
GROUP BY ALL
"""
