"""Schemas for the source documents and the store's eight tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
INSTANT = TimestampType()

ARTICLE_FIELDS = (
    "_id",
    "abstract",
    "web_url",
    "snippet",
    "lead_paragraph",
    "source",
    "pub_date",
    "document_type",
    "type_of_material",
    "word_count",
    "uri",
    "print_section",
    "print_page",
)
SECTION_NAME_FIELDS = ("section_name", "subsection_name", "news_desk")
HEADLINE_FIELDS = (
    "main",
    "kicker",
    "content_kicker",
    "print_headline",
    "name",
    "seo",
    "sub",
)
AUTHOR_NAME_FIELDS = ("firstname", "middlename", "lastname")
TERM_FIELDS = ("keyword_name", "keyword_value")
KEYWORD_FIELDS = (*TERM_FIELDS, "keyword_rank", "major")
DOCUMENT_FIELDS = (
    *ARTICLE_FIELDS,
    *SECTION_NAME_FIELDS,
    "headline",
    "keywords",
    "byline",
)


def record(names: Iterable[str], **types: DataType) -> StructType:
    """Build a struct of nullable fields, typed as strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


HEADLINE_SCHEMA = record(HEADLINE_FIELDS)
KEYWORD_SCHEMA = record(("name", "value", "rank", "major"), rank=INT)
PERSON_SCHEMA = record(
    (*AUTHOR_NAME_FIELDS, "qualifier", "title", "role", "organization", "rank"),
    rank=INT,
)
BYLINE_SCHEMA = record(
    ("original", "organization", "person"), person=ArrayType(PERSON_SCHEMA)
)
DOCUMENT_SCHEMA = record(
    DOCUMENT_FIELDS,
    word_count=INT,
    headline=HEADLINE_SCHEMA,
    keywords=ArrayType(KEYWORD_SCHEMA),
    byline=BYLINE_SCHEMA,
)

DELIVERY_TABLES = {
    "monthly_docs": StructType(
        [
            StructField("doc_seq", LONG),
            StructField("archive_year", INT),
            StructField("archive_month", INT),
        ]
        + DOCUMENT_SCHEMA.fields
    ),
    "daily_pages": record(
        ("poll_id", "fetched_at", "body"), poll_id=LONG, fetched_at=INSTANT
    ),
    "archive_rows": record(("row_no", *DOCUMENT_FIELDS), row_no=LONG),
    "export_lines": record(("line_no", "file_name", "line_text"), line_no=LONG),
}

# Parent tables precede the tables that reference them; loads publish in this order.
STORE_TABLES = {
    "articles": record(
        (*ARTICLE_FIELDS, "loaded_at"),
        pub_date=INSTANT,
        word_count=INT,
        loaded_at=INSTANT,
    ),
    "sections": record(
        ("section_id", *SECTION_NAME_FIELDS, "loaded_at"),
        section_id=LONG,
        loaded_at=INSTANT,
    ),
    "headlines": record(
        ("highlight_id", *HEADLINE_FIELDS, "article_id", "loaded_at"),
        highlight_id=LONG,
        loaded_at=INSTANT,
    ),
    "article_facts": record(
        ("article_id", "section_id", "highlight_id"), section_id=LONG, highlight_id=LONG
    ),
    "authors": record(
        ("authorid", *AUTHOR_NAME_FIELDS, "loaded_at"), loaded_at=INSTANT
    ),
    "article_authors": record(
        ("articleid", "authorid", "ranking", "loaded_at"),
        ranking=INT,
        loaded_at=INSTANT,
    ),
    "keywords": record(
        ("keyword_id", *KEYWORD_FIELDS, "loaded_at"),
        keyword_id=LONG,
        keyword_rank=INT,
        loaded_at=INSTANT,
    ),
    "article_keywords": record(
        ("article_id", "keyword_id", "loaded_at"), keyword_id=LONG, loaded_at=INSTANT
    ),
}

# The column that a load uses to look up existing rows in each table.
LOOKUP_COLUMNS = {"articles": "_id", "authors": "lastname", "keywords": "keyword_value"}


def response_schema(document_type: DataType) -> StructType:
    """The envelope ``{"response": {"docs": [...]}}`` in which the archive and the feed deliver documents."""
    return record(
        ["response"], response=record(["docs"], docs=ArrayType(document_type))
    )
