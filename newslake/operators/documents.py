"""Flatten nested article documents into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslake.functions.text import is_filled
from newslake.operators.keys import first_per_key
from newslake.schemas import ARTICLE_FIELDS, AUTHOR_NAME_FIELDS, SECTION_NAME_FIELDS


def deduplicate_documents(documents: DataFrame, order_by: str) -> DataFrame:
    """Keep the first document per ``_id``, ordered by ``order_by``. Documents without an id are dropped."""
    return first_per_key(documents.where(is_filled("_id")), ["_id"], order_by)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten nested structs into ``parent_child`` columns. Arrays are left unchanged."""

    def iter_leaf_columns(schema: StructType, parent_path: tuple[str, ...]):
        for field in schema:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, path)
            else:
                yield F.col(".".join(f"`{part}`" for part in path)).alias(
                    "_".join(path)
                )

    return documents.select(*iter_leaf_columns(documents.schema, ()))


def project_articles(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the scalar fields of each document."""
    return documents.select(*keep, *ARTICLE_FIELDS, *SECTION_NAME_FIELDS)


def flatten_headline(documents: DataFrame, keep: Sequence[str] = ("_id",)) -> DataFrame:
    """Return one row per document with the seven headline fields, which are null if it has no headline."""
    return documents.select(*keep, "headline.*")


def _explode_entries(
    documents: DataFrame, array_column: str, keep: Sequence[str]
) -> DataFrame:
    """Explode an array into one row per non-null ``entry`` struct, with its 1-based ``position``."""
    exploded_df = documents.select(
        *keep, F.posexplode(array_column).alias("position", "entry")
    )
    return exploded_df.where(F.isnotnull("entry")).withColumn(
        "position", F.col("position") + 1
    )


def explode_keywords(documents: DataFrame, keep: Sequence[str] = ("_id",)) -> DataFrame:
    """Return one row per document keyword, including duplicates, using the store's column names."""
    return _explode_entries(documents, "keywords", keep).selectExpr(
        *keep,
        "position",
        "entry.name as keyword_name",
        "entry.value as keyword_value",
        "entry.rank as keyword_rank",
        "entry.major",
    )


def explode_persons(documents: DataFrame, keep: Sequence[str] = ("_id",)) -> DataFrame:
    """Return one row per person in each byline, including duplicates. Null name fields become ``''``."""
    persons_df = _explode_entries(documents, "byline.person", keep).select(
        *keep, "position", "entry.*"
    )
    return persons_df.fillna("", AUTHOR_NAME_FIELDS)


def explode_byline(documents: DataFrame, keep: Sequence[str] = ("_id",)) -> DataFrame:
    """Like ``explode_persons``, but add the byline-level ``original`` and ``organization_byline`` columns.

    A null rank becomes 0, and null strings other than ``qualifier`` and ``title`` become ``''``.
    """
    byline_columns = {
        "original": F.col("byline.original"),
        "organization_byline": F.col("byline.organization"),
    }
    persons_df = explode_persons(
        documents.withColumns(byline_columns), [*keep, *byline_columns]
    )
    return persons_df.fillna("", ["role", "organization", *byline_columns]).fillna(
        0, ["rank"]
    )
