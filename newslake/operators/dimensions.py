"""Get-or-create key resolution for the section, keyword and author dimensions.

Each resolver returns one row per distinct natural key in a batch, with its id and an ``is_new`` flag. New rows
are inserted into the dimension, and the full result is the id lookup for the link and fact tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslake.operators.keys import (
    first_per_key,
    lookup,
    prefilter_by_batch_keys,
    push_down_batch_filter,
)
from newslake.operators.numbering import assign_sequential_ids
from newslake.schemas import AUTHOR_NAME_FIELDS
from newslake.sources.folders import Scratch


def _lookup_stored_ids(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Look up each key's stored id and flag new keys. A key stored under several ids resolves to the lowest."""
    ids_df = (
        prefilter_by_batch_keys(stored_df, batch_df, keys)
        .groupBy(*keys)
        .agg(F.min(id_column).alias(id_column))
    )
    return lookup(batch_df, ids_df, keys, "left").withColumn(
        "is_new", F.isnull(id_column)
    )


def resolve_surrogate_keys(
    batch_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    max_id: int,
    scratch: Scratch,
) -> DataFrame:
    """Resolve natural keys to a dimension's integer surrogate keys.

    New keys get sequential ids after ``max_id``, ordered by their first ``arrival``, and take their other
    columns from that first occurrence.
    """
    resolved_df = _lookup_stored_ids(
        first_per_key(batch_df, keys, "arrival"), stored_df, keys, id_column
    )
    new_keys_first = [F.desc("is_new"), "arrival"]
    numbered_df = assign_sequential_ids(
        resolved_df, "_next_id", new_keys_first, scratch, max_id
    )
    return numbered_df.withColumn(id_column, F.coalesce(id_column, "_next_id")).drop(
        "_next_id", "arrival"
    )


def generate_author_id(load_label: str = "") -> Column:
    """Hash the three name fields into a deterministic id that is stable across retries of a load.

    The hash includes the load label, so the id cannot collide with an earlier row whose name has since been edited.
    """
    return F.sha2(
        F.to_json(F.array(F.lit(load_label), *AUTHOR_NAME_FIELDS)), 256
    ).substr(1, 32)


def resolve_authors(
    persons_df: DataFrame, stored_df: DataFrame, load_label: str, scratch: Scratch
) -> DataFrame:
    """Resolve author ids by the three name fields, treating stored nulls as ``''``."""
    names_df = persons_df.select(*AUTHOR_NAME_FIELDS).distinct()
    stored_df = push_down_batch_filter(stored_df, names_df, "lastname").fillna(
        "", AUTHOR_NAME_FIELDS
    )
    resolved_df = _lookup_stored_ids(
        names_df, stored_df, AUTHOR_NAME_FIELDS, "authorid"
    )
    return scratch.save(
        resolved_df.withColumn(
            "authorid", F.coalesce("authorid", generate_author_id(load_label))
        )
    )
