"""Tests for case- and accent-insensitive author name matching. All names are fictional."""

from newslake.jobs import lookups
from newslake.sources.database import Database
from tests.support import make_df, collect_sorted_tuples

NAMES_SCHEMA = "firstname string, middlename string, lastname string"


def test_matching_ignores_case_and_accents_but_not_whitespace_or_punctuation(
    spark, store, results
):
    stored_authors = [
        ("1", "Zoë", None, "de Lima"),
        ("2", "ZOE", "", "DE LIMA"),
        ("3", "Zoe", "", "de Lima"),
    ]
    store.replace(
        "authors", make_df(spark, f"authorid string, {NAMES_SCHEMA}", stored_authors)
    )
    lookups.publish_collated_authors(store, results)
    authors_df = Database(spark, results.path).read(lookups.COLLATED_AUTHORS_TABLE)
    assert (
        sorted(row[:4] for row in authors_df.where("firstname = 'zoe'").collect())
        == stored_authors
    )
    assert store.read("authors").where("firstname = 'zoe'").isEmpty()

    input_names = [
        ("Zoë", "", "de lima"),
        *[("Zoë", "", "de Lima")] * 2,
        ("Z.", "", "de Lima"),
    ]
    input_names += [
        ("Zoe", "", "de Lima "),
        ("Zoe", "", "de-Lima"),
        ("Zoe", "", "deLima"),
    ]
    links_df = make_df(
        spark,
        "articleid string, authorid string",
        [("a", "1"), ("a", "2"), ("b", "2"), ("c", "3")],
    )
    matches = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            lookups.match_names(
                make_df(spark, NAMES_SCHEMA, input_names), authors_df, links_df
            )
        )
    }
    assert matches.pop(input_names[0]) == (1, 2, 0, "1", 2) and matches.pop(
        input_names[1]
    ) == (2, 2, 1, "1", 2)
    assert list(matches.values()) == [(1, 0, 0, None, 0)] * 4
