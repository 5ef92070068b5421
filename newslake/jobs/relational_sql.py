"""DuckDB reference query for the expected contents of the relational article table after a load."""

from newslake.sources.deliveries_sql import instant, new_archive_documents

DATABASE_LOAD_ARTICLES = f"""
WITH {new_archive_documents()}
SELECT _id, pub_date, type_of_material, word_count, abstract, false AS is_new FROM articles
UNION ALL SELECT _id, {instant("pub_date")}, type_of_material, word_count, abstract, true FROM fresh
"""
