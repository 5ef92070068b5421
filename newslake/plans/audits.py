"""Key integrity checks on the store, and reconciliation of the store against the raw deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.functions.text import is_filled
from newslake.operators.cleaning import union_batches
from newslake.operators.documents import explode_persons
from newslake.operators.keys import first_per_key, lookup, prefilter_by_batch_keys
from newslake.plans.deliveries import ROUTES, union_deliveries
from newslake.plans.loads import read_snapshot
from newslake.schemas import AUTHOR_NAME_FIELDS
from newslake.sources.deliveries import read_deliveries
from newslake.sources.store import Store

PARENT_KEYS = {
    "articles": "_id",
    "sections": "section_id",
    "headlines": "highlight_id",
    "authors": "authorid",
    "keywords": "keyword_id",
}
CHILD_KEYS = {
    "article_facts": ("article_id",),
    "article_authors": ("articleid", "authorid"),
    "article_keywords": ("article_id", "keyword_id"),
}
# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("article_facts", "article_id", "articles"),
    ("article_facts", "section_id", "sections"),
    ("article_facts", "highlight_id", "headlines"),
    ("headlines", "article_id", "articles"),
    ("article_authors", "articleid", "articles"),
    ("article_authors", "authorid", "authors"),
    ("article_keywords", "article_id", "articles"),
    ("article_keywords", "keyword_id", "keywords"),
)
REVISABLE_FIELDS = (
    "abstract",
    "web_url",
    "snippet",
    "lead_paragraph",
    "source",
    "document_type",
    "type_of_material",
    "word_count",
)


class IntegrityError(Exception):
    """Raised when the store violates a primary key or foreign key constraint."""


def _key_struct_sql(table: str, columns: Sequence[str], stored: bool) -> str:
    first, second = (*columns, "null")[:2]
    return f"struct('{table}' as table_name, string({first}) as id, string({second}) as other_id, {stored} as stored)"


def find_integrity_violations(
    store: Store, loads: Sequence[str] | None = None
) -> DataFrame:
    """Return keys that are null, duplicated, or referenced but missing. ``held`` is each key's stored row count.

    Every foreign key must have a parent row, and every article a fact row. If ``loads`` is given, only the
    articles, facts and links added by those loads are checked, against the parents they add or reference. All
    constraints are evaluated in a single aggregation.
    """
    references = (*FOREIGN_KEYS, ("articles", "_id", "article_facts"))
    snapshot = read_snapshot(store, loads)
    key_sources = []
    for table, key in PARENT_KEYS.items():
        parents = store.read(table)
        if loads is not None and len(store.locations(table)) > 1:
            key_cols = [
                (table, key),
                *(
                    (child, column)
                    for child, column, parent in FOREIGN_KEYS
                    if parent == table
                ),
            ]
            batch_keys = union_batches(
                snapshot[child].select(F.col(column).alias(key))
                for child, column in key_cols
            )
            parents = prefilter_by_batch_keys(parents, batch_keys.distinct(), [key])
        key_sources.append((parents, [_key_struct_sql(table, [key], stored=True)]))
    for table in dict.fromkeys(child for child, _, _ in references):
        pk_exprs = (
            [_key_struct_sql(table, CHILD_KEYS[table], stored=True)]
            if table in CHILD_KEYS
            else []
        )
        fk_exprs = [
            _key_struct_sql(parent, [fk], stored=False)
            for child, fk, parent in references
            if child == table
        ]
        key_sources.append((snapshot[table], pk_exprs + fk_exprs))
    return (
        union_batches(
            df.selectExpr(f"inline(array({', '.join(key_exprs)}))")
            for df, key_exprs in key_sources
        )
        .where("stored or id is not null")
        .groupBy("table_name", "id", "other_id")
        .agg(F.count_if("stored").alias("held"))
        .where("held != 1 or id is null")
    )


def require_integrity(store: Store, loads: Sequence[str] | None = None) -> None:
    """Raise ``IntegrityError`` with a few examples if ``find_integrity_violations`` returns any rows."""
    examples = find_integrity_violations(store, loads).take(5)
    if examples:
        raise IntegrityError(
            f"keys not held exactly once in {store.path}, such as {examples}"
        )


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or null keys in the fact and link tables, and how many rows a constraint would reject."""
    store = Store(spark, data_dir)
    violations = []
    for table, key in CHILD_KEYS.items():
        article_col, other_col = (*key, "null")[:2]
        key_counts = store.read(table).groupBy(*key).agg(F.count("*").alias("num_rows"))
        violations.append(
            key_counts.where(
                (F.col("num_rows") > 1) | F.isnull(article_col)
            ).selectExpr(
                f"'{table}' as table_name",
                f"{article_col} as article_id",
                f"string({other_col}) as other_id",
                "num_rows",
            )
        )
    return union_batches(violations).withColumn(
        "rejected_rows", F.col("num_rows") - F.isnotnull("article_id").cast("int")
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphaned foreign key value with the number of rows that reference it.

    Values are aggregated before the join, and all foreign keys to the same parent table share a single scan of it.
    """
    store = Store(spark, data_dir)

    def count_references(table: str, column: str) -> DataFrame:
        value_counts = (
            store.read(table).where(F.isnotnull(column)).groupBy(column).count()
        )
        return value_counts.selectExpr(
            f"'{table}' as table_name",
            f"'{column}' as column_name",
            f"{column} as value",
            "count as num_rows",
        )

    def find_orphans(parent: str, key: str) -> DataFrame:
        references = union_batches(
            count_references(table, fk)
            for table, fk, target in FOREIGN_KEYS
            if target == parent
        )
        orphans = references.join(
            store.read(parent).select(F.col(key).alias("value")), "value", "left_anti"
        )
        return orphans.selectExpr(
            "table_name", "column_name", "string(value) as missing_value", "num_rows"
        )

    return union_batches(
        find_orphans(parent, key) for parent, key in PARENT_KEYS.items()
    )


def key_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and id high-water mark of each table with integer ids.

    ``ids_above_count`` is the number of existing ids that would collide if new ids continued from the row count.
    """
    store = Store(spark, data_dir)

    def compute_id_stats(table: str) -> DataFrame:
        ids = store.read(table).select(F.col(PARENT_KEYS[table]).alias("id"))
        flagged = ids.withColumn(
            "above_count", F.col("id") > ids.select(F.count("*")).scalar()
        )
        max_id = F.coalesce(F.max("id"), F.lit(0))
        return flagged.select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            max_id.alias("max_id"),
            (max_id + 1).alias("next_id"),
            F.count_if("above_count").alias("ids_above_count"),
        )

    return union_batches(map(compute_id_stats, ("sections", "headlines", "keywords")))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's deliveries per route and flag whether it exists in the store."""
    delivery_counts = (
        union_deliveries(spark, data_dir, ["_id"])
        .where(is_filled("_id"))
        .groupBy("_id")
        .agg(
            *(
                F.count_if(F.col("route") == route).alias(f"{route}_deliveries")
                for route in ROUTES
            )
        )
    )
    stored = (
        Store(spark, data_dir)
        .read("articles")
        .select("_id", F.lit(True).alias("is_stored"))
    )
    return delivery_counts.join(stored, "_id", "left").fillna(False, ["is_stored"])


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fields whose latest delivered value differs from the store. Insert-only loads never apply these."""
    string_values = F.array(*(F.col(name).cast("string") for name in REVISABLE_FIELDS))
    stored = (
        Store(spark, data_dir)
        .read("articles")
        .select("_id", string_values.alias("stored_value"))
    )
    latest = (
        read_deliveries(spark, data_dir, "monthly_docs")
        .groupBy("_id")
        .agg(
            F.max("doc_seq").alias("doc_seq"),
            F.max_by(string_values, "doc_seq").alias("delivered_value"),
        )
    )
    return (
        stored.join(latest, "_id")
        .withColumn("field_name", F.lit(list(REVISABLE_FIELDS)))
        .select(
            "_id",
            F.inline(F.arrays_zip("field_name", "stored_value", "delivered_value")),
            "doc_seq",
        )
        .where(~F.equal_null("stored_value", "delivered_value"))
    )


def byline_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and unexpected author links, compared with each article's first delivered byline."""
    store = Store(spark, data_dir)
    documents = read_deliveries(spark, data_dir, "monthly_docs").select(
        "_id", "doc_seq", "byline"
    )
    audited = first_per_key(documents, ["_id"], "doc_seq").join(
        store.read("articles"), "_id", "left_semi"
    )
    links = store.read("article_authors").withColumnRenamed("articleid", "_id")
    linked = lookup(links, audited.select("_id"), ["_id"]).join(
        store.read("authors"), "authorid"
    )
    all_names = union_batches(
        df.select("_id", *AUTHOR_NAME_FIELDS, F.lit(is_delivered).alias("delivered"))
        for df, is_delivered in (
            (explode_persons(audited), True),
            (linked.fillna("", AUTHOR_NAME_FIELDS), False),
        )
    )
    problem = F.when(F.bool_and("delivered"), "missing").when(
        ~F.bool_or("delivered"), "unexpected"
    )
    return (
        all_names.groupBy("_id", *AUTHOR_NAME_FIELDS)
        .agg(problem.alias("problem"))
        .where(F.isnotnull("problem"))
    )
