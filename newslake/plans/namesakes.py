"""Author name disambiguation: split people who were merged because loads identify authors by name only.

A person writes mostly for one section over one period. A name's works (its name-article pairs) are therefore
clustered by section and era, and each significant cluster is a candidate person. A cluster is split further if it
has several subclusters with no recurring coauthor or term in common. Candidates from different sections with
similar desks, coauthors and terms are merged, and each remaining article is assigned to the most similar candidate.
A name can have any number of candidates. Articles are compared only with candidates, never pairwise.

Authors, names, articles and terms use numeric surrogate ids, as their original ids and text would dominate shuffles.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.functions.dates import utc_year
from newslake.functions.text import is_filled
from newslake.operators.cleaning import union_batches
from newslake.operators.graph import connected_components
from newslake.operators.keys import lookup, with_group_size
from newslake.operators.overlaps import BLOCK_SIZE, join_group_partners
from newslake.operators.ranking import top_n_per_group
from newslake.plans import views
from newslake.schemas import AUTHOR_NAME_FIELDS
from newslake.sources.folders import materialize
from newslake.sources.store import Store

_CLUSTER_KEY = ["name", "era", "section_name"]
_CLUSTER_FEATURE_KEY = [*_CLUSTER_KEY, "kind", "trait"]


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds for splitting a name into multiple people.

    Attributes:
        min_articles: Minimum article count for a candidate, and for a coauthor or term to count as recurring.
        stray_share: Fraction of an author's articles assumed to be noise, spread over sections in proportion to size.
        min_surprise: Standard deviations by which a candidate's article count must exceed the expected noise.
        max_silence: Number of years without an article after which a name is treated as a different person.
        same_person: Minimum cosine similarity for merging two candidates from the same era.
    """

    min_articles: int = 3
    stray_share: float = 0.3
    min_surprise: float = 2.0
    max_silence: int = 8
    same_person: float = 0.5


class _IdMappings(NamedTuple):
    """Lookup tables for the ``author``, ``name``, ``article`` and ``term`` ids. No result depends on id order."""

    authors: DataFrame
    names: DataFrame
    articles: DataFrame
    terms: DataFrame


def _with_surrogate_id(df: DataFrame, column: str) -> DataFrame:
    return materialize(df.withColumn(column, F.monotonically_increasing_id()))


def _encode_links(store: Store) -> tuple[DataFrame, _IdMappings]:
    """Return the credits encoded as ``article``, ``author`` and ``name`` surrogate ids, and all id mappings.

    ``name_id`` is the lowest author id among authors with the same three name fields.
    """
    stored_authors = (
        store.read("authors")
        .fillna("", AUTHOR_NAME_FIELDS)
        .select("authorid", *AUTHOR_NAME_FIELDS)
    )
    name_ids = stored_authors.groupBy(*AUTHOR_NAME_FIELDS).agg(
        F.min("authorid").alias("name_id")
    )
    names = _with_surrogate_id(name_ids.select("name_id").distinct(), "name")
    authors = _with_surrogate_id(
        lookup(stored_authors, name_ids.join(names, "name_id"), AUTHOR_NAME_FIELDS),
        "author",
    )
    articles = _with_surrogate_id(
        store.read("article_authors").selectExpr("articleid as article_id").distinct(),
        "article",
    )
    credits = views.article_credits(store, numbers=articles).join(authors, "authorid")
    links = materialize(credits.select("article", "author", "name", "leads"))
    terms = _with_surrogate_id(
        store.read("keywords").select("keyword_value").distinct(), "term"
    )
    return links, _IdMappings(authors, names, articles, terms)


def _build_named_credits(
    store: Store, links: DataFrame, id_mappings: _IdMappings
) -> DataFrame:
    """Return the credits for stored articles, with section, desk and year.

    Authors also write for unnamed sections, so these are grouped under ``''``; null means no section.
    ``guest`` marks a credit on an article whose lead author is someone else.
    """
    sections = views.article_sections(store).fillna("", ["section_name"])
    articles = views.articles(store, "pub_date").join(sections, "article_id", "left")
    lead_flags = links.groupBy("article").agg(F.bool_or("leads").alias("is_led"))
    credited_articles = (
        articles.join(id_mappings.articles, "article_id")
        .drop("article_id")
        .join(lead_flags, "article")
    )
    credits = lookup(links, credited_articles, ["article"])
    derived_columns = {
        "year": utc_year("pub_date"),
        "guest": F.col("is_led") & ~F.col("leads"),
    }
    return credits.withColumns(derived_columns).drop("leads", "is_led", "pub_date")


def _build_works(credits: DataFrame, thresholds: EvidenceThresholds) -> DataFrame:
    """Return each name's articles with their ``authors`` count and ``era``, the number of earlier inactivity gaps."""
    name_window = Window.partitionBy("name").orderBy("year")
    is_after_gap = (
        F.col("year") - F.lag("year").over(name_window) - 1 >= thresholds.max_silence
    )
    years = (
        credits.select("name", "year")
        .dropna()
        .distinct()
        .withColumn("after_silence", is_after_gap)
    )
    eras = years.select(
        "name", "year", F.count_if("after_silence").over(name_window).alias("era")
    )
    work_columns = ["name", "article", "section_name", "news_desk", "year", "era"]
    credits_with_era = credits.join(materialize(eras), ["name", "year"], "left")
    works = materialize(
        credits_with_era.groupBy(*work_columns).agg(F.bool_and("guest").alias("guest"))
    )
    return with_group_size(works, ["article"], "authors")


def _build_coauthor_features(
    works: DataFrame, clusters: DataFrame, thresholds: EvidenceThresholds
) -> DataFrame:
    """Return a feature (``trait``) per coauthor and work, for names with a cluster. Other names cannot be split.

    Bylines are fully expanded, except each name's longest if it exceeds ``BLOCK_SIZE``. That byline is only checked
    for coauthors from the name's other works. Its remaining coauthors cannot recur or match another work, so only
    their count matters: they are collapsed into a single feature weighted by ``times``.
    """
    coauthored = works.where("authors > 1").withColumns(
        {"group": F.col("article"), "member": F.col("name")}
    )
    target_works = lookup(coauthored, clusters.select("name"), ["name"], "left_semi")

    def to_features(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr(
            *_CLUSTER_KEY, "article", "'coauthor' as kind", "b as trait", "1L as times"
        )

    longest_bylines = top_n_per_group(
        target_works.where(F.col("authors") > BLOCK_SIZE),
        ["name"],
        [F.desc("authors"), "article"],
        1,
    )
    # If a single article is enough for a coauthor to count as recurring, coauthors cannot be collapsed.
    if (
        thresholds.min_articles < 2
        or (oversized := materialize(longest_bylines)).isEmpty()
    ):
        return to_features(join_group_partners(target_works, coauthored))

    work_key = ["name", "article"]
    expanded = materialize(
        to_features(
            join_group_partners(
                target_works.join(oversized, work_key, "left_anti"), coauthored
            )
        )
    )
    known_coauthors = (
        expanded.selectExpr("name", "trait as b").distinct().join(oversized, "name")
    )
    repeat_coauthors = known_coauthors.join(
        coauthored.selectExpr("article", "name as b"), ["article", "b"], "left_semi"
    )
    repeat_counts = oversized.join(
        repeat_coauthors.groupBy(*work_key).agg(F.count("*").alias("again")),
        work_key,
        "left",
    )
    one_time_coauthors = repeat_counts.selectExpr(
        *_CLUSTER_KEY,
        "article",
        "'met_once' as kind",
        "article as trait",
        "authors - 1 - coalesce(again, 0) as times",
    )
    return union_batches(
        [expanded, to_features(repeat_coauthors), one_time_coauthors.where("times > 0")]
    )


def _get_work_terms(
    store: Store, works: DataFrame, id_mappings: _IdMappings
) -> DataFrame:
    """Return the distinct ``article`` and ``term`` pairs for the works, with each article's ``authors`` count."""
    bylines = (
        works.select("article", "authors")
        .distinct()
        .join(id_mappings.articles, "article")
    )
    return views.article_terms(
        store, ["keyword_value"], within=bylines, numbers=id_mappings.terms
    )


def _build_features(
    works: DataFrame,
    clusters: DataFrame,
    coauthor_features: DataFrame,
    terms: DataFrame,
) -> DataFrame:
    """Return one row per work and coauthor or term feature (a numeric ``trait``), for names with a cluster."""
    works = lookup(works, clusters.select("name"), ["name"], "left_semi")
    work_terms = lookup(works, terms.drop("authors"), ["article"])
    return coauthor_features.union(
        work_terms.selectExpr(*_CLUSTER_KEY, "article", "'keyword_value'", "term", "1L")
    )


def _build_ambiguous_features(features: DataFrame, works: DataFrame) -> DataFrame:
    """Return the features of the ambiguous works, adding desk and year features and each work's ``candidate``."""
    kinds = ["news_desk", "year"]
    values_by_kind = F.map_from_arrays(
        F.lit(kinds), F.array(*(F.col(kind).cast("string") for kind in kinds))
    )
    metadata_features = works.select(
        *_CLUSTER_KEY, "article", F.explode(values_by_kind).alias("kind", "trait")
    ).where(is_filled("trait"))
    features = union_batches(
        [features.withColumn("trait", F.col("trait").cast("string")), metadata_features]
    ).fillna(1, ["times"])
    return features.join(
        works.select("name", "article", "candidate", "size"), ["name", "article"]
    )


def _count_feature_totals(works: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the works with each coauthor and term feature as ``everywhere``, using only the byline lengths.

    An author is a feature of every other author's work on the same byline; a term, of all works on its articles.
    """
    coauthor_counts = works.selectExpr(
        "'coauthor' as kind", "name as trait", "authors - 1 as times"
    )
    occurrences = coauthor_counts.union(
        terms.selectExpr("'keyword_value'", "term", "authors")
    )
    return occurrences.groupBy("kind", "trait").agg(F.sum("times").alias("everywhere"))


def _find_significant_clusters(
    works: DataFrame, thresholds: EvidenceThresholds
) -> DataFrame:
    """Return the (name, era, section) clusters with significantly more articles than noise, and their ``size``.

    Guest credits are not evidence, since they follow the lead author's section. ``joint`` counts coauthored works.
    """
    own_count = F.count_if(~F.col("guest")).alias("own")
    joint_count = F.count_if(F.col("authors") > 1).alias("joint")
    counts = works.groupBy(*_CLUSTER_KEY).agg(
        F.count("*").alias("size"), own_count, joint_count
    )
    clusters = counts.dropna(subset=_CLUSTER_KEY).withColumn(
        "in_era", F.sum("own").over(Window.partitionBy("name", "era"))
    )
    section_totals = clusters.groupBy("section_name").agg(
        F.sum("own").alias("in_section")
    )
    background_share = (F.col("in_section") - F.col("own")) / (
        clusters.select(F.sum("own")).scalar() - F.col("in_era") + 1
    )
    expected_noise = thresholds.stray_share * F.col("in_era") * background_share
    min_count = F.greatest(
        expected_noise + thresholds.min_surprise * F.sqrt(expected_noise + 1),
        F.lit(thresholds.min_articles),
    )
    return (
        lookup(clusters, section_totals, ["section_name"])
        .where(F.col("own") >= min_count)
        .select(*_CLUSTER_KEY, "size", "joint")
    )


def _filter_splittable_clusters(
    clusters: DataFrame, thresholds: EvidenceThresholds
) -> DataFrame:
    """Keep clusters whose name has a second cluster, or that have enough coauthored works for two subclusters."""
    has_multiple_clusters = F.count("*").over(Window.partitionBy("name")) > 1
    flagged = clusters.withColumn(
        "is_divisible",
        has_multiple_clusters | (F.col("joint") >= 2 * thresholds.min_articles),
    )
    return flagged.where("is_divisible").select(*_CLUSTER_KEY, "size")


def _find_recurring_features(
    works: DataFrame,
    terms: DataFrame,
    features: DataFrame,
    clusters: DataFrame,
    thresholds: EvidenceThresholds,
) -> tuple[DataFrame, DataFrame]:
    """Return the coauthor and term features of works that may form subclusters, and each cluster's recurring ones.

    A recurring feature must also be at least twice as frequent in the cluster as in all other works. Two subclusters
    require two recurring coauthors, so terms are skipped for names with fewer.
    """

    def count_recurring(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*_CLUSTER_FEATURE_KEY)
            .count()
            .where(F.col("count") >= thresholds.min_articles)
            .join(clusters, _CLUSTER_KEY)
        )

    coauthor_counts = (
        count_recurring(features.where("kind = 'coauthor'"))
        .groupBy(*_CLUSTER_KEY)
        .count()
    )
    eligible_names = materialize(coauthor_counts.where("count > 1").select("name"))
    eligible_features = lookup(
        features.where(F.col("kind").isin("coauthor", "keyword_value")),
        eligible_names,
        ["name"],
        "left_semi",
    )
    background_rate = (F.col("everywhere") - F.col("count")) / (
        works.select(F.count("*")).scalar() - F.col("size") + 1
    )
    feature_counts = lookup(
        count_recurring(eligible_features),
        _count_feature_totals(works, terms),
        ["kind", "trait"],
    )
    return eligible_features, feature_counts.where(
        F.col("count") / F.col("size") >= 2 * background_rate
    )


def _find_subclusters(features: DataFrame, recurring_features: DataFrame) -> DataFrame:
    """Return the works of clusters with several subclusters, with each recurring feature and its ``component``.

    A subcluster is a connected component with both recurring coauthors and recurring terms. Only these features are
    graph nodes: each work links its features to the most frequent one, so a cluster yields few distinct edges.
    """
    nodes = _with_surrogate_id(
        recurring_features.select(*_CLUSTER_FEATURE_KEY, "count"), "node"
    )
    work_nodes = materialize(
        lookup(features, nodes, _CLUSTER_FEATURE_KEY).select(
            "name", "article", "count", "node"
        )
    )
    nodes_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "node")), asc=False
    )["node"]
    node_lists = work_nodes.groupBy("name", "article").agg(
        nodes_by_frequency.alias("nodes")
    )
    node_components = nodes.join(
        connected_components(
            node_lists.selectExpr("explode(nodes) as a", "nodes[0] as b")
        ),
        "node",
    )
    components = node_components.groupBy(*_CLUSTER_KEY, "component").agg(
        (F.min("kind") < F.max("kind")).alias("has_both")
    )
    subclusters = (
        with_group_size(components.where("has_both"), _CLUSTER_KEY, "circles")
        .where("circles > 1")
        .select("component")
    )
    return work_nodes.select("article", "node").join(
        materialize(lookup(node_components, subclusters, ["component"], "left_semi")),
        "node",
    )


def _label_subclusters(subclusters: DataFrame, id_mappings: _IdMappings) -> DataFrame:
    """Return one row per subcluster work, with the minimum hash of its component's works and features as ``circle``.

    The label breaks ties between subclusters of equal size, so it hashes the original ids and text rather than
    surrogate ids, which vary between runs.
    """
    coauthor_values = id_mappings.names.selectExpr(
        "'coauthor' as kind", "name as trait", "name_id as spelled"
    )
    feature_values = coauthor_values.union(
        id_mappings.terms.selectExpr("'keyword_value'", "term", "keyword_value")
    )
    decoded = (
        subclusters.join(id_mappings.names, "name")
        .join(feature_values, ["kind", "trait"])
        .join(id_mappings.articles, "article")
    )
    hashes = F.xxhash64("name_id", "article_id"), F.xxhash64(
        "name_id", "era", "section_name", "kind", "spelled"
    )
    labels = decoded.groupBy("component").agg(F.min(F.least(*hashes)).alias("circle"))
    return (
        lookup(subclusters, labels, ["component"])
        .select(*_CLUSTER_KEY, "article", "circle")
        .distinct()
    )


def _find_ambiguous_works(
    works: DataFrame, clusters: DataFrame, subclusters: DataFrame
) -> DataFrame:
    """Return the works of names with multiple candidates, each with its ``candidate`` number or null if unassigned."""
    candidate_key = [*_CLUSTER_KEY, "circle"]
    subcluster_sizes = subclusters.groupBy(*candidate_key).agg(
        F.count("*").alias("size")
    )
    size_rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("size"), *candidate_key)
    )
    candidates = union_batches(
        [subcluster_sizes, clusters.join(subcluster_sizes, _CLUSTER_KEY, "left_anti")]
    ).withColumn("candidate", size_rank)
    ambiguous_works = lookup(
        works,
        candidates.where(F.col("candidate") == 2).select("name"),
        ["name"],
        "left_semi",
    )
    return lookup(
        ambiguous_works.join(subclusters, [*_CLUSTER_KEY, "article"], "left"),
        candidates,
        candidate_key,
        "left",
    )


def _merge_similar_candidates(
    profiles: DataFrame, works: DataFrame, thresholds: EvidenceThresholds
) -> DataFrame:
    """Merge each candidate into a larger, similar one from another section, if any, and assign its ``person_no``."""
    features = profiles.where(F.col("kind") != "year")
    norms = features.groupBy("name", "candidate").agg(
        F.sqrt(F.sum(F.col("times") * F.col("share") ** 2)).alias("norm")
    )
    join_keys = ["name", "era", "kind", "trait"]
    unit_vectors = lookup(features, norms, ["name", "candidate"]).withColumn(
        "weight", F.col("share") / F.col("norm")
    )
    unit_vectors = unit_vectors.select(
        *join_keys, "candidate", "section_name", "weight"
    )
    merge_maps = (
        unit_vectors.join(
            unit_vectors.toDF(*join_keys, "larger", "its_section", "its_weight"),
            join_keys,
        )
        .where("larger < candidate and its_section != section_name")
        .groupBy("name", "candidate", "larger")
        .agg(F.sum(F.col("weight") * F.col("its_weight")).alias("cosine"))
        .where(F.col("cosine") >= thresholds.same_person)
        .groupBy("name", "candidate")
        .agg(F.min("larger").alias("larger"))
        .groupBy("name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("candidate", "larger"))).alias(
                "joins"
            )
        )
    )
    root_candidate = F.aggregate(
        F.map_keys("joins"),
        "candidate",
        lambda acc, _: F.coalesce(F.col("joins")[acc], acc),
    )
    candidates = (
        works.select("name", "candidate")
        .dropna()
        .distinct()
        .join(merge_maps, "name", "left")
    )
    person_no = F.dense_rank().over(
        Window.partitionBy("name").orderBy(F.coalesce(root_candidate, "candidate"))
    )
    ranked_candidates = candidates.select(
        "name", "candidate", person_no.alias("person_no")
    )
    return ranked_candidates.withColumn(
        "namesakes", F.max("person_no").over(Window.partitionBy("name"))
    )


def _find_closest_candidates(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each unassigned work, find the candidate in whose articles the work's features are most frequent."""
    return (
        features.where(F.isnull("candidate"))
        .select("name", "article", "kind", "trait")
        .join(profiles, ["name", "kind", "trait"])
        .groupBy("name", "article", "candidate")
        .agg((F.sum("count") / F.first("size")).alias("affinity"))
        .groupBy("name", "article")
        .agg(
            F.min_by("candidate", F.struct(-F.col("affinity"), "candidate")).alias(
                "closest"
            )
        )
    )


def split_namesake_authors(
    spark: SparkSession,
    data_dir: str,
    thresholds: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Propose a person for each author credit on a stored article.

    ``person_no`` ranks a name's ``namesakes`` from 1, most prolific first; ``person_id`` is unique
    across names. A name is not split unless there is enough evidence.
    """
    store = Store(spark, data_dir)
    links, id_mappings = _encode_links(store)
    credits = materialize(_build_named_credits(store, links, id_mappings))
    works = materialize(_build_works(credits, thresholds))
    clusters = materialize(
        _filter_splittable_clusters(
            _find_significant_clusters(works, thresholds), thresholds
        )
    )
    terms = materialize(_get_work_terms(store, works, id_mappings))
    features = materialize(
        _build_features(
            works,
            clusters,
            _build_coauthor_features(works, clusters, thresholds),
            terms,
        )
    )
    subclusters = materialize(
        _find_subclusters(
            *_find_recurring_features(works, terms, features, clusters, thresholds)
        )
    )
    works = materialize(
        _find_ambiguous_works(
            works, clusters, materialize(_label_subclusters(subclusters, id_mappings))
        )
    )
    features = materialize(_build_ambiguous_features(features, works))
    profiles = materialize(
        features.where(F.isnotnull("candidate"))
        .groupBy(*_CLUSTER_KEY, "candidate", "size", "kind", "trait", "times")
        .count()
        .withColumn("share", F.col("count") / F.col("size"))
    )
    assignments = (
        works.join(
            _find_closest_candidates(features, profiles), ["name", "article"], "left"
        )
        .select(
            "name",
            "article",
            F.coalesce("candidate", "closest", F.lit(1)).alias("candidate"),
        )
        .transform(
            lookup,
            _merge_similar_candidates(profiles, works, thresholds),
            ["name", "candidate"],
        )
    )
    return (
        credits.join(assignments, ["name", "article"], "left")
        .fillna(1, ["person_no", "namesakes"])
        .join(id_mappings.authors.drop("name"), "author")
        .join(id_mappings.articles, "article")
        .withColumn("person_id", F.concat_ws("#", "name_id", "person_no"))
        .selectExpr(
            "authorid",
            "article_id as articleid",
            *AUTHOR_NAME_FIELDS,
            "person_id",
            "person_no",
            "namesakes",
        )
    )
