"""Dashboard queries: publishing volume, trends and regional coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.functions.dates import format_month, utc_month, utc_year
from newslake.functions.text import fold_case_and_accents
from newslake.plans import reports, views
from newslake.sources.store import Store


def region_mentions_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region report ignoring case and accents, so ``china`` and accented forms of ``America`` match."""
    return reports.region_mentions(Store(spark, data_dir), fold_case_and_accents)


def section_sample_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample term per section, choosing the minimum non-empty term so the result is deterministic."""
    sample = F.coalesce(
        F.min(F.nullif("keyword_value", F.lit(""))), F.min("keyword_value")
    )
    return (
        reports.get_section_terms(Store(spark, data_dir))
        .groupBy("section_name")
        .agg(sample.alias("keyword_names"))
    )


def section_keyword_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the section keyword report in long format (one row per section and term), for filters and joins."""
    return reports.get_section_terms(Store(spark, data_dir)).where(
        F.isnotnull("keyword_value")
    )


def publishing_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article and word counts by year, section and material type, with all subtotals.

    ``rolled_up`` is the grouping id bitmask (year = 4, section = 2, type = 1), which distinguishes subtotal nulls
    from nulls in the data. Articles are pre-aggregated at the finest grain so the cube does not expand each one
    into eight rows.
    """
    store = Store(spark, data_dir)
    dimensions = ["pub_year", "section_name", "type_of_material"]
    pre_aggregated = (
        views.articles(store, "pub_date", "type_of_material", "word_count")
        .withColumn("pub_year", utc_year("pub_date"))
        .join(views.article_sections(store), "article_id", "left")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("articles"),
            F.count("word_count").alias("measured"),
            F.sum("word_count").alias("words"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("articles").alias("num_articles"),
        F.sum("words").alias("total_words"),
        F.try_divide(F.sum("words"), F.sum("measured")).alias("avg_word_count"),
    )
    return cube.select(
        "rolled_up", *dimensions, "num_articles", "total_words", "avg_word_count"
    )


def section_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly article counts per section, with month-over-month change and rolling 12-month sum."""
    store = Store(spark, data_dir)
    month_window = Window.partitionBy("section_name").orderBy("month")
    monthly_counts = (
        views.articles(store, "pub_date")
        .join(views.article_sections(store), "article_id")
        .dropna(subset=["pub_date", "section_name"])
        .groupBy("section_name", utc_month("pub_date").alias("month"))
        .count()
        .withColumn(
            "quiet_until",
            F.coalesce(F.add_months(F.lead("month").over(month_window), -1), "month"),
        )
    )
    month_offset = F.explode(
        F.sequence(F.lit(0), F.months_between("quiet_until", "month").cast("int"))
    )
    gap_filled = monthly_counts.withColumn("ahead", month_offset).select(
        "section_name",
        F.add_months("month", "ahead").alias("month"),
        F.when(F.col("ahead") == 0, F.col("count")).otherwise(0).alias("num_articles"),
    )
    return gap_filled.select(
        "section_name",
        format_month("month").alias("publication_month"),
        "num_articles",
        (F.col("num_articles") - F.lag("num_articles").over(month_window)).alias(
            "month_change"
        ),
        F.sum("num_articles")
        .over(month_window.rowsBetween(-11, 0))
        .alias("trailing_year"),
    )


def region_mentions_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of articles that mention each place in the region report, by section and year."""
    store = Store(spark, data_dir)
    places = [place for region in reports.REGIONS.values() for place in region]
    mention_flags = views.articles(store, "pub_date", "abstract").select(
        "article_id",
        utc_year("pub_date").alias("pub_year"),
        *(F.col("abstract").contains(p).alias(p) for p in places)
    )
    return (
        mention_flags.join(views.article_sections(store), "article_id", "left")
        .groupBy("section_name", "pub_year")
        .agg(
            F.count("*").alias("all_articles"),
            *(F.count_if(place).alias(place) for place in places)
        )
        .unpivot(
            ["section_name", "pub_year", "all_articles"],
            places,
            "place",
            "num_articles",
        )
        .where(F.col("num_articles") > 0)
        .selectExpr(
            "place",
            "section_name",
            "pub_year",
            "num_articles",
            "num_articles / all_articles as share",
        )
    )
