"""Reader for recorded deliveries: the raw load inputs, stored as Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from newslake.schemas import DELIVERY_TABLES


def read_deliveries(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw input table: ``monthly_docs``, ``daily_pages``, ``archive_rows`` or ``export_lines``."""
    return spark.read.schema(DELIVERY_TABLES[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )
