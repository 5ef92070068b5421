"""Read and write the monthly archive: JSON responses partitioned as ``<landing>/year=2024/month=4``."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newslake.operators.cleaning import empty_dataframe, union_batches
from newslake.operators.keys import lookup
from newslake.schemas import DOCUMENT_SCHEMA, LONG, response_schema
from newslake.sources.folders import exists, list_file_sizes, list_names
from newslake.sources.responses import read_responses

_NUMBERED_DOCUMENT_SCHEMA = StructType(
    [StructField("doc_seq", LONG), *DOCUMENT_SCHEMA.fields]
)
# A response parsed as a single value takes several times its size in memory.
_MAX_RESPONSE_BYTES = 16 << 20


class Month(NamedTuple):
    """A monthly archive partition. Instances sort chronologically."""

    year: int
    month: int

    @classmethod
    def before(cls, run_date: date) -> "Month":
        """Return the calendar month preceding the month of ``run_date``."""
        return (
            cls(run_date.year - 1, 12)
            if run_date.month == 1
            else cls(run_date.year, run_date.month - 1)
        )

    def folder(self, landing_dir: str) -> str:
        """Return this month's partition path. Readers also accept a zero-padded month."""
        return f"{landing_dir}/year={self.year}/month={self.month}"


def list_landed_months(spark: SparkSession, landing_dir: str) -> dict[Month, str]:
    """Map each landed month to its partition path, in ascending order."""
    if not exists(spark, landing_dir):
        raise FileNotFoundError(f"no archive in {landing_dir}")

    def list_partitions(parent: str, prefix: str) -> list[tuple[int, str]]:
        names = [name for name in list_names(spark, parent) if name.startswith(prefix)]
        return [(int(name.removeprefix(prefix)), f"{parent}/{name}") for name in names]

    folders = [
        (Month(year, month), folder)
        for year, year_folder in list_partitions(landing_dir, "year=")
        for month, folder in list_partitions(year_folder, "month=")
    ]
    return dict(sorted(folders))


def _parse_month_from_path(path_col: str, prefix: str = "") -> list[Column]:
    return [
        F.regexp_extract(path_col, rf".*/{key}=(\d+)/", 1)
        .cast("int")
        .alias(prefix + key)
        for key in Month._fields
    ]


def _read_responses(
    spark: SparkSession, folders: list[str], multi_line: bool
) -> DataFrame:
    """Read archive documents, using Spark's single-pass JSON reader when every file fits in one task."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if max(list_file_sizes(spark, folders).values(), default=0) > min(
        max_partition_bytes, _MAX_RESPONSE_BYTES
    ):
        location = F.struct(*_parse_month_from_path("file"), "file", "response").alias(
            "place"
        )
        documents = read_responses(spark, folders, _NUMBERED_DOCUMENT_SCHEMA).select(
            location, "position", "doc"
        )
    else:
        responses = spark.read.json(
            folders,
            response_schema(_NUMBERED_DOCUMENT_SCHEMA),
            multiLine=multi_line,
            mode="FAILFAST",
        )
        line_id = F.monotonically_increasing_id().alias("line")
        location = F.struct(
            *_parse_month_from_path("_metadata.file_path"),
            "_metadata.file_name",
            "_metadata.file_block_start",
            line_id,
        )
        with_location = responses.select(location.alias("place"), "response")
        documents = with_location.select(
            "place", F.posexplode("response.docs").alias("position", "doc")
        )
    arrival_expr = "struct(doc.doc_seq, if(doc.doc_seq is null, place, null) as place, position) as arrival"
    return documents.selectExpr(arrival_expr, "doc.*")


def read_archive_month(
    spark: SparkSession, landing_dir: str, month: Month, multi_line: bool = False
) -> DataFrame:
    """Read the documents for one month, which must have landed. Other months' files are not listed or read.

    Each file contains one response per line or, with ``multi_line``, a single response in any layout. Large files
    are split across tasks. ``arrival`` orders documents by ``doc_seq``, falling back to file name and position
    within the file.
    """
    folder = list_landed_months(spark, landing_dir).get(month)
    if folder is None:
        raise FileNotFoundError(f"{month.folder(landing_dir)} has not landed")
    return _read_responses(spark, [folder], multi_line)


def read_archive(
    spark: SparkSession, landing_dir: str, multi_line: bool = False
) -> DataFrame:
    """Read the documents for all landed months. ``arrival`` orders those without a ``doc_seq`` by month first."""
    folders = list(list_landed_months(spark, landing_dir).values())
    if not folders:
        return empty_dataframe(spark, _NUMBERED_DOCUMENT_SCHEMA).withColumn(
            "arrival", F.col("doc_seq")
        )
    return _read_responses(spark, folders, multi_line)


def read_whole_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the documents for all landed months with ``archive_year``, ``archive_month`` and a 1-based ``position``.

    Each month must be a single response, but it does not need to fit in one task's memory.
    """
    folders = list(list_landed_months(spark, landing_dir).values())
    if not folders:
        location_schema = StructType.fromDDL(
            "archive_year int, archive_month int, position long"
        )
        return empty_dataframe(
            spark, StructType(location_schema.fields + DOCUMENT_SCHEMA.fields)
        )
    for folder in folders:
        if len(list_names(spark, folder)) > 1:
            raise ValueError(f"{folder} holds more than one response")
    multiple_responses_error = F.raise_error(
        F.format_string("%s holds more than one response", "file")
    )
    position = (
        F.when(F.col("response") == 1, F.col("position"))
        .otherwise(multiple_responses_error)
        .alias("position")
    )
    return read_responses(spark, folders, DOCUMENT_SCHEMA).select(
        *_parse_month_from_path("file", "archive_"), position, "doc.*"
    )


def land_whole_months(documents: DataFrame, landing_dir: str) -> None:
    """Write recorded archive documents in the source format: one single-line response per month.

    Documents are streamed to the file one at a time, so the full response is never held in memory.
    """
    fields = documents.drop("doc_seq", "archive_year", "archive_month").columns
    json_docs = documents.select(
        "archive_year", "archive_month", "doc_seq", F.to_json(F.struct(*fields))
    )
    json_docs = json_docs.toDF(*Month._fields, "doc_seq", "json")
    months = json_docs.groupBy(*Month._fields).agg(F.min("doc_seq").alias("first"))
    delimited_json = F.concat(
        F.when(F.col("doc_seq") > F.col("first"), ",").otherwise(""), "json"
    )
    parts = [
        months.withColumn("text", F.lit('{"response": {"docs": [')),
        lookup(json_docs, months, Month._fields).withColumn("text", delimited_json),
        months.withColumn("text", F.lit("]}}")),
    ]
    (
        union_batches(
            df.withColumn("part", F.lit(index)) for index, df in enumerate(parts)
        )
        .repartition(*Month._fields)
        .sortWithinPartitions(*Month._fields, "part", "doc_seq")
        .select(*Month._fields, "text")
        .write.partitionBy(*Month._fields)
        .text(landing_dir, lineSep=" ")
    )


def land_archive(documents: DataFrame, landing_dir: str, page_size: int = 100) -> None:
    """Write recorded archive documents as responses of up to ``page_size`` documents each."""
    (
        documents.groupBy(
            F.col("archive_year").alias("year"),
            F.col("archive_month").alias("month"),
            F.expr(f"doc_seq div {page_size}"),
        )
        .agg(F.collect_list(F.struct(*_NUMBERED_DOCUMENT_SCHEMA.names)).alias("docs"))
        .select("year", "month", F.struct("docs").alias("response"))
        .write.partitionBy("year", "month")
        .json(landing_dir)
    )
