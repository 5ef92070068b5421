"""Test helpers for writing small tables, querying them with DuckDB and comparing rows."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newslake.schemas import DELIVERY_TABLES, STORE_TABLES
from newslake.sources.store import Store

ALL_TABLES = DELIVERY_TABLES | STORE_TABLES


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in ALL_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.pop(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from dicts or tuples. Unlike ``createDataFrame`` on a list, this needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def archive_documents(spark: SparkSession, *documents: dict) -> DataFrame:
    """Build a DataFrame of archive documents, using argument order as the arrival order."""
    rows = [{"doc_seq": i, **document} for i, document in enumerate(documents)]
    return make_df(spark, DELIVERY_TABLES["monthly_docs"], rows).selectExpr(
        "*", "doc_seq as arrival"
    )


def commit_load(store: Store, **tables: list[dict]) -> None:
    """Append rows to the given store tables in a single load."""
    with store.new_load(store.next_load()) as pending_load:
        for table, rows in tables.items():
            pending_load.add(
                table, make_df(store.spark, STORE_TABLES[table], rows).coalesce(1)
            )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_duckdb_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views, and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, datetime):
        return (1, value.astimezone(UTC))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return type(left) is type(right) and _sort_key(left) == _sort_key(right)


def assert_same_rows(
    result: DataFrame | list[dict], expected: list[dict], label: str = ""
) -> None:
    """Assert that the columns match in order and the rows match in any order, including duplicates."""
    actual = sorted(
        collect_dicts(result) if isinstance(result, DataFrame) else result,
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert list(actual_row) == list(
            expected_row
        ), f"{label} columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{label}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{label} {len(actual)} rows, expected {len(expected)}"


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_metric_values(df: DataFrame, operator_prefix: str, metric: str) -> list[int]:
    """Return a metric for each plan node whose name starts with ``operator_prefix``. Collect ``df`` first."""

    def collect_metrics(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_metrics(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        node_values = (
            [node.metrics().apply(metric).value()]
            if node.nodeName().startswith(operator_prefix)
            else []
        )
        return node_values + [
            value
            for i in range(node.children().size())
            for value in collect_metrics(node.children().apply(i))
        ]

    return collect_metrics(df._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every stage that ran inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )
    stages += [attempt for attempt in attempts if attempt.numCompleteTasks()]


def list_files(folder: Path | str) -> set[str]:
    """Return the paths of all files under ``folder``, recursively."""
    return {str(path) for path in Path(folder).rglob("*") if path.is_file()}
