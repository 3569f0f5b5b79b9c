"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txlake.operators.skew import HOT_ROWS_CONF, SMALL_BYTES_CONF
from txlake.plain_sql import load_statement
from txlake.sources.tables import SCHEMAS

# Force small inputs through the large-input code paths: disable broadcast joins and split hot keys.
LARGE_INPUT_CONF = {
    SMALL_BYTES_CONF: "-1",
    HOT_ROWS_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def create_arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys become null). ``schema`` is DDL or a source table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def append_source_file(
    data_dir: Path, table: str, rows: Iterable[Sequence | Mapping] | pa.Table
) -> None:
    """Write the rows as a new Parquet file in a source table's directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else create_arrow_table(rows, table)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the source tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def run_reference_sql(data_dir: str | Path, statement_name: str) -> list[dict]:
    """Run one of the library's reference SQL statements in DuckDB and return its rows as dicts."""
    return (
        connect_duckdb(data_dir)
        .sql(load_statement(statement_name))
        .to_arrow_table()
        .to_pylist()
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in records(df)]


def _mask_floats(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_mask_floats, value))
    return "float" if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence | Mapping]
) -> None:
    """Assert that the rows match in any order, including duplicates.

    Floats are compared with a tolerance. Expected dicts must have the same columns as the DataFrame.
    """
    expected = list(expected)
    if isinstance(actual, DataFrame):
        if expected and isinstance(expected[0], Mapping):
            assert actual.columns == list(expected[0])
        actual = collect_tuples(actual)
    actual = [tuple(row) for row in actual]
    expected = [
        tuple(row.values()) if isinstance(row, Mapping) else tuple(row)
        for row in expected
    ]

    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}; missing: {list(expected_counts - actual_counts)[:3]}"

    def group_floats(rows: list[tuple]) -> dict:
        grouped: dict = {}
        for row in rows:
            grouped.setdefault(_mask_floats(row), []).append(
                [value for value in row if isinstance(value, float)]
            )
        return {
            key: [value for values in sorted(group) for value in values]
            for key, group in grouped.items()
        }

    expected_floats = group_floats(expected)
    for key, values in group_floats(actual).items():
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(values, expected_floats[key])
        ), (key, values)


def assert_matches_sql(
    df: DataFrame, data_dir: str | Path, statement_name: str
) -> None:
    assert_same_rows(df, run_reference_sql(data_dir, statement_name))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_input_rows_by_stage(
    spark: SparkSession, max_stages: int = 40
) -> dict[int, int]:
    """Return the number of rows each recent stage read from files or caches, by stage ID, from Spark's task metrics."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    recent_stages = (
        sc.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(max_stages)
    )
    stages = map(recent_stages.apply, range(recent_stages.size()))
    return {stage.stageId(): stage.inputRecords() for stage in stages}


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle records its jobs wrote, from Spark's task metrics."""
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its jobs read from files or caches."""
    return _sum_stage_metric(spark, action, "inputRecords")


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    no_quantiles = sc._gateway.new_array(spark._jvm.double, 0)
    metric_by_stage = {}
    for job_id in tracker.getJobIdsForGroup(job_group):
        # In a long session the status store evicts skipped stages first. Those wrote nothing, but every
        # stage that ran must still be present.
        stage_ids = tracker.getJobInfo(job_id).stageIds
        attempts_by_stage = (
            store.stageData(stage_id, False, None, False, no_quantiles)
            for stage_id in stage_ids
        )
        stages = [
            attempts.last() for attempts in attempts_by_stage if attempts.nonEmpty()
        ]
        num_completed = sum(stage.status().name() == "COMPLETE" for stage in stages)
        assert (
            num_completed >= store.job(job_id).numCompletedStages()
        ), f"The metrics of job {job_id} are incomplete"
        metric_by_stage.update(
            {stage.stageId(): getattr(stage, metric)() for stage in stages}
        )
    return sum(metric_by_stage.values())
