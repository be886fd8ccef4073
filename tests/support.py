"""Test data builders and assertion helpers. All values are synthetic."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.schemas import AMOUNT, DATASET_TABLES, SERIES, text_schema

LOADED_AT = datetime(2024, 2, 1, 16, 25)
READING_SCHEMA = f"{text_schema(SERIES)}, period date, amount {AMOUNT}"


def record(
    period="2024-01-31",
    fueltype="NG",
    value="100",
    respondent="NY",
    timezone="Eastern",
    **more,
) -> dict:
    return {
        "period": period,
        "fueltype": fueltype,
        "type-name": f"Fuel {fueltype}",
        "respondent": respondent,
        "respondent-name": f"Region {respondent}",
        "timezone": timezone,
        "timezone-description": f"{timezone} Time",
        "value": value,
        "value-units": "megawatthours",
    } | more


def make_envelope(*records, total=None, **format_options) -> str:
    body = {
        "response": {
            "total": str(len(records)) if total is None else total,
            "data": list(records),
        }
    }
    return json.dumps(body, **format_options)


def make_landed_file(file_name: str, content, modified_at=LOADED_AT) -> dict:
    return {"file_name": file_name, "modified_at": modified_at, "content": content}


def make_feed_row(**fields) -> dict:
    return {key.replace("-", "_"): value for key, value in record(**fields).items()}


def fact(
    period=date(2024, 1, 31),
    fuel="NG",
    amount=100,
    respondent="NY",
    timezone="Eastern",
    **more,
) -> dict:
    return {
        "period": period,
        "fuel_type_code": fuel,
        "fuel_type_name": f"Fuel {fuel}",
        "respondent_code": respondent,
        "respondent_name": f"Region {respondent}",
        "timezone": timezone,
        "timezone_description": f"{timezone} Time",
        "amount_generated": None if amount is None else Decimal(amount),
        "units": "megawatthours",
        "loaded_at": LOADED_AT,
    } | more


def make_daily_readings(
    amounts: Iterable, respondent="NY", fuel="NG", first_day=date(2023, 1, 1)
) -> list[dict]:
    """Build readings for consecutive days, skipping days whose amount is None."""
    series_key = dict(zip(SERIES, (respondent, fuel, "Eastern", "megawatthours")))
    return [
        series_key
        | {"period": first_day + timedelta(days=index), "amount": Decimal(int(amount))}
        for index, amount in enumerate(amounts)
        if amount is not None
    ]


def run(
    run_id=1,
    respondent="NY",
    run_ts=datetime(2024, 3, 1, 16, 10),
    start_day=None,
    end_day=None,
) -> dict:
    return {
        "run_id": run_id,
        "run_ts": run_ts,
        "respondent": respondent,
        "start_day": start_day,
        "end_day": end_day,
    }


def make_api_response(
    run_id=1, page_offset=0, attempt=1, status=200, body=None, **more
) -> dict:
    key = {"run_id": run_id, "page_offset": page_offset, "attempt": attempt}
    return (
        key
        | {
            "received_at": datetime(2024, 3, 1, 16, 11),
            "status": status,
            "elapsed_ms": 50,
            "body": body,
        }
        | more
    )


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Create a DataFrame from dicts. ``schema`` is either a DDL string or the name of a dataset table."""
    schema = DATASET_TABLES.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> Path:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in DATASET_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return data_dir


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row. Single-column rows are keyed by their value instead of a tuple."""
    rows = df.select(*columns or "*").collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, for asserting that nothing was written."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    stages = []
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    stages.extend(
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in {n for job in jobs for n in job.stageIds}
    )


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "4GB"}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: Path) -> None:
    """Assert that the schema and rows match DuckDB's result, ignoring row order. Only float64 uses a tolerance."""
    actual, expected = result_df.toArrow(), run_sql(statement, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns])
        for table in (actual, expected)
    )
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in set(actual.column_names) - set(exact_columns):
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        ), name
        approx_expected = pytest.approx(
            expected[name].drop_null().to_pylist(), rel=1e-9, abs=1e-9
        )
        assert actual[name].drop_null().to_pylist() == approx_expected, name
