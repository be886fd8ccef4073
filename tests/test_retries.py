"""Test that writes are idempotent when tasks fail partway and are retried, as happens after executor loss."""

from collections import Counter

from pyspark import TaskContext
from pyspark.sql.functions import concat, lit, rpad

from gridtally.sinks.landing import land_pages, restore_files
from gridtally.sinks.table import TimePartitioning, Table
from gridtally.sources.stage import Stage
from tests.support import count_row_occurrences, get_file_mtimes

NUM_ROWS = 400


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after yielding all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(yield_then_fail_once, df.schema)


def make_numbered_df(spark, setting):
    """Build a DataFrame with large rows and small Arrow batches, so a task writes some rows before it fails."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    columns = {"file_name": concat("id", lit(".json")), "text": rpad("id", 20_000, " ")}
    return spark.range(NUM_ROWS, numPartitions=2).withColumns(columns)


def count_written_ids(output_dir):
    assert len(get_file_mtimes(output_dir)) == NUM_ROWS
    return Counter(int(path.read_text()) for path in output_dir.iterdir())


def test_each_page_is_written_exactly_once(spark, setting, tmp_path):
    pages = make_numbered_df(spark, setting).selectExpr(
        "id % 2 AS run_id", "int(id) AS page", "file_name", "text AS body"
    )
    assert land_pages(
        fail_first_attempt(pages), Stage.at(spark, str(tmp_path))
    ).isEmpty()
    assert count_written_ids(tmp_path) == Counter(range(NUM_ROWS))


def test_each_file_is_restored_exactly_once(spark, setting, tmp_path):
    files = make_numbered_df(spark, setting).selectExpr(
        "file_name", "localtimestamp() AS modified_at", "text AS content"
    )
    restore_files(fail_first_attempt(files), Stage.at(spark, str(tmp_path / "stage")))
    assert count_written_ids(tmp_path / "stage") == Counter(range(NUM_ROWS))


def test_each_row_is_appended_exactly_once(spark, setting, tmp_path):
    df = make_numbered_df(spark, setting).selectExpr(
        "id", "date'2024-01-01' + int(id % 60) AS day"
    )
    table = Table(spark, str(tmp_path), "id bigint, day date", TimePartitioning("day"))
    table.append(fail_first_attempt(df))
    assert count_row_occurrences(table.read(), "id") == Counter(range(NUM_ROWS))
