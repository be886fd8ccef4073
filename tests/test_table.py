import shutil
from collections import Counter
from datetime import date
from urllib.parse import unquote

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit, rand

from gridtally.operators import relational
from gridtally.sinks.table import (
    ConcurrentWriteError,
    SourceOffset,
    TimePartitioning,
    Table,
)
from tests.support import count_row_occurrences, make_df

SCHEMA = "day date, name string, amount int"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, [dict(zip(("day", "name", "amount"), row)) for row in values], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, TimePartitioning("day"))


def test_new_table_is_empty_with_declared_schema(table):
    assert table.version == 0
    assert table.read().dtypes == [
        ("day", "date"),
        ("name", "string"),
        ("amount", "int"),
    ]
    assert table.read().isEmpty()


def test_append_matches_columns_by_name_and_keeps_duplicates(table, rows):
    table.append(rows((JANUARY, "a", 1), (None, "", None)))
    table.append(
        rows((JANUARY, "a", 1)).select("amount", "name", "day", lit("ignored"))
    )
    assert count_row_occurrences(table.read()) == Counter(
        {(JANUARY, "a", 1): 2, (None, "", None): 1}
    )
    assert count_row_occurrences(table.added_since(1)) == Counter([(JANUARY, "a", 1)])
    assert table.read(version=1).count() == 2


def test_append_is_idempotent_per_source_offset(spark, table, rows):
    assert table.append(rows((JANUARY, "a", 1)), SourceOffset("stream", 0))
    reopened = Table(spark, table.path, SCHEMA, TimePartitioning("day"))
    assert not reopened.append(rows((JANUARY, "again", 1)), SourceOffset("stream", 0))
    assert reopened.append(rows((JANUARY, "b", 1)), SourceOffset("other", 0))
    assert reopened.append(rows((JANUARY, "c", 1)), SourceOffset("stream", 1))
    assert count_row_occurrences(table.read(), "name") == Counter("abc")


def test_failed_replace_preserves_existing_rows(table, rows):
    table.append(rows((JANUARY, "old", 1)))
    replacement_df = rows((JANUARY, "new", 1), (FEBRUARY, "new", 2)).repartition(2)
    with pytest.raises(SparkRuntimeException):
        table.replace(
            replacement_df.filter(assert_true(col("amount") + rand() < 2).isNull())
        )
    assert count_row_occurrences(table.read(), "name") == Counter(["old"])


def test_reader_keeps_snapshot_after_replace(table, rows):
    table.append(rows((JANUARY, "old", 1)))
    snapshot_df = table.read()
    table.replace(rows((FEBRUARY, "new", 2)))
    assert (
        count_row_occurrences(snapshot_df, "name"),
        count_row_occurrences(table.read(), "name"),
    ) == (Counter(["old"]), Counter(["new"]))


def test_failed_audit_aborts_commit(table, rows):
    def failing_audit(written_df):
        raise ValueError(f"saw {written_df.count()} rows")

    with pytest.raises(ValueError, match="saw 2 rows"):
        table.append(rows((JANUARY, "a", 1), (FEBRUARY, "b", 2)), audit=failing_audit)
    assert table.version == 0


def test_concurrent_write_fails_for_second_committer(table, rows):
    with pytest.raises(ConcurrentWriteError):
        table.append(
            rows((JANUARY, "slow", 1)),
            audit=lambda _: table.append(rows((JANUARY, "quick", 1))),
        )
    assert count_row_occurrences(table.read(), "name") == Counter(["quick"])


@pytest.mark.parametrize(
    "broadcast_limit", [relational.BROADCAST_LIMIT_BYTES, 0], ids=["small", "large"]
)
def test_upsert_rewrites_only_affected_partitions(
    table, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    table.append(
        rows(
            (JANUARY, "a", 1),
            (FEBRUARY, "a", 2),
            (FEBRUARY, "a", 3),
            (FEBRUARY, "b", 4),
            (None, None, 5),
        )
    )
    folders_before = set(table.current_folders())
    table.upsert(
        rows((FEBRUARY, "a", 20), (None, None, 50), (None, "c", 60)), ["day", "name"]
    )

    assert count_row_occurrences(table.read(), "amount") == Counter([1, 20, 4, 50, 60])
    assert [
        folder.rpartition("=")[2]
        for folder in folders_before & set(table.current_folders())
    ] == ["2024-01-01"]
    assert count_row_occurrences(table.read_spans([None]), "amount") == Counter(
        [50, 60]
    )


@pytest.mark.parametrize(
    "folder_columns", [[], ["name"]], ids=["plain files", "partitioned folder"]
)
def test_imported_files_are_read_and_replaced_by_partition(
    table, rows, tmp_path, folder_columns
):
    source = tmp_path / "old history 100%"
    rows((JANUARY, "a", 1), (FEBRUARY, "a", 2), (None, "b", 3)).write.partitionBy(
        folder_columns
    ).parquet(str(source))
    table.append_files([str(source)])
    table.append_files([str(source)])
    assert all("/commit=" in path for path in table.read().inputFiles())
    assert count_row_occurrences(
        table.read_spans([FEBRUARY, None]), "name", "amount"
    ) == {("a", 2): 2, ("b", 3): 2}

    table.replace_spans([JANUARY], rows((JANUARY, "a", 10)))
    assert count_row_occurrences(table.read(), "amount") == Counter([10, 2, 2, 3, 3])
    table.append_files([str(source)])
    table.upsert(rows((FEBRUARY, "a", 20)), ["day", "name"])
    assert count_row_occurrences(table.read(), "amount") == Counter(
        [10, 1, 20, 3, 3, 3]
    )
    assert all("/span=" in folder for folder in table.current_folders())


def test_append_files_rejects_missing_column(table, rows, tmp_path):
    rows((JANUARY, "a", 1)).drop("amount").write.parquet(str(tmp_path / "source"))
    with pytest.raises(AnalysisException, match="amount"):
        table.append_files([str(tmp_path / "source")])
    assert table.version == 0


def test_read_stream_rejects_rewritten_table(table, rows):
    table.append(rows((JANUARY, "a", 1), (JANUARY, "b", 2)))
    assert table.read_stream().isStreaming
    table.upsert(rows((JANUARY, "a", 10)), ["day", "name"])
    table.append(rows((FEBRUARY, "a", 3)))
    assert [table.only_grew_since(version) for version in range(4)] == [
        False,
        False,
        True,
        True,
    ]
    with pytest.raises(ValueError, match="rewritten"):
        table.read_stream()


def test_deleting_unused_folders_preserves_current_rows(table, rows):
    table.append(rows((JANUARY, "a", 1), (FEBRUARY, "a", 2)))
    table.upsert(rows((FEBRUARY, "a", 20)), ["day", "name"])
    with pytest.raises(ZeroDivisionError):
        table.append(rows((JANUARY, "never", 0)), audit=lambda _: 1 / 0)

    assert len(table.unused_folders()) == 2
    for folder in table.unused_folders():
        shutil.rmtree(folder)
    assert count_row_occurrences(table.read(), "amount") == Counter([1, 20])


def test_changing_partitioning_requires_full_replace(spark, table, rows):
    table.append(rows((JANUARY, "a", 1)))
    daily_table = Table(spark, table.path, SCHEMA, TimePartitioning("day", "day"))
    with pytest.raises(ValueError, match="grain"):
        daily_table.upsert(rows((JANUARY, "a", 2)), ["day"])
    daily_table.replace(table.read())
    assert daily_table.read_spans([JANUARY]).count() == 1


def test_upsert_rejects_schema_that_drops_a_column(spark, table, rows):
    table.append(rows((JANUARY, "a", 1), (JANUARY, "b", 2)))
    narrow_table = Table(
        spark, table.path, "day date, name string", TimePartitioning("day")
    )
    with pytest.raises(ValueError, match="columns"):
        narrow_table.upsert(rows((JANUARY, "a", 3)), ["day", "name"])
    assert count_row_occurrences(narrow_table.read(), "name") == Counter("ab")


def test_large_partition_is_written_by_multiple_tasks(spark, table, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    large_df = spark.range(100_000, numPartitions=4).selectExpr(
        "date'2024-01-01' day", "string(id) name", "1 amount"
    )
    table.append(large_df)
    assert len(table.read().inputFiles()) > 1


def test_upsert_above_broadcast_limit_does_not_shuffle_retained_rows(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", 0)
    names = [str(i * 37 % 100) for i in range(100)]
    table.append(rows(*[(JANUARY, name, 1) for name in names]).coalesce(1))
    table.upsert(rows((JANUARY, "0", 2)), ["day", "name"])
    names_per_file = [
        [row.name for row in spark.read.parquet(unquote(path)).collect()]
        for path in table.read().inputFiles()
    ]
    assert sorted(names_per_file) == [names[:1], names[1:]]
