import json
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import now, spark_partition_id

from gridtally.plans.archive import Archive, ArchiveMismatchError
from gridtally.sinks.landing import land_pages, restore_files
from gridtally.sources import stage as staging
from gridtally.sources.stage import Stage, list_files, read_stage
from tests.support import (
    count_row_occurrences,
    make_envelope,
    get_file_mtimes,
    make_df,
    make_landed_file,
    record,
)

FILE_SCHEMA = "file_name string, modified_at timestamp_ntz, content binary"
PAGE_SCHEMA = "run_id bigint, page int, file_name string, body string"
FILES = [
    ("plain.json", datetime(2025, 3, 9, 2, 30, 0, 1), b"{}\r\n"),
    ("a day/plain.json", datetime(2025, 3, 9), b"[]"),
    ("twin.json", datetime(2025, 3, 9, 23, 59), b"{}\r\n"),
    ("_empty (1)+%20:#.json", datetime(1999, 1, 1), b""),
    (".é.gz", datetime(2025, 3, 10), b"\xff\x00"),
]


@pytest.fixture
def files(spark):
    return make_df(
        spark,
        [dict(zip(("file_name", "modified_at", "content"), file)) for file in FILES],
        FILE_SCHEMA,
    )


def pages(spark, *keys):
    body = make_envelope(record(), indent=2)
    return spark.createDataFrame(
        [(run_id, page, f"{run_id}_{page}.json", body) for run_id, page in keys],
        PAGE_SCHEMA,
    )


@pytest.mark.parametrize("shards", [1, 3])
def test_files_round_trip_byte_for_byte(spark, tmp_path, files, shards):
    restore_files(files, Stage.at(spark, str(tmp_path / "a stage"), shards))
    restored_df = read_stage(spark, Stage.at(spark, str(tmp_path / "a stage")))
    assert count_row_occurrences(
        restored_df, "file_name", "modified_at", "content"
    ) == Counter(FILES)
    assert all(
        entry.name.startswith("shard=") == (shards > 1)
        for entry in (tmp_path / "a stage").iterdir()
    )


def test_listing_excludes_marker_files_and_hidden_directories(spark, tmp_path):
    for name in [
        "a.json",
        "_SUCCESS",
        ".a.json.crc",
        "_drafts-1/b.json",
        "2025/03/c.json",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("é")
    listing = list_files(spark, Stage.at(spark, str(tmp_path)))
    assert count_row_occurrences(listing, "file_name", "size_bytes") == Counter(
        [("a.json", 2), ("2025/03/c.json", 2)]
    )


def test_sharded_read_uses_all_cores_and_scales_partitions_with_size(
    spark, tmp_path, monkeypatch
):
    stage = Stage.at(spark, str(tmp_path), shards=2)
    columns = (
        "concat(id, '.json') AS file_name",
        "localtimestamp() AS modified_at",
        "'{}' AS content",
    )
    restore_files(spark.range(452).selectExpr(*columns), stage)
    rows_per_partition = count_row_occurrences(
        read_stage(spark, stage).select(spark_partition_id())
    )
    assert len(rows_per_partition) == spark.sparkContext.defaultParallelism
    assert max(rows_per_partition.values()) < 1.3 * 452 / len(rows_per_partition)

    monkeypatch.setattr(staging, "BYTES_PER_TASK", 2**22)
    num_partitions = read_stage(spark, stage).rdd.getNumPartitions()
    (tmp_path / "large.json").write_bytes(bytes(3 * 2**22))
    assert read_stage(spark, stage).rdd.getNumPartitions() == num_partitions + 3


def test_directory_is_listed_in_bounded_batches(tmp_path):
    for i in range(25):
        (tmp_path / f"{i}.json").touch()
    root = pa.record_batch({"path": pa.nulls(1)})
    assert [
        len(batch)
        for batch in staging._list_directories(Stage(f"file:{tmp_path}"), 10, [root])
    ] == [10, 10, 5]


def test_missing_stage_returns_empty_listing(spark, tmp_path):
    assert list_files(spark, Stage.at(spark, str(tmp_path / "none"))).isEmpty()


def test_pages_are_written_as_single_line_json_without_overwriting(spark, tmp_path):
    (tmp_path / "1_0.json").write_text("landed earlier")
    assert land_pages(
        pages(spark, (1, 0), (1, 1), (1, 1)), Stage.at(spark, str(tmp_path))
    ).isEmpty()
    assert (tmp_path / "1_0.json").read_text() == "landed earlier"
    (line,) = (tmp_path / "1_1.json").read_text().splitlines()
    assert json.loads(line) == json.loads(make_envelope(record()))


def test_failed_write_aborts_its_run_and_leaves_no_partial_files(spark, tmp_path):
    (tmp_path / "1_1.json").mkdir()
    failures = land_pages(
        pages(spark, (1, 0), (1, 1), (1, 2), (2, 0), (2, 1)),
        Stage.at(spark, str(tmp_path)),
    )
    assert count_row_occurrences(failures, "run_id", "page") == Counter([(1, 1)])
    assert sorted(get_file_mtimes(tmp_path)) == [
        str(tmp_path / name) for name in ("1_0.json", "2_0.json", "2_1.json")
    ]


def test_archive_deduplicates_files_and_restores_stage(spark, tmp_path, files):
    stage, restored_stage = (
        Stage.at(spark, str(tmp_path / name)) for name in ("stage", "copy")
    )
    restore_files(files, stage)
    mtimes_before = get_file_mtimes(tmp_path / "stage")
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add_stage(stage)
    archive.add_stage(stage)
    archive.add(files)
    archive.restore(restored_stage)

    assert get_file_mtimes(tmp_path / "stage") == mtimes_before
    assert count_row_occurrences(archive.table.read()) == Counter(FILES)
    assert len(archive.table.read().inputFiles()) == len(
        {modified_at.date() for _, modified_at, _ in FILES}
    )
    assert count_row_occurrences(
        read_stage(spark, restored_stage), "file_name", "modified_at", "content"
    ) == Counter(FILES)


def test_archive_restores_latest_version_of_rewritten_file(spark, tmp_path, files):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add(files)
    archive.add(
        make_df(
            spark,
            [make_landed_file("plain.json", b"1", datetime(2026, 1, 1))],
            FILE_SCHEMA,
        )
    )
    archive.restore(Stage.at(spark, str(tmp_path / "copy")))
    assert archive.table.read().count() == len(FILES) + 1
    assert (tmp_path / "copy" / "plain.json").read_text() == "1"


def test_files_modified_during_archiving_are_not_committed(spark, tmp_path, files):
    archive = Archive(spark, str(tmp_path))
    with pytest.raises(ArchiveMismatchError):
        archive.add(files.withColumn("content", now().cast("string")))
    assert archive.table.read().isEmpty()
