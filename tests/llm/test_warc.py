"""Tests for reading and writing WARC files. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.llm.http_bodies import MAX_INFLATED_BYTES, decode_body
from gridtally.llm.queries import archived_pages
from gridtally.llm.warc import read_pages, read_warc, write_pages
from gridtally.llm.warc_format import compress_record, read_records, open_record_range
from gridtally.llm.warc_source import SCHEMA, WarcReader
from tests.llm.support import generate_text, table
from tests.support import count_row_occurrences, get_physical_plan
from tests.test_retries import fail_first_attempt, make_numbered_df

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = {
    "request": generate_text(1, 30_000).encode(),
    "resource": b"\r\n\r\nWARC/1.1\r\n\x1f\x8b",
    "metadata": b"",
}
GZIP_MEMBERS = [
    compress_record({"WARC-Type": record_type}, block)
    for record_type, block in BLOCKS.items()
]
UNCOMPRESSED_WARC = gzip.decompress(b"".join(GZIP_MEMBERS))
LAYOUTS = {
    "sized members": b"".join(GZIP_MEMBERS),
    "bare members": b"".join(
        gzip.compress(gzip.decompress(member)) for member in GZIP_MEMBERS
    ),
    "one member": gzip.compress(UNCOMPRESSED_WARC),
    "plain": UNCOMPRESSED_WARC,
}


def read_blocks(data, skipped=None):
    records = read_records(
        io.BufferedReader(io.BytesIO(data)),
        lambda headers: headers["warc-type"] != skipped,
    )
    return {headers["warc-type"]: block for headers, block in records}


def read_blocks_in_range(data, start, end):
    stream = open_record_range(io.BytesIO(data), len(data), start, min(end, len(data)))
    return [block for _, block in read_records(stream, lambda headers: True)]


def encode_chunked(body):
    return b"".join(
        b"%x;note\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (body[:11], body[11:], b"")
    )


def make_reader(directory, partition_bytes=2**20):
    return WarcReader(
        f"file:{directory}",
        to_arrow_schema(StructType.fromDDL(SCHEMA)),
        True,
        partition_bytes,
        1,
    )


@pytest.mark.parametrize("skipped", [None, *BLOCKS])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_all_layouts_and_rejects_truncated_files(layout, skipped):
    assert read_blocks(LAYOUTS[layout], skipped) == {
        record_type: block
        for record_type, block in BLOCKS.items()
        if record_type != skipped
    }
    with pytest.raises(ValueError, match="cut off"):
        read_blocks(LAYOUTS[layout][:20_000], skipped)


def test_skipped_payload_is_not_decompressed():
    corrupt_data = (
        GZIP_MEMBERS[0][:20_000]
        + bytes(len(GZIP_MEMBERS[0]) - 20_000)
        + GZIP_MEMBERS[1]
    )
    assert read_blocks(corrupt_data, skipped="request") == {
        "resource": BLOCKS["resource"]
    }
    with pytest.raises(ValueError):
        read_blocks(corrupt_data)


@pytest.mark.parametrize("step", [1, 61, 1000])
@pytest.mark.parametrize("layout", ["members", "one member", "plain"])
def test_byte_range_splits_read_each_record_exactly_once(layout, step):
    blocks = [generate_text(i, 10 * i).encode() + b"\x1f\x8b\x08" * i for i in range(8)]
    members = b"".join(compress_record({}, block) for block in blocks)
    uncompressed = gzip.decompress(members)
    data = {
        "members": members,
        "one member": gzip.compress(uncompressed),
        "plain": uncompressed,
    }[layout]
    assert [
        block
        for offset in range(0, len(data), step)
        for block in read_blocks_in_range(data, offset, offset + step)
    ] == blocks


def test_rejects_byte_range_ending_inside_nested_archive():
    uncompressed = gzip.decompress(compress_record({}, UNCOMPRESSED_WARC))
    uncompressed_member = gzip.compress(
        gzip.decompress(compress_record({}, b"".join(GZIP_MEMBERS))), 0
    )
    for data in (uncompressed, uncompressed_member):
        assert len(read_blocks_in_range(data, 0, len(data))) == 1
        with pytest.raises(ValueError, match="cut off"):
            read_blocks_in_range(data, 0, 1000)


def test_splits_large_file_across_partitions_and_pushes_down_header_filters(
    spark, tmp_path
):
    record_headers = [
        {"WARC-Target-URI": i, "WARC-Truncated": "length" if i % 3 else None}
        for i in range(300)
    ]
    records = [
        compress_record(headers, generate_text(i, 200).encode())
        for i, headers in enumerate(record_headers)
    ]
    (tmp_path / "large.warc.gz").write_bytes(b"".join(records))
    options = {
        "header_columns": {"truncated": "WARC-Truncated"},
        "partition_bytes": 40_000,
    }

    untruncated_df = read_warc(spark, str(tmp_path), "truncated IS NULL", **options)
    assert " Filter " not in get_physical_plan(untruncated_df)
    rows = untruncated_df.selectExpr(
        "int(target_uri)", "string(payload)", "spark_partition_id()"
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, generate_text(i, 200)) for i in range(0, 300, 3)
    ]
    assert len({row[2] for row in rows}) >= 4
    unsplit_df = read_warc(spark, str(tmp_path), split_files=False, **options)
    assert count_row_occurrences(
        unsplit_df.selectExpr("truncated", "spark_partition_id() AS task")
    ) == {(None, 0): 100, ("length", 0): 200}
    with pytest.raises(ValueError, match="already have"):
        read_warc(spark, str(tmp_path), header_columns={"Payload": "WARC-Truncated"})


def test_decodes_http_encodings_and_returns_undecodable_body_unchanged():
    page = generate_text(3, 50).encode()
    for header, body in [
        ("Transfer-Encoding: chunked", encode_chunked(page)),
        ("transfer-encoding: GZIP, chunked", encode_chunked(gzip.compress(page))),
        ("Content-Encoding: deflate", zlib.compress(page)),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-15)),
    ]:
        assert decode_body(f"HTTP/1.1 200 OK\r\n{header}\r\nServer: x", body) == page

    gzip_bomb = gzip.compress(bytes(MAX_INFLATED_BYTES + 1), 1)
    truncated_bodies = [encode_chunked(page)[:40], gzip.compress(page)[:40]]
    for body in [page, b"", b"f" * 30 + b"\r\nx", gzip_bomb, *truncated_bodies]:
        assert (
            decode_body(
                "Transfer-Encoding: chunked\r\nContent-Encoding: br, gzip", body
            )
            == body
        )


def test_decodes_third_party_pages_and_returns_null_for_orphan_revisits(
    spark, tmp_path
):
    page = b"<p>some page</p>"
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "a",
        "Content-Type": "application/http",
    }
    records = [
        compress_record(
            warc_headers, http_headers + encode_chunked(gzip.compress(page))
        )
    ] * 2
    records += [
        compress_record({"WARC-Type": "revisit", "WARC-Refers-To": record_id}, b"")
        for record_id in "ab"
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    page_counts = Counter(
        (row.record_type, row.content)
        for row in read_pages(spark, str(tmp_path)).collect()
    )
    assert page_counts == {
        ("response", page): 2,
        ("revisit", page): 1,
        ("revisit", None): 1,
    }


def test_folded_and_repeated_headers_are_joined():
    record = b"WARC/1.0\r\nWARC-Type: a\r\n  b\r\nwarc-type: c\r\nCONTENT-LENGTH: 1\r\n\r\nx\r\n\r\n"
    assert read_blocks(record) == {"a b, c": b"x"}


def test_files_are_packed_into_partitions_and_filters_follow_sql_semantics(
    spark, tmp_path
):
    for index, uri in enumerate(["http://a", "https://b", None]):
        (tmp_path / f"{index}.warc.gz").write_bytes(
            compress_record({"WARC-Target-URI": uri}, b"x" * index)
        )
    (tmp_path / "large.warc").write_bytes(b"\r\n" * 1000)
    (tmp_path / "draft.warc.gz.open").write_bytes(b"unfinished")
    assert [
        len(partition.value) for partition in make_reader(tmp_path, 1000).partitions()
    ] == [1, 3]

    uri = ("target_uri",)
    unsupported_filter = api.IsNotNull(("payload",))
    for predicate, lengths in [
        (api.StringStartsWith(uri, "https"), [1]),
        (api.Not(api.EqualTo(uri, "http://a")), [1]),
        (api.Not(api.EqualNullSafe(uri, "http://a")), [1, 2]),
        (api.Not(api.In(uri, ("http://a", None))), []),
        (api.IsNull(uri), [2]),
        (api.LessThan(("content_length",), 2), [0, 1]),
    ]:
        reader = make_reader(tmp_path)
        assert reader.pushFilters([predicate, unsupported_filter]) == [
            unsupported_filter
        ]
        batches = reader.read(*reader.partitions())
        assert (
            sorted(
                length
                for batch in batches
                for length in batch["content_length"].to_pylist()
            )
            == lengths
        )


def test_edge_case_pages_round_trip_and_filters_are_pushed_down(spark, tmp_path):
    long_page = generate_text(2, 200_000)
    rows = [
        (page_id, f"http://site.invalid/{page_id}", "<p>shared é</p>")
        for page_id in range(1, 30)
    ]
    rows += [(None, "http://a\r\nb", rows[0][2]), rows[0], rows[-1]]
    rows += [(30, None, None), (31, "u", ""), (32, "v", long_page)]
    write_pages(table(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=1)

    pages = read_pages(spark, str(tmp_path)).collect()
    expected = Counter(
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in rows
    )
    assert Counter((page.page_id, bytes(page.content)) for page in pages) == expected
    reference_counts = Counter((page.record_type, page.refers_to) for page in pages)
    assert reference_counts == {("response", None): 5, ("revisit", "29"): 30}
    assert {"about:blank", "http://a%0D%0Ab"} < {page.url for page in pages}
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
        ).count(b"shared")
        == 2
    )

    responses_df = read_warc(
        spark, str(tmp_path), "record_type = 'response'", payloads=False
    )
    assert " Filter " not in get_physical_plan(responses_df)
    assert [responses_df.where("target_uri = 'u'").count(), responses_df.count()] == [
        1,
        5,
    ]


def test_task_retry_does_not_duplicate_records(spark, setting, tmp_path):
    pages_df = make_numbered_df(spark, setting).selectExpr(
        "id AS page_id", "file_name AS url", "text AS html"
    )
    write_pages(fail_first_attempt(pages_df), str(tmp_path))
    assert list(tmp_path.glob("*.open"))
    assert count_row_occurrences(
        read_warc(spark, str(tmp_path), payloads=False), "target_uri"
    ) == count_row_occurrences(pages_df, "url")


@pytest.mark.parametrize(
    "rows", [[(1, "a", "é"), (2, "b", None), (3, "c", "é"), (4, None, "")], []]
)
def test_query_resolves_revisits_to_original_payload(spark, tmp_path, rows):
    table(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        reference = ("revisit", page_id + 2) if page_id < 3 else ("response", None)
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *reference,
        ] += 1
    assert count_row_occurrences(archived_pages(spark, tmp_path)) == expected
