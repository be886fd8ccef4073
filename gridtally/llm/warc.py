"""Write web pages to WARC files with payload deduplication, and read archives as DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    count,
    first,
    inline,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from gridtally.filesystems import qualify_path
from gridtally.llm.frames import column, limit_batch_bytes, to_utf8_bytes
from gridtally.llm.scratch import scratch_tables, materialise
from gridtally.llm.warc_source import SCHEMA, WarcSource
from gridtally.operators.relational import with_join_hint

PAGE_ID_HEADER = "Page-ID"
NO_URL = "about:blank"

# Standard WARC profile for revisit records that omit a payload identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    decode_http: bool = False,
    header_columns: Mapping[str, str] | None = None,
    partition_bytes: int = 128 * 2**20,
    split_files: bool = True,
) -> DataFrame:
    """Read records matching ``where`` from an archive, or recursively from a directory. See ``warc_source.SCHEMA``.

    Predicates on header columns are pushed down and evaluated before the payload is read. ``header_columns`` adds
    more header columns, e.g. ``{"truncated": "WARC-Truncated"}``; missing headers are null. An empty directory returns
    no rows, and a corrupt archive fails the job with an error naming the file. HTTP bodies are returned raw unless
    ``decode_http`` is set, which decodes them with ``http_bodies.decode_body``.

    Files large enough to cause straggler tasks are split into ranges of ``partition_bytes``. If a split boundary falls
    inside a nested archive stored as a payload, the job fails and must be rerun with ``split_files=False``.
    """
    header_columns = dict(header_columns or {})
    if conflicting_columns := {name.lower() for name in header_columns}.intersection(
        StructType.fromDDL(SCHEMA).names
    ):
        raise ValueError(
            f"records already have the columns {', '.join(sorted(conflicting_columns))}"
        )
    options = {
        "payloads": payloads,
        "decodeHttp": decode_http,
        "headerColumns": json.dumps(header_columns),
        "partitionBytes": partition_bytes,
        "minPartitions": 2 * spark.sparkContext.defaultParallelism,
        "splitFiles": split_files,
    }
    with _register_warc_source(spark):
        records = (
            spark.read.format("warc")
            .options(**options)
            .load(qualify_path(spark, path))
            .filter(where)
        )
    # Spark 4.1 reuses the filters last pushed down to a Python source for every later query on the same load. This
    # generator blocks further pushdown, so filters from one downstream query cannot leak into another.
    return records.select(inline(array(struct("*"))))


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Append one record per page to the directory ``path``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest (id, URL) is written as a
    response and its duplicates as revisit records, with nulls sorting lowest. Null HTML becomes an empty payload and a
    null URL becomes ``about:blank``. Duplicate rows produce duplicate records; empty input creates an empty directory.
    """
    spark = pages.sparkSession
    page_key = struct(
        column(id_column).alias("id"),
        coalesce(column(url_column), lit(NO_URL)).alias("url"),
    )
    hashed_pages = pages.select(
        page_key.alias("page"), to_utf8_bytes(html_column).alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    date = lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    is_revisit = coalesce(col("original") != col("page"), lit(False))
    headers = {
        PAGE_ID_HEADER: col("page.id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    with scratch_tables(spark) as write_scratch, _register_warc_source(spark):
        pages_by_digest = hashed_pages.filter(
            length("payload") >= min_revisit_bytes
        ).groupBy("sha1")
        originals = pages_by_digest.agg(
            F.max("page").alias("original"), count("*").alias("copies")
        ).filter("copies > 1")
        original_lookup = with_join_hint(
            write_scratch(originals.select("sha1", "original.*"))
        )
        records = hashed_pages.join(
            original_lookup.select("sha1", struct("id", "url").alias("original")),
            "sha1",
            "left",
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page").alias("record_id"),
            date.alias("date"),
            col("page.url").alias("target_uri"),
            concat(lit("sha1:"), sha1_hex_to_base32(col("sha1"))).alias(
                "payload_digest"
            ),
            when(is_revisit, _record_id("original")).alias("refers_to"),
            lit("application/http; msgtype=response").alias("content_type"),
            map_from_arrays(lit(list(headers)), array(*headers.values())).alias(
                "headers"
            ),
            concat(lit(_HTTP_HEAD), length("payload").cast("string")).alias(
                "http_head"
            ),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        records.write.format("warc").mode("append").save(qualify_path(spark, path))


def read_pages(
    spark: SparkSession,
    path: str,
    extract_content: Callable[[Column], Column] = lambda payload: payload,
) -> DataFrame:
    """Read all archived pages as ``page_id`` (string), ``url``, ``record_type``, ``refers_to`` and ``content``.

    Revisit records resolve to the page id and content of the original response, or to nulls if it is missing.
    ``extract_content`` transforms each decoded payload before materialisation. Only revisited responses are shuffled,
    provided their ids are small enough to broadcast.
    """
    page_columns = [
        col("headers")[PAGE_ID_HEADER.lower()].alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    ]
    responses = read_warc(spark, path, "record_type = 'response'", decode_http=True)
    responses = materialise(
        responses.select(
            *page_columns, "record_id", extract_content(col("payload")).alias("content")
        )
    )
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    revisits = materialise(
        revisits.select(*page_columns, col("refers_to").alias("record_id"))
    )

    revisited_ids = with_join_hint(materialise(revisits.select("record_id").distinct()))
    original = struct(col("page_id").alias("refers_to"), "content")
    originals = responses.join(revisited_ids, "record_id", "left_semi").groupBy(
        "record_id"
    )
    # Materialise the aggregation so Spark can split skewed join partitions for pages with many revisits.
    originals = materialise(
        originals.agg(first(original).alias("original")).select(
            "record_id", "original.*"
        )
    )
    resolved_revisits = revisits.join(originals.hint("merge"), "record_id", "left")
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).drop(
        "record_id"
    )


def sha1_hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the uppercase Base32 used in WARC. Every 10 hex digits map to 8 Base32 digits."""
    chunks = transform(
        regexp_extract_all(sha1, lit("(.{10})")),
        lambda hex_chunk: lpad(conv(hex_chunk, 16, 32), 8, "0"),
    )
    return translate(array_join(chunks, ""), _SPARK_DIGITS, _BASE32_DIGITS)


@contextmanager
def _register_warc_source(spark: SparkSession) -> Iterator[None]:
    """Register the data source and temporarily make ``spark`` the thread's active session, where Spark looks it up."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    limit_batch_bytes(spark)
    session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        spark.dataSource.register(WarcSource)
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def _record_id(page_column: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response without joining to it."""
    digest = md5(concat(to_json(page_column), "sha1"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
