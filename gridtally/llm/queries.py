"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html). Large output values are returned as digests.

The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent, and the tests compare their results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha1,
    sha2,
    struct,
    trim,
)

from gridtally.llm.embedding_dedup import cluster_embeddings
from gridtally.llm.language_id import identify_languages, train_identifier
from gridtally.llm.mixing import (
    Marginal,
    Mixture,
    calibrate_mixture,
    classify_topic,
    word_count,
)
from gridtally.llm.neighbours import find_nearest_neighbours
from gridtally.llm.packing import pack_best_fit, tokenise_into_pieces
from gridtally.llm.scratch import materialise
from gridtally.llm.secret_examples import generate_synthetic_findings
from gridtally.llm.secret_scan import find_secrets, train_secret_forest
from gridtally.llm.simhash import cluster_by_simhash
from gridtally.llm.substring_dedup import remove_repeated_passages
from gridtally.llm.warc import sha1_hex_to_base32, read_pages, write_pages
from gridtally.session import apply_defaults, new_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIX_EXPONENT = 0.7
MIX_SHARE = 0.6


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the session defaults and read a Parquet table from the corpus directory."""
    apply_defaults(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


REPEATED_PASSAGES_SQL = r"""WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest([sha256(array_to_string(words[start:start + 34], ' ')) FOR start IN range(1, len(words) - 33)]) AS run
    FROM split),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1),
removed AS (SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 35-word spans and return each document's word counts and a digest of the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    kept_sha256 = sha2(trim(normalised_text), 256).alias("kept_sha256")
    return remove_repeated_passages(documents, window=35).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classes, its probability under ``build_tempered_mixture``, and whether it is sampled."""
    derived_columns = [
        classify_topic(col("text")).alias("topic"),
        word_count(col("text")).alias("words"),
    ]
    documents = materialise(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "lang", *derived_columns
        )
    )
    return build_tempered_mixture(documents, col("words"), col("topic")).draws()


def build_tempered_mixture(
    documents: DataFrame, token_count: Column, topic: Column
) -> Mixture:
    """Build a mixture that retains 60% of tokens, weighting each source, language and topic by ``size ** 0.7``."""
    marginals = [
        Marginal(classes, exponent=MIX_EXPONENT)
        for classes in (col("source"), col("lang"), topic)
    ]
    return calibrate_mixture(documents, token_count, marginals, MIX_SHARE)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, digest and classifier prediction of every candidate credential in the documents."""
    model = train_secret_forest(generate_synthetic_findings(spark))
    findings = find_secrets(read_corpus_table(spark, data_dir, "documents"), model)
    value_columns = [
        length("value").alias("length"),
        sha2("value", 256).alias("value_sha256"),
    ]
    return findings.select("doc_id", "start", *value_columns, "score", "is_secret")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the minimum id in its connected component.

    Two documents are linked if their fingerprints are within a Hamming distance of 3.
    """
    clusters = cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and checksum."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` and return each piece's sequence id, offset and the CRC-32 of its token ids.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenise_into_pieces(documents, tokenizer_file, SEQUENCE_TOKENS, end_id=0)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


NEAR_DUPLICATE_EMBEDDINGS_SQL = """WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
      AND list_bool_or([part <> 0 FOR part IN embedding])),
links AS (
    SELECT one.vec_id, other.vec_id AS other_id FROM usable one JOIN usable other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT other_id, origin FROM reached JOIN links USING (vec_id))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98, flagging each cluster's minimum id as kept."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


ARCHIVED_PAGES_SQL = """WITH digested AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, start, 5))::INT + 1]
                        FOR start IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM digested"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each payload's size and digest."""

    def summarise_payload(payload: Column) -> Column:
        size = length(payload).cast("long")
        digest = sha1_hex_to_base32(sha1(payload))
        return struct(size.alias("payload_bytes"), digest.alias("payload_digest"))

    warc_dir = new_work_folder(spark, "warc")
    write_pages(
        read_corpus_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=0
    )
    page_id, refers_to = (col(name).cast("long") for name in ("page_id", "refers_to"))
    return read_pages(spark, warc_dir, summarise_payload).select(
        page_id, "content.*", "record_type", refers_to
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using models trained on two thirds of the corpus."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    predictions = identify_languages(
        documents.drop("lang"), train_identifier(documents.filter("NOT held_out"))
    )
    return predictions.drop("text")
