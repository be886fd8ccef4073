"""Removes long word sequences that occur more than once in a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content. A window's *anchor*
is its minimizer (the n-gram with the smallest hash), and consecutive windows with the same anchor form a *passage*.
Identical windows have the same anchor and so land in the same shard, and a passage whose anchor occurs only once
cannot contain a duplicate. Each shard indexes its distinct passages and queries the index with them; matching
statistics of at least the window length identify the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    struct,
    when,
    xxhash64,
)

from gridtally.llm.batches import (
    expand_ranges,
    find_run_boundaries,
    chunk_texts,
    rebatch_by_key,
)
from gridtally.llm.fm_index import FMIndex
from gridtally.llm.frames import (
    apply_arrow_udf,
    column,
    limit_batch_bytes,
    unpack_row,
    to_utf8_bytes,
    pack_row,
)
from gridtally.llm.scratch import Store, scratch_tables, materialise
from gridtally.llm.words import WordBuffer

_TEXT_KEY = ["owner", "content"]
_PASSAGE_KEY = ["anchor", "digest"]
_PASSAGE_LOCATION_SCHEMA = "owner long, content long, copies long, anchor long, digest long, start int, length int, recurs boolean"
_PASSAGE_SCHEMA = "anchor long, digest long, copies long, crowded boolean, text binary"
_CLEANED_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_words: int = 200_000,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the input.

    All rows are returned, with the cleaned text, ``n_words`` (before removal), ``n_removed`` and ``removed_spans``
    (zero-based word offsets, end exclusive). All occurrences are removed, including those within a single document,
    and whitespace between the remaining words is preserved. Null and empty texts have no words and are unchanged. Ids
    may be null or duplicated; a duplicate row counts as another occurrence. ``shard_words`` controls the index size
    and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    limit_batch_bytes(documents.sparkSession)
    join_keys = [
        xxhash64(column(id_column)).alias("owner"),
        xxhash64(column(text_column)).alias("content"),
    ]
    texts_df = documents.select(
        *join_keys,
        lit(1).cast("long").alias("copies"),
        to_utf8_bytes(text_column).alias("text"),
    )
    with scratch_tables(documents.sparkSession) as store:
        spans_df = _find_repeated_spans(
            texts_df, window, max(window // 3, 1), shard_words, store
        )
        spans_df = materialise(
            spans_df.groupBy(*_TEXT_KEY).agg(
                collect_set(struct("start", "end")).alias("spans")
            )
        )

    text = col("row")[text_column].cast("string")
    cleaned_struct = apply_arrow_udf(
        _remove_spans, _CLEANED_TYPE, coalesce(text, lit("")).cast("binary"), "spans"
    )
    cleaned_df = (
        documents.select(pack_row(), *join_keys)
        .join(spans_df, _TEXT_KEY, "left")
        .withColumn("cleaned", cleaned_struct)
    )
    output_columns = {
        text_column: when(text.isNotNull(), col("cleaned.text").cast("string")),
        "n_words": col("cleaned.n_words"),
        "n_removed": col("cleaned.n_removed"),
        "removed_spans": col("cleaned.spans"),
    }
    return unpack_row(cleaned_df, output_columns)


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_words: int, shard_words: int, store: Store
) -> DataFrame:
    """Return possibly overlapping word ranges that cover the repeated windows in each text.

    Aggregates are materialised before being joined back, so Spark can split a join skewed by a hot anchor or passage.
    """
    locations_df = store(
        texts.mapInArrow(
            partial(_split_passages, window, anchor_words), _PASSAGE_LOCATION_SCHEMA
        )
    )
    anchor_counts_df = locations_df.groupBy("anchor").agg(
        F.sum(col("copies") + col("recurs").cast("long")).alias("count")
    )
    locations_df = store(
        locations_df.join(
            store(anchor_counts_df.filter("count > 1").select("anchor")), "anchor"
        )
    )

    first_location = F.min(struct(*_TEXT_KEY, "start", "length")).alias("place")
    distinct_df = locations_df.groupBy(*_PASSAGE_KEY).agg(
        F.sum("copies").alias("copies"), first_location
    )
    distinct_df = store(distinct_df.select(*_PASSAGE_KEY, "copies", "place.*"))
    is_hot_anchor = (F.sum("length") > shard_words) & lit(anchor_words < window)
    hot_anchors_df = store(
        distinct_df.groupBy("anchor")
        .agg(is_hot_anchor.alias("crowded"))
        .filter("crowded")
    )
    passages_df = _with_passage_text(
        distinct_df.join(hot_anchors_df, "anchor", "left").fillna(False), texts
    )

    if hot_anchors_df.isEmpty():
        repeats_df = _search_passages(passages_df, window, shard_words)
    else:
        # Reshard anchors too large for one shard using whole windows as anchors, so each distinct window gets its own.
        passages_df = store(passages_df)
        hot_texts_df = passages_df.filter("crowded").withColumnsRenamed(
            dict(zip(_PASSAGE_KEY, _TEXT_KEY))
        )
        repeats_df = _search_passages(
            passages_df.filter("not crowded"), window, shard_words
        ).union(_find_repeated_spans(hot_texts_df, window, window, shard_words, store))
    matches_df = locations_df.withColumnRenamed("start", "base").join(
        repeats_df, _PASSAGE_KEY
    )
    return matches_df.selectExpr(
        *_TEXT_KEY, "base + start AS start", "base + `end` AS `end`"
    )


def _with_passage_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    passage_locations = collect_list(
        struct(*_PASSAGE_KEY, "copies", "crowded", "start", "length")
    ).alias("wanted")
    return texts.join(
        passages.groupBy(*_TEXT_KEY).agg(passage_locations), _TEXT_KEY
    ).mapInArrow(_read_passages, _PASSAGE_SCHEMA)


def _search_passages(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    partitioned_df = passages.repartition("anchor").sortWithinPartitions("anchor")
    search = partial(_search_shards, window, shard_words)
    return partitioned_df.mapInArrow(
        search, "anchor long, digest long, start int, end int"
    )


def _split_passages(
    window: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages of at most ``window`` windows and yield their locations.

    ``recurs`` is true if a passage's windows take their anchor from more than one position.
    """
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            words = WordBuffer(batch["text"][chunk])
            text_idx, window_starts = words.windows(window)
            if not len(window_starts):
                continue
            hashes = words.hashes(
                np.arange(words.bounds[-1] - anchor_words + 1), anchor_words
            )
            anchor_positions = _sliding_argmin(hashes, window - anchor_words + 1)[
                window_starts
            ]
            anchors = hashes[anchor_positions].view(np.int64)
            _, offsets_in_run = expand_ranges(
                0, np.diff(find_run_boundaries(text_idx, anchors))
            )
            first_windows = np.flatnonzero(offsets_in_run % window == 0)
            last_windows = np.append(first_windows[1:], len(window_starts)) - 1
            lengths = last_windows - first_windows + window
            columns = {
                name: batch[name][chunk].take(text_idx[first_windows])
                for name in (*_TEXT_KEY, "copies")
            } | {
                "anchor": anchors[first_windows],
                "digest": words.hashes(window_starts[first_windows], lengths).view(
                    np.int64
                ),
                "start": (
                    window_starts[first_windows] - words.bounds[text_idx[first_windows]]
                ).astype(np.int32),
                "length": lengths.astype(np.int32),
                "recurs": anchor_positions[first_windows]
                != anchor_positions[last_windows],
            }
            yield pa.record_batch(columns)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def _read_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        # Duplicate rows are adjacent after the join, so keep only the first of each run.
        batch = input_batch.take(
            find_run_boundaries(*[input_batch[key].to_numpy() for key in _TEXT_KEY])[
                :-1
            ]
        )
        for chunk in chunk_texts(batch["text"]):
            words = WordBuffer(batch["text"][chunk])
            locations_by_text = batch["wanted"][chunk]
            locations = pa.RecordBatch.from_struct_array(locations_by_text.flatten())
            starts = (
                np.repeat(words.bounds[:-1], locations_by_text.value_lengths())
                + locations["start"].to_numpy()
            )
            phrases = pa.array(
                words.phrases(starts, locations["length"].to_numpy()), pa.binary()
            )
            yield locations.drop_columns(["start", "length"]).append_column(
                "text", phrases
            )


def _search_shards(
    window: int, shard_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans in each passage whose matching statistics are at least ``window``."""
    for shard in rebatch_by_key(
        batches, ["anchor"], max(shard_words // (2 * window), 1)
    ):
        words = WordBuffer(shard["text"])
        symbols = words.symbols()
        # A passage always matches itself, which counts as a duplicate only if it represents multiple copies.
        min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
        lengths = FMIndex(symbols, words.bounds).matching_statistics(
            symbols, words.bounds, min_occurrences
        )
        is_maximal = lengths >= np.pad(lengths[:-1], (1, 0))
        match_positions = np.flatnonzero(is_maximal & (lengths >= window))
        passage_idx = np.searchsorted(words.bounds, match_positions, "right") - 1
        starts = (match_positions - words.bounds[passage_idx]).astype(np.int32)
        keys = {name: shard[name].take(passage_idx) for name in _PASSAGE_KEY}
        yield pa.record_batch(
            keys | {"start": starts, "end": starts + lengths[match_positions]}
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for chunk in chunk_texts(texts):
        words = WordBuffer(texts[chunk])
        for index, (text, text_spans) in enumerate(
            zip(words.texts, spans[chunk].to_pylist())
        ):
            merged = _merge_spans(
                sorted((span["start"], span["end"]) for span in text_spans or ())
            )
            byte_offsets = [
                0,
                *(
                    words.byte_offset(index, word_idx)
                    for span in merged
                    for word_idx in span
                ),
                len(text),
            ]
            cleaned_text = b"".join(
                text[start:end]
                for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
            )
            rows.append(
                (
                    cleaned_text,
                    words.counts[index],
                    sum(end - start for start, end in merged),
                    merged,
                )
            )
    return pa.array(rows, _CLEANED_TYPE)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
