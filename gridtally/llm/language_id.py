"""Predicts the language whose character model gives a text the lowest cross-entropy, or rejects the text.

Rejection is calibrated on labelled texts held out from an initial set of models. A text's *excess* is its cross-entropy
minus the language's baseline, scaled by length because short texts have higher variance. For this measure, each short
block is scored with its own best language, so a text that mixes two known languages is not rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    floor,
    lit,
    log2,
    percentile_approx,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from gridtally.llm.batches import expand_ranges, chunk_texts
from gridtally.llm.frames import (
    apply_arrow_udf,
    column,
    limit_batch_bytes,
    unpack_row,
    to_utf8_bytes,
    pack_row,
)
from gridtally.llm.kneser_ney import KneserNeyModel, extract_char_ngrams
from gridtally.llm.scratch import Store, scratch_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "blockwise_entropy": pa.float64(),
        "characters": pa.int64(),
        "rejected": pa.bool_(),
    }
)
_BLOCK_CHARACTERS = 64
_CHUNK_BYTES = 2 * 2**20
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 10
# Minimum rejection threshold, in standard deviations of the excess. A small held-out set estimates the tail poorly.
_MIN_DEVIATIONS = 6
# Beyond roughly this many characters, variation in topic and style outweighs sampling noise.
_SATURATION_CHARACTERS = 200


@dataclass(frozen=True)
class LanguageIdentifier:
    """Holds a model and baseline cross-entropy (bits per character) for each language, and the maximum allowed excess."""

    order: int
    models: Mapping[str, KneserNeyModel]
    usual_bits: Mapping[str, float] = field(default_factory=dict)
    max_excess: float = math.inf

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return a prediction struct for each UTF-8 text."""
        languages, predictions = sorted(self.models), []
        for chunk in chunk_texts(texts, _CHUNK_BYTES):
            ngrams, offsets = extract_char_ngrams(texts[chunk].to_pylist(), self.order)
            char_counts = np.diff(offsets)
            entropies = self._bits(ngrams, offsets, languages) / np.maximum(
                char_counts, 1
            )
            for (*language_entropies, blockwise_entropy), num_chars in zip(
                entropies.T.tolist(), char_counts.tolist()
            ):
                predictions.append(
                    self._verdict(
                        dict(zip(languages, language_entropies)),
                        blockwise_entropy,
                        num_chars,
                    )
                )
        return pa.array(predictions, _PREDICTION_TYPE)

    def _bits(
        self, ngrams: np.ndarray, offsets: np.ndarray, languages: list[str]
    ) -> np.ndarray:
        """Return each text's total surprisal: one row per language, plus a final row using each block's best language."""
        text_idx, block_idx = expand_ranges(
            0, -(-np.diff(offsets) // _BLOCK_CHARACTERS)
        )
        block_starts = offsets[text_idx] + block_idx * _BLOCK_CHARACTERS
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        block_bits = [
            np.add.reduceat(
                self.models[language].surprisal(distinct_ngrams).take(ngram_idx),
                block_starts,
            )
            for language in languages
        ]
        block_bits.append(
            reduce(np.minimum, block_bits, np.full(len(block_starts), np.inf))
        )
        return np.array(
            [np.bincount(text_idx, bits, len(offsets) - 1) for bits in block_bits]
        )

    def _verdict(
        self, entropies: dict[str, float], blockwise_entropy: float, num_chars: int
    ) -> tuple:
        if not num_chars or not entropies:
            return UNDETERMINED, 0.0, None, None, num_chars, not num_chars
        language = min(entropies, key=entropies.get)
        best_entropy = entropies[language]
        effective_length = _effective_length(num_chars)
        margin = (
            self.usual_bits.get(language, 0)
            + self.max_excess / math.sqrt(effective_length)
            - blockwise_entropy
        )
        # Treat "unknown language" as an extra class that ties with the best model when the margin is zero.
        normaliser = sum(
            2.0 ** min(effective_length * (best_entropy - entropy), 1000)
            for entropy in [*entropies.values(), best_entropy + margin]
        )
        return (
            language,
            1 / normaliser,
            best_entropy,
            blockwise_entropy,
            num_chars,
            margin < 0,
        )


def train_identifier(
    documents: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 2_000_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Train character n-gram models on all labelled texts, and calibrate rejection on a 10% split.

    ``false_rejection_rate`` is an approximate upper bound on the fraction of in-distribution texts rejected.
    ``max_ngrams`` caps the size of the models, which every executor holds. It is split evenly across languages, and a
    language over its quota keeps its most frequent n-grams. Rows with a null label or no letters are ignored, and rows
    are not deduplicated. With fewer than ten calibration texts, no text containing a letter is rejected.
    """
    if not 2 <= order <= 8:
        raise ValueError("the order must be from 2 to 8")
    limit_batch_bytes(documents.sparkSession)
    # Split by content hash so duplicates of a held-out text cannot leak into the initial models.
    is_held_out = (
        pmod(xxhash64(to_utf8_bytes(text_column)), lit(_CALIBRATION_FOLDS)) == 0
    )
    labelled_df = documents.select(
        column(language_column).cast("string").alias("lang"),
        is_held_out.alias("held"),
        to_utf8_bytes(text_column).alias("text"),
    ).filter("lang IS NOT NULL")
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, order),
        "lang string, held boolean, ngram long, count long",
    )
    aggregations = [
        F.sum("count").alias("all"),
        F.sum(when(col("held"), 0).otherwise(col("count"))).alias("seen"),
    ]
    with scratch_tables(documents.sparkSession) as store:
        counts = _select_top_ngrams(
            store(partial_counts_df.groupBy("lang", "ngram").agg(*aggregations)),
            max_ngrams,
        )
        initial_identifier = LanguageIdentifier(
            order, _build_models(counts, "seen", order)
        )
        baseline_entropies, max_excess = _calibrate(
            labelled_df.filter("held"), initial_identifier, false_rejection_rate, store
        )
    models = _build_models(counts, "all", order)
    return LanguageIdentifier(
        order, models, dict.fromkeys(models, math.inf) | baseline_entropies, max_excess
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy`` over the whole text, a ``score`` from 0 to 1, and ``rejected``.

    Only the text column is used. The score is the predicted language's probability among all known languages plus an
    "unknown" class. Rejected texts still get their closest language, with ties broken by name order. Texts that are
    null or have no letters are labelled ``und`` with score 0 and rejected. An identifier with no models labels the
    remaining texts ``und`` too, but accepts them.
    """
    predictions_df = documents.select(
        pack_row(),
        _prediction_column(documents, identifier, to_utf8_bytes(text_column)),
    )
    output_columns = ("lang_pred", "score", "cross_entropy", "rejected")
    return unpack_row(
        predictions_df, {name: col("verdict")[name] for name in output_columns}
    )


def drop_unidentified(
    documents: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Filter out rows that ``identify_languages`` would reject, leaving the rest unchanged."""
    return documents.filter(
        ~_prediction_column(documents, identifier, to_utf8_bytes(text_column))[
            "rejected"
        ]
    )


def _prediction_column(
    documents: DataFrame, identifier: LanguageIdentifier, text: Column
) -> Column:
    limit_batch_bytes(documents.sparkSession)
    return apply_arrow_udf(identifier.judge, _PREDICTION_TYPE, text).alias("verdict")


def _effective_length(num_chars: int | Column) -> float | Column:
    """Return a text's effective sample size, in independent characters."""
    return num_chars * _SATURATION_CHARACTERS / (num_chars + _SATURATION_CHARACTERS)


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "held"], use_threads=False)
            .aggregate([("text", "list")])
        )
        for language, is_held_out, texts in zip(
            groups["lang"], groups["held"], groups["text_list"]
        ):
            for chunk in chunk_texts(texts.values, _CHUNK_BYTES):
                ngrams, counts = np.unique(
                    extract_char_ngrams(texts.values[chunk].to_pylist(), order)[0],
                    return_counts=True,
                )
                group_keys = {
                    "lang": pa.repeat(language, len(ngrams)),
                    "held": pa.repeat(is_held_out, len(ngrams)),
                }
                yield pa.record_batch(
                    group_keys | {"ngram": ngrams.view(np.int64), "count": counts}
                )


def _select_top_ngrams(counts_df: DataFrame, max_ngrams: int) -> pa.Table:
    """Collect at most ``max_ngrams`` top n-grams, using a histogram to avoid sorting a whole language in one task."""
    if counts_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    # Use four log-scale buckets per doubling of the count, each split into 16 sub-buckets by hash.
    bucketed_df = counts_df.withColumn(
        "grade", floor(4 * log2("all")) * 16 + pmod(xxhash64("ngram"), lit(16))
    )
    histogram = sorted(
        bucketed_df.groupBy("lang", "grade").count().collect(), reverse=True
    )
    buckets_by_language = {
        language: list(rows)
        for language, rows in groupby(histogram, lambda row: row.lang)
    }
    cutoff_entries = []
    for language, rows in buckets_by_language.items():
        running_totals = accumulate(row["count"] for row in rows)
        selected_buckets = [
            row.grade
            for row, total in zip(rows, running_totals)
            if total <= max_ngrams // len(buckets_by_language)
        ]
        cutoff_entries += [
            lit(language),
            lit(min(selected_buckets, default=rows[0].grade + 1)),
        ]
    meets_cutoff = (
        col("grade") >= create_map(*cutoff_entries)[col("lang")]
        if cutoff_entries
        else lit(False)
    )
    return bucketed_df.filter(meets_cutoff).drop("grade").toArrow()


def _build_models(
    counts: pa.Table, count_column: str, order: int
) -> dict[str, KneserNeyModel]:
    counts = counts.filter(pc.field(count_column) > 0)
    models = {}
    for language in counts["lang"].unique().to_pylist():
        language_counts = counts.filter(pc.field("lang") == language)
        models[language] = KneserNeyModel(
            language_counts["ngram"].to_numpy().view(np.uint64),
            language_counts[count_column].to_numpy(),
            order,
        )
    return models


def _calibrate(
    held_out_df: DataFrame,
    identifier: LanguageIdentifier,
    false_rejection_rate: float,
    store: Store,
) -> tuple[dict[str, float], float]:
    """Return each language's baseline cross-entropy and an excess threshold that meets ``false_rejection_rate``."""
    predictions_df = store(
        held_out_df.select(
            "lang", _prediction_column(held_out_df, identifier, col("text"))
        ).select("lang", "verdict.*")
    )
    predictions_df = predictions_df.filter(
        "lang = lang_pred AND cross_entropy IS NOT NULL"
    )
    entropy = col("blockwise_entropy")
    effective_length = _effective_length(col("characters"))
    baseline_entropies = dict(
        predictions_df.groupBy("lang")
        .agg(F.sum(entropy * effective_length) / F.sum(effective_length))
        .collect()
    )
    if not baseline_entropies:
        return {}, math.inf
    baseline = create_map(
        *[lit(item) for pair in baseline_entropies.items() for item in pair]
    )[col("lang")]
    excess = (entropy - baseline) * sqrt(effective_length)
    quantile_expr = percentile_approx(excess, 1.0 - false_rejection_rate, 100_000)
    num_texts, quantile, stddev = predictions_df.agg(
        count("*"), quantile_expr, F.stddev(excess)
    ).first()
    if num_texts < _MIN_CALIBRATION_TEXTS:
        return baseline_entropies, math.inf
    return baseline_entropies, max(quantile, _MIN_DEVIATIONS * max(stddev, 1.0))
