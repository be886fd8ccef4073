import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridtally.llm.kneser_ney import KneserNeyModel, extract_char_ngrams
from gridtally.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_identifier,
)
from gridtally.llm.queries import predicted_languages
from tests.llm.support import generate_text, table
from tests.support import count_row_occurrences

SCHEMA = "doc_id long, text string, lang string"
KNOWN_LANGUAGES = ("north", "south")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 5 + doc_id % 90, KNOWN_LANGUAGES[doc_id % 2]),
            KNOWN_LANGUAGES[doc_id % 2],
        )
        for doc_id in range(600)
    ]
    return table(
        spark,
        [
            *rows,
            (600, generate_text(0, 90, "east"), None),
            (601, None, "mute"),
            (602, "123", "mute"),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(training):
    return train_identifier(training)


def reference_probability(counts, ngram, bits):
    if not ngram:
        return 2.0**-bits
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:], bits
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max((n1 + 1) / (n1 + 2 * n2 + 2), 0.1), 0.9)
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_model_matches_interpolated_kneser_ney_and_sums_to_one():
    def extract_trigrams(text):
        return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]

    def fit_model(order):
        return KneserNeyModel(
            *np.unique(
                extract_char_ngrams([train_text.encode()], order)[0], return_counts=True
            ),
            order,
        )

    train_text = generate_text(1, 200)
    test_text = generate_text(2, 8) + " zzq"
    expected = [
        -math.log2(
            reference_probability(Counter(extract_trigrams(train_text)), ngram, 21)
        )
        for ngram in extract_trigrams(test_text)
    ]
    assert fit_model(3).surprisal(
        extract_char_ngrams([test_text.upper().encode()], 3)[0]
    ) == pytest.approx(expected, abs=1e-6)
    for context in extract_char_ngrams([b"ther zq"], 4)[0]:
        continuations = (context >> 16 << 16) | np.arange(2**16, dtype=np.uint64)
        assert (2 ** -fit_model(4).surprisal(continuations)).sum() == pytest.approx(
            1, rel=1e-5
        )


def test_identifies_known_languages_and_rejects_unknown_ones(spark, identifier):
    # Synthetic noise: random letters that resemble no language.
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=300))
    rows = [
        (
            doc_id,
            generate_text(doc_id, 4 + doc_id % 60, KNOWN_LANGUAGES[doc_id % 2]),
            "misleading",
        )
        for doc_id in range(1000, 1200)
    ]
    rows += [
        (1200, f"{generate_text(1, 20, 'south')} {generate_text(2, 200_000)}", None),
        (1, noise),
        (2, generate_text(1, 30, "east")),
    ]
    rows += [(1201, f"{generate_text(3, 40)} {generate_text(4, 70, 'south')}")]
    documents = table(
        spark, [*rows, rows[0], (3, None), (4, ""), (None, "42 ?!")], SCHEMA
    )
    predictions = {
        row.doc_id: row
        for row in identify_languages(documents, identifier).drop("text").collect()
    }

    for doc_id in range(1000, 1202):
        assert (predictions[doc_id].lang_pred, predictions[doc_id].rejected) == (
            KNOWN_LANGUAGES[doc_id % 2],
            False,
        )
        assert 0.5 < predictions[doc_id].score <= 1
    for unknown in (predictions[1], predictions[2]):
        assert (
            unknown.lang_pred in KNOWN_LANGUAGES
            and unknown.rejected
            and unknown.score < 0.5
        )
    assert {
        (predictions[doc_id].lang_pred, predictions[doc_id].score)
        for doc_id in (3, 4, None)
    } == {("und", 0)}
    assert count_row_occurrences(
        drop_unidentified(documents, identifier), "doc_id"
    ) == Counter([1000, *range(1000, 1202)])


def test_prediction_is_independent_of_other_texts_in_batch(identifier):
    texts = [b"a", b"", b"th", b"\xff que", b"...", generate_text(1, 9).encode()]
    individual_predictions = [
        identifier.judge(pa.array([text]))[0].as_py() for text in texts
    ]
    assert identifier.judge(pa.array(texts)).to_pylist() == individual_predictions


def test_small_models_distinguish_languages(training):
    texts = pa.array(
        [generate_text(7, 40, language).encode() for language in KNOWN_LANGUAGES]
    )
    predictions = train_identifier(training, max_ngrams=200).judge(texts).to_pylist()
    assert [
        (prediction["lang_pred"], prediction["rejected"]) for prediction in predictions
    ] == [(language, False) for language in KNOWN_LANGUAGES]


def test_ties_break_alphabetically_and_untrained_model_rejects_only_texts_without_words(
    spark,
):
    texts = pa.array([b"anything", b"7"])
    tied_predictions = train_identifier(
        table(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    ).judge(texts)
    assert (
        tied_predictions[0]["lang_pred"].as_py(),
        tied_predictions[0]["score"].as_py(),
    ) == ("a", 0.5)
    untrained_predictions = (
        train_identifier(table(spark, [], SCHEMA)).judge(texts).to_pylist()
    )
    assert [
        (prediction["lang_pred"], prediction["rejected"])
        for prediction in untrained_predictions
    ] == [("und", False), ("und", True)]


def test_query_is_accurate_on_held_out_documents(spark, datasets):
    true_labels = dict(
        spark.read.parquet(str(datasets / "sf0.01" / "documents.parquet"))
        .select("doc_id", "lang")
        .collect()
    )
    held_out = [
        row
        for row in predicted_languages(spark, datasets / "sf0.01").collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] and not row.rejected
        for row in held_out
    ) >= 0.99 * len(held_out)
