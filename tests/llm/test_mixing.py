import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gridtally.llm.mixing import Marginal, calibrate_mixture, classify_topic, word_count
from gridtally.llm.queries import MIX_EXPONENT, MIX_SHARE, source_mixture
from gridtally.llm.raking import (
    ConvergenceCriteria,
    allocate_targets,
    compute_probabilities,
    rake,
)
from tests.llm.support import table

SCHEMA = "doc_id long, source string, lang string, topic string, tokens long"


def sum_by(rows, column, value_fn):
    sums = Counter()
    for row in rows:
        sums[row[column]] += value_fn(row)
    return sums


def shares(sums):
    return {key: amount / sums.total() for key, amount in sums.items() if amount}


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    sizes = np.array([400.0, 100, 200, 300])
    classes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    (row_factors, column_factors), error = rake(
        sizes, classes, [np.array([70.0, 30]), np.array([50.0, 50])]
    )
    a, b, c, d = sizes * row_factors[classes[0]] * column_factors[classes[1]]
    assert (a + b, a + c, a * d / (b * c), error) == pytest.approx(
        (70, 50, 6, 0), abs=1e-6
    )


def test_conflicting_marginals_report_error_and_first_takes_precedence():
    sizes = np.array([100.0, 100])
    class_ids = np.array([0, 1])
    factors, error = rake(
        sizes, [class_ids, class_ids], [np.array([80.0, 20]), np.array([50.0, 50])]
    )
    assert [*(sizes * factors[0] * factors[1]), error] == pytest.approx([80, 20, 0.3])


def test_first_marginal_is_matched_exactly_when_cells_are_capped():
    rng = np.random.default_rng(0)
    sizes = np.ceil(rng.lognormal(5, 1.5, 6000))
    classes = [np.arange(6000) % 1500, rng.choice(3, 6000, p=[0.9, 0.07, 0.03])]
    available = [np.bincount(class_ids, sizes) for class_ids in classes]
    targets = [
        allocate_targets(class_totals**0.5, class_totals, 0.6 * sizes.sum())
        for class_totals in available
    ]
    factors, error = rake(sizes, classes, targets)
    assert error > 0.001
    assert np.bincount(
        classes[0], sizes * compute_probabilities(factors, classes)
    ) == pytest.approx(targets[0])


def test_class_target_is_capped_at_available_size():
    assert allocate_targets(
        np.array([2.0, 1, 1, 0]), np.array([10.0, 40, 500, 9]), 100
    ).tolist() == [10, 40, 50, 0]


def test_sample_matches_three_marginals_with_skewed_source_and_nulls(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            source,
            language,
            rng.choice("aab"),
            rng.choice([None, 0, 50, 100, 200]),
        )
        for doc_id in range(20_000)
        for source in rng.choices(["web", "books", None, f"rare{doc_id}"], [6, 2, 1, 1])
        for language in rng.choices(
            ["en", "en", "fr", None] if source == "web" else ["en", "fr"]
        )
    ]
    target_shares = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2},
        "lang": {"en": 0.4, "fr": 0.5, None: 0.1},
        "topic": {"a": 0.5, "b": 0.5},
    }
    documents = table(spark, rows, SCHEMA)
    marginals = [
        Marginal(col(column), weights) for column, weights in target_shares.items()
    ]
    mixture = calibrate_mixture(documents, col("tokens"), marginals, keep=0.4)
    draws_df = mixture.draws().fillna(0)
    result = draws_df.collect()

    assert mixture.error < 1e-6
    assert max(row.probability for row in result) == 1
    for column, weights in target_shares.items():
        expected = sum_by(result, column, lambda row: row.tokens * row.probability)
        assert shares(expected) == pytest.approx(weights, abs=1e-6)
        assert expected.total() == pytest.approx(
            0.4 * sum(row.tokens for row in result)
        )
        assert shares(
            sum_by(result, column, lambda row: row.tokens * row.drawn)
        ) == pytest.approx(weights, abs=0.02)
    assert draws_df.repartition(7).filter("drawn").count() == sum(
        row.drawn for row in result
    )


@pytest.mark.parametrize("cells_in_memory", [1000, 3], ids=["in memory", "in Spark"])
def test_high_cardinality_sources_get_individual_targets(spark, cells_in_memory):
    sizes = {doc_id: (doc_id + 1) ** 2 for doc_id in range(500)}
    documents = table(
        spark,
        [(doc_id, f"site{doc_id}", None, None, size) for doc_id, size in sizes.items()],
        SCHEMA,
    )
    marginals = [Marginal(col("source"), exponent=0.5)]
    mixture = calibrate_mixture(
        documents, col("tokens"), marginals, 0.001, cells_in_memory=cells_in_memory
    )
    expected = {
        row.doc_id: row.tokens * row.probability for row in mixture.draws().collect()
    }
    rate = 0.001 * sum(sizes.values()) / sum(map(math.sqrt, sizes.values()))
    assert expected == pytest.approx(
        {doc_id: rate * math.sqrt(size) for doc_id, size in sizes.items()}
    )


def test_distributed_raking_matches_in_memory_raking(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            source,
            rng.choice(["en", "en", "fr", "xx", None]),
            None,
            rng.choice([None, 0, 50, 100, 2000]),
        )
        for doc_id in [*range(600), 7, None, None]
        for source in rng.choices(["web", None, f"rare{rng.randrange(150)}"], [4, 1, 5])
    ]
    documents = table(spark, rows + rows[:5], SCHEMA)
    marginals = [
        Marginal(col("source"), exponent=0.7),
        Marginal(col("lang"), {"en": 2, "fr": 2, None: 1}),
    ]
    in_memory, distributed = (
        calibrate_mixture(
            documents,
            col("tokens"),
            marginals,
            0.4,
            ConvergenceCriteria(max_sweeps=3),
            cells_in_memory,
        )
        for cells_in_memory in (1000, 2)
    )
    expected, actual = (
        mixture.draws().sort(documents.columns[:5]).collect()
        for mixture in (in_memory, distributed)
    )
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected] and len(
        expected
    ) == len(rows) + 5
    assert [row.probability for row in actual] == pytest.approx(
        [row.probability for row in expected]
    )
    assert {0, 1} < {row.probability for row in actual}
    assert distributed.error == pytest.approx(in_memory.error)
    assert distributed.sample().dtypes == documents.dtypes


def test_raking_converges_quickly_when_class_is_fully_sampled():
    sizes = np.array([990.0, 10, 5000, 5000])
    classes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    targets = [np.array([1000.0, 2000]), np.array([2900.0, 100])]
    factors, error = rake(sizes, classes, targets, ConvergenceCriteria(max_sweeps=10))
    assert compute_probabilities(factors, classes) == pytest.approx(
        [1, 1, 0.382, 0.018], abs=1e-6
    )
    assert error < 1e-6


def test_invalid_token_counts_are_treated_as_zero(spark):
    rows = [
        ("a", 300.0),
        ("b", 100.0),
        ("a", -500.0),
        ("a", math.nan),
        ("b", math.inf),
        ("b", None),
    ]
    documents = table(spark, rows, "source string, tokens double").withColumn(
        "doc_id", lit(1)
    )
    mixture = calibrate_mixture(
        documents, col("tokens"), [Marginal(col("source"), exponent=0)], 0.3
    )
    assert dict(
        mixture.draws().select("source", "probability").collect()
    ) == pytest.approx({"a": 0.2, "b": 0.6})


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None)] * 2], ids=["no rows", "no tokens"]
)
def test_samples_every_row_when_there_are_no_tokens(spark, rows):
    documents = table(spark, rows, SCHEMA)
    mixture = calibrate_mixture(
        documents, col("tokens"), [Marginal(col("source"))], 0.5
    )
    assert mixture.sample().count() == len(rows)


def test_topic_and_word_count_use_full_text(spark):
    texts = table(
        spark,
        zip([None, " ", "a\tb", "word " * 100_000 + "COPYRIGHT theorem"]),
        "text string",
    )
    actual = texts.select(
        classify_topic(col("text")), word_count(col("text"))
    ).collect()
    assert actual == [
        ("general", 0),
        ("general", 0),
        ("general", 2),
        ("legal", 100_002),
    ]


def test_query_applies_temperature_sampling_to_languages(spark, datasets):
    rows = source_mixture(spark, datasets / "sf0.01").collect()
    before = sum_by(rows, "lang", lambda row: row.words)
    after = sum_by(rows, "lang", lambda row: row.words * row.probability)
    assert after.total() == pytest.approx(MIX_SHARE * before.total(), rel=1e-3)
    tempered_weights = Counter(
        {language: num_words**MIX_EXPONENT for language, num_words in before.items()}
    )
    assert shares(after) == pytest.approx(shares(tempered_weights), abs=1e-3)
