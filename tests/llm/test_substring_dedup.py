import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm.batches import sizes_to_offsets
from gridtally.llm.fm_index import FMIndex, WaveletTree
from gridtally.llm.queries import repeated_passages
from gridtally.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import generate_text, table, split_words

SCHEMA = "doc_id long, text string"
PASSAGES = st.lists(st.lists(st.integers(0, 3), max_size=20), min_size=1, max_size=6)


def reference_substring_dedup(texts, window):
    tokenized = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    duplicate_positions = [
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        for ngrams in ngrams_by_doc
    ]
    return [
        [word for i, word in enumerate(words) if i not in removed]
        for words, removed in zip(tokenized, duplicate_positions)
    ]


def flatten_passages(passages):
    return np.array(sum(passages, []), np.int64), sizes_to_offsets(
        [len(passage) for passage in passages]
    )


@given(st.lists(st.integers(0, 300), min_size=1, max_size=200))
@settings(deadline=None, max_examples=50)
def test_wavelet_tree_rank_matches_prefix_counts(symbols):
    tree = WaveletTree(np.array(symbols))
    ends = np.arange(len(symbols) + 1)
    for symbol in {0, symbols[0], max(symbols)}:
        assert tree.rank(np.full(len(ends), symbol), ends).tolist() == [
            symbols[:end].count(symbol) for end in ends
        ]


@given(PASSAGES, PASSAGES, st.integers(1, 3))
@settings(deadline=None, max_examples=200)
def test_matching_statistics_equal_brute_force(corpus, queries, min_count):
    ngram_counts = Counter(
        tuple(p[start:end])
        for p in corpus
        for end in range(len(p) + 1)
        for start in range(end)
    )
    expected = [
        max(
            size
            for size in range(len(p) - i + 1)
            if not size or ngram_counts[tuple(p[i : i + size])] >= min_count
        )
        for p in queries
        for i in range(len(p))
    ]
    actual = FMIndex(*flatten_passages(corpus)).matching_statistics(
        *flatten_passages(queries), np.full(len(queries), min_count)
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("window", "shard_words"),
    [(35, 200_000), (6, 40)],
    ids=["roomy", "crowded anchors"],
)
def test_deduplication_matches_brute_force_on_edge_cases(spark, window, shard_words):
    shared = generate_text(1, window)
    short = generate_text(2, window - 1)
    rows = [
        (
            index,
            f"{generate_text(100 + index, index)} {shared} {generate_text(200 + index, 9)}",
        )
        for index in range(40)
    ]
    rows += [
        (40, f"a {short} b"),
        (41, f"c {short} d"),
        (42, "\n  " + shared.replace(" ", " \t\v") + "\r\nkept\u00a0together  too "),
        (43, shared.upper()),
        (44, "echo " * window),
        (45, "again " * (window + 1)),
        (46, "start " + "tick tock " * 200 + "end"),
        (47, f"{generate_text(3, 50)} between {generate_text(3, 50)}"),
        (48, f"{generate_text(4, 60_000)} {shared}"),
        (49, "x" * 100_000),
        *[(50, generate_text(5, 80))] * 2,
        (51, generate_text(6, 80)),
        (51, generate_text(7, 80)),
        (None, f"{shared} unnamed"),
        (52, None),
        (53, ""),
        (54, " \n"),
    ]
    result = remove_repeated_passages(
        table(spark, rows, SCHEMA), window, shard_words=shard_words
    ).collect()

    retained_words = reference_substring_dedup([text for _, text in rows], window)
    word_counts = [len(split_words(text)) for _, text in rows]
    expected = [
        (key, count, count - len(words), *words)
        for (key, _), count, words in zip(rows, word_counts, retained_words)
    ]
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, *split_words(row.text))
        for row in result
    ) == Counter(expected)
    by_id = {row.doc_id: row for row in result}
    assert [by_id[key].text for key in (42, 52, 53, 54)] == [
        "\n  kept\u00a0together  too ",
        None,
        "",
        " \n",
    ]
    assert [tuple(span) for span in by_id[47].removed_spans] == [(0, 50), (51, 101)]
    assert {(row["a.b"], row.owner, row.spans) for row in result} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [], SCHEMA)).collect() == []


def test_query_returns_digest_of_deduplicated_text(spark, datasets):
    documents = pq.read_table(datasets / "sf0.001" / "documents.parquet").to_pydict()
    expected = {
        key: (
            len(split_words(text)),
            len(split_words(text)) - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for key, text, retained in zip(
            documents["doc_id"],
            documents["text"],
            reference_substring_dedup(documents["text"], 35),
        )
    }
    assert {
        row[0]: row[1:]
        for row in repeated_passages(spark, datasets / "sf0.001").collect()
    } == expected
