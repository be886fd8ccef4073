import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from gridtally.llm import components, simhash
from gridtally.llm.queries import near_duplicate_documents
from gridtally.llm.scratch import scratch_tables
from tests.llm.support import (
    reference_connected_components,
    generate_text,
    table,
    split_words,
)
from tests.support import count_row_occurrences

SCHEMA = "doc_id long, text string"
BASE_TEXT = generate_text(1, 600)
ROWS = [
    *[(index, f"{BASE_TEXT} {generate_text(index, 3)}") for index in range(10, 30)],
    *[(index, generate_text(index, 50)) for index in range(30, 40)],
    (1, None),
    (2, ""),
    (3, "Two  WORDS"),
    (4, "two\nwords"),
    (5, "É"),
    (6, "é"),
    (7, "a tie of four"),
    (8, generate_text(8, 50_000)),
    *[(9, generate_text(9, 20))] * 3,
    (30, generate_text(99, 50)),
    (None, generate_text(31, 50)),
]


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def cluster_by_hamming_distance(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = cluster_by_hamming_distance(fingerprints)
    min_doc_ids = {}
    for key, value in sorted(
        (key, value) for (key, _), value in zip(rows, fingerprints) if key is not None
    ):
        min_doc_ids.setdefault(clusters[value], key)
    return [
        (key, value, min_doc_ids[clusters[value]])
        for (key, _), value in zip(rows, fingerprints)
    ]


def test_clustering_and_deduplication_match_brute_force_on_edge_cases(spark):
    documents_df = table(spark, ROWS, SCHEMA)
    expected = expected_groups(ROWS)
    actual = [
        (key, value % 2**64, group)
        for key, value, group in simhash.cluster_by_simhash(documents_df).collect()
    ]
    assert Counter(actual) == Counter(expected)

    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert count_row_occurrences(deduplicated_df, "doc_id") == Counter(
        {group for _, _, group in expected}
    ) + Counter([30])


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_multi_index_hashing_matches_brute_force_with_skewed_buckets(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "BAND_ROWS", 4)
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))):
        for _ in range(rng.choice([2, 3, 60])):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints = [value - 2**63 for value in fingerprints]
    with scratch_tables(spark) as materialize:
        edges = simhash.find_hamming_links(
            table(spark, zip(fingerprints), "node long"), distance, materialize
        ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)


def test_graph_contraction_finds_connected_components_of_chains_and_stars(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((499, leaf) for leaf in range(300, 490)),
        (491, 492),
        (492, 491),
    ]
    nodes_df = spark.range(500).selectExpr("id AS node", "id AS value")
    with scratch_tables(spark) as materialize:
        edges_df = table(spark, edges, "node long, other long").select("node", "other")
        actual = dict(
            components.compute_component_minima(nodes_df, edges_df, materialize)
            .select("node", "least")
            .collect()
        )
    assert actual == reference_connected_components(range(500), edges)


def test_empty_input_returns_no_clusters(spark):
    assert simhash.cluster_by_simhash(table(spark, [], SCHEMA)).collect() == []


def test_query_returns_hex_fingerprints(spark, datasets):
    documents = pq.read_table(datasets / "sf0.001" / "documents.parquet").to_pydict()
    expected = expected_groups(list(zip(documents["doc_id"], documents["text"])))
    actual = count_row_occurrences(
        near_duplicate_documents(spark, datasets / "sf0.001")
    )
    assert actual == Counter(
        (key, f"{value:016x}", group) for key, value, group in expected
    )
