import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm.packing import (
    OpenBins,
    pack_best_fit,
    assemble_sequences,
    tokenise_into_pieces,
)
from gridtally.llm.queries import (
    TOKENIZER_FILE,
    packed_sequences,
    build_packing_manifest,
)
from gridtally.llm.tokens import Encoder
from tests.llm.support import generate_text, table

SCHEMA = "doc_id long, text string"
FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u3000",
    "  ",
    " a",
    "word",
    "'s",
    "'",
    "é",
    "語",
    "🙂",
    "12",
    "?!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, name):
    tokenizer_json = vocabulary.with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
            max_size=5,
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_encodings_match(texts):
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode([text.encode() for text in texts]) == expected

    assert_encodings_match()


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
@settings(deadline=None)
def test_places_each_item_in_best_fit_bin(case):
    capacity, lengths = case
    bins, free_space = OpenBins(capacity), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_index, offset = bins.place(length)
        free_space += [capacity] * (bin_index == len(free_space))
        assert free_space[bin_index] == best_fit_space == capacity - offset
        free_space[bin_index] -= length


def test_edge_case_documents_round_trip_through_packed_sequences(spark, vocabulary):
    rows = [(doc_id, generate_text(doc_id, doc_id % 25)) for doc_id in range(300)]
    rows += [
        (300, None),
        (301, " a" * 63),
        (302, " a" * 64),
        (303, " a" * 127),
        (None, "x"),
        (304, generate_text(1, 30_000)),
    ]
    placements = pack_best_fit(
        tokenise_into_pieces(table(spark, rows, SCHEMA), vocabulary, 64),
        64,
        group_pieces=400,
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(placements).collect()
    }
    pieces = defaultdict(list)
    for row in placements.orderBy("piece").collect():
        assert row.start == sum(map(len, pieces[row.doc_id])) // 4
        pieces[row.doc_id].append(
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        )

    tokenizer = Tokenizer.from_file(str(vocabulary))
    expected = {
        doc_id: pack_token_ids(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        )
        for doc_id, text in rows
    }
    assert {doc_id: b"".join(parts) for doc_id, parts in pieces.items()} == expected
    assert [
        [len(part) // 4 for part in pieces[doc_id]] for doc_id in range(300, 304)
    ] == [[1], [64], [1, 64], [64, 64]]
    assert max(map(len, sequences.values())) == 4 * 64
    assert (
        sum(map(len, sequences.values()))
        == sum(map(len, expected.values()))
        > 0.99 * 4 * 64 * len(sequences)
    )


def test_preserves_extra_columns_and_duplicates_and_rejects_oversized_pieces(spark):
    pieces = table(
        spark,
        [(1, 0, 6)] * 2 + [(2, 0, 4), (3, 0, None)],
        "doc_id long, piece int, length int",
    )
    placements = pack_best_fit(
        pieces.withColumnRenamed("score", "offset"), 10
    ).collect()
    assert Counter(
        (row.length, row.offset, row.group) for row in placements
    ) == Counter(
        [(6, 0, "extra"), (6, 0, "extra"), (4, 6, "extra"), (None, 6, "extra")]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_best_fit(pieces, 5)
    assert build_packing_manifest(table(spark, [], SCHEMA)).collect() == []


def test_query_packs_near_optimally_and_checksums_each_piece(
    spark, datasets, vocabulary
):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    documents = (
        spark.read.parquet(str(datasets / "sf0.001" / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in documents
    }
    rows = packed_sequences(spark, datasets / "sf0.001").collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        row.ids_crc32
        == zlib.crc32(pack_token_ids(token_ids[row.doc_id][row.start :][: row.length]))
        for row in rows
    )
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= total_tokens / 2048 + 2


def test_duplicate_rows_are_distributed_across_groups_and_packed_with_other_rows(spark):
    rows = [(None, 0, 60)] * 1000 + [(doc_id, 0, 20) for doc_id in range(2000)]
    placements = pack_best_fit(
        table(spark, rows, "doc_id long, piece int, length long"), 100, group_pieces=300
    ).collect()
    sequence_lengths = {}
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert (len(placements), max(sequence_lengths.values())) == (len(rows), 100)
    # An optimal packing needs 1,000 sequences; keeping the duplicates in one group needs about 1,360.
    assert len(sequence_lengths) < 1060
