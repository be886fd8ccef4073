"""Tests for parsing JSON documents and records. The malformed JSON here is synthetic."""

import json
from datetime import date
from decimal import Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, concat_ws, lit, repeat, size

from gridtally.functions.json_values import (
    INVALID,
    TOO_DEEP,
    envelope_figures,
    is_valid_json,
    may_contain_values,
    on_one_line,
)
from gridtally.operators.documents import parse_files
from gridtally.operators.records import bad_records, cast_feed, cast_raw, extract_fields
from gridtally.plans.parsed_raw import ParsedRaw, value_counts
from gridtally.schemas import AMOUNT, FIELDS, Field
from tests.support import (
    LOADED_AT,
    count_row_occurrences,
    make_envelope,
    make_feed_row,
    make_df,
    record,
)


def evaluate(spark, column_fn, texts):
    df = make_df(spark, [{"text": text} for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def extract_field_values(spark, documents, fields):
    df = make_df(
        spark,
        [{"n": n, "json_data": text} for n, text in enumerate(documents)],
        "n int, json_data string",
    )
    return [
        tuple(row[2:])
        for row in sorted(extract_fields(df, fields).collect(), key=lambda row: row[:2])
    ]


def test_is_valid_json_requires_single_value_without_duplicate_keys(spark):
    valid = ["null", " 1 ", '"a"', "[]", '{"a": {"a": 1}, "A": 2}', '{\n"a": 1\r\n}']
    invalid = [
        None,
        "",
        " ",
        "1 2",
        "1,2",
        "1]",
        '1,"x"]',
        "{} x",
        "[1,]",
        "NaN",
        "01",
        "'a'",
        '[{"a":1,"a":1}]',
    ]
    assert evaluate(spark, is_valid_json, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_total_must_be_one_to_eighteen_digits(spark):
    expected_totals = {"12": 12, 12: 12, "007": 7, "9" * 18: 10**18 - 1}
    expected_totals |= dict.fromkeys(
        ["9" * 19, -1, "+1", " 1", "1\n", 1.5, "", "many", True]
    )
    actual = evaluate(
        spark,
        envelope_figures,
        [make_envelope(total=total) for total in expected_totals],
    )
    assert {
        total: actual[make_envelope(total=total)].total for total in expected_totals
    } == expected_totals


@pytest.mark.parametrize(
    ("values", "holding", "ruled_out"),
    [
        (
            ["NY", "CA"],
            ['"NY"', '"CA"', r'"\u004eY"', r'"\u004E\u0059"', r'"N\u0059"'],
            ['"ny"', r'"caf\u00e9"'],
        ),
        (["1000"], ["1e3"], []),
        (["a/é"], [r'"a\/\u00e9"'], []),
    ],
)
def test_text_prefilter_has_no_false_negatives(spark, values, holding, ruled_out):
    actual = evaluate(
        spark, lambda text: may_contain_values(text, values), holding + ruled_out
    )
    assert actual == dict.fromkeys(holding, True) | dict.fromkeys(ruled_out, False)


def test_single_line_json_preserves_values(spark):
    indented = make_envelope(record(note="two\nlines  and  spaces"), indent=2).replace(
        "\n", "\r\n"
    )
    (line,) = evaluate(spark, on_one_line, [indented]).values()
    assert line.splitlines() == [line]
    assert json.loads(line) == json.loads(indented)


@pytest.mark.parametrize(
    "field", [Field("x", "x"), Field("x", "x", AMOUNT)], ids=["text", "amount"]
)
@pytest.mark.parametrize("spelling", ['"x":', '"x" :\t', '"\\u0078":'])
def test_numbers_are_normalized_to_plain_decimal_notation(spark, field, spelling):
    expected = {
        "12345678.5": "12345678.5",
        "12.49999999999999999999": "12.49999999999999999999",
        "0.00000001": "0.00000001",
        "1" + "0" * 29: "1" + "0" * 29,
        "1e3": "1000",
        "-2.5E21": "-2500000000000000000000",
        "1e-7": "0.0000001",
        '"1.0E3"': "1.0E3",
        "123456789012345678901234567890.123456789": "123456789012345678901234567890.123456789",
        "12.4" + "9" * 39: "12.4" + "9" * 39,
        "1.2345678901234567891e19": "12345678901234567891",
        "7" * 1200: "7" * 1200,
        "12.50": "12.5",
        "100.0": "100",
        "-0.00120e+02": "-0.12",
        "-0.0e5": "0",
        "1e123456": "1e123456",
        '{"z": 1.10, "a": [2e400, "3.5"]}': '{"z":1.10,"a":[2e400,"3.5"]}',
    }
    documents = [
        '{"response": {"data": [{' + spelling + number + "}]}}" for number in expected
    ]
    assert extract_field_values(spark, documents, [field]) == [
        (text,) for text in expected.values()
    ]


def test_keys_are_matched_exactly(spark):
    keys = ["value", "Value", "a.b", "a`b", 'say "hi"', "unread"]
    fields = [Field(key, f"column_{index}") for index, key in enumerate(keys)]
    matching_record = {key: key for key in keys}
    unmatched_record = {"flags": {"value": "0"}, "a": {"b": "0"}, "VALUE": "0"}
    nulls = (None,) * len(keys)
    actual = extract_field_values(
        spark,
        [
            make_envelope(matching_record, unmatched_record),
            make_envelope(matching_record, "no object"),
        ],
        fields,
    )
    assert actual == [tuple(keys), nulls, tuple(keys), nulls]


class RawJsonNumber(str):
    """A JSON number stored as its original literal text."""


def spelled(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{spelled(inner)}" for key, inner in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(spelled, value)) + "]"
    return value if isinstance(value, RawJsonNumber) else json.dumps(value)


DECIMAL_PATTERN = r"-?[1-9][0-9]{0,44}(\.[0-9]{1,45})?([eE][+-]?[0-9]{1,2})?"
NUMBERS = st.integers(-(10**45), 10**45) | st.from_regex(
    DECIMAL_PATTERN, fullmatch=True
).map(RawJsonNumber)
SCALARS = st.none() | st.booleans() | NUMBERS | st.text() | st.just('{"value": 1.5}')
VALUES = (
    SCALARS
    | st.lists(NUMBERS | st.just("a"), max_size=2)
    | st.dictionaries(st.sampled_from("zak"), NUMBERS)
)
RECORDS = st.dictionaries(
    st.sampled_from([field.key for field in FIELDS] + ["extra"]), VALUES
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(RECORDS, max_size=4) | st.lists(RECORDS | SCALARS, max_size=4),
        min_size=5,
        max_size=12,
    )
)
def test_extracted_fields_match_python_reference(spark, pages):
    def as_text(value):
        if isinstance(value, RawJsonNumber):
            return f"{Decimal(value).normalize(Context(prec=100)):f}"
        return value if value is None or isinstance(value, str) else spelled(value)

    expected = [
        tuple(
            as_text(element.get(field.key)) if isinstance(element, dict) else None
            for field in FIELDS
        )
        for page in pages
        for element in page
    ]
    assert (
        extract_field_values(
            spark, [spelled({"response": {"data": page}}) for page in pages], FIELDS
        )
        == expected
    )


@pytest.mark.parametrize(
    ("content", "options", "documents", "reason"),
    [
        (b'{"a":1}\r\n\n {"a":1}\n', {}, ['{"a":1}', ' {"a":1}'], None),
        (b'[{"a": 1}, null, [2]]', {}, ['{"a":1}', "null", "[2]"], None),
        (
            b'[{"z":1.10,"a":1e400}, "1.5", 1.50]',
            {},
            ['{"z":1.10,"a":1e400}', '"1.5"', "1.50"],
            None,
        ),
        (b" [ ] ", {}, [], None),
        (b'[1, {"a":1,"a":1}]', {}, [], "invalid JSON from line 1"),
        (b"[1],[2]", {}, [], "invalid JSON from line 1"),
        (b"[01.5]", {}, [], "invalid JSON from line 1"),
        pytest.param(
            b"[" * 5000 + b"]" * 5000,
            {},
            [],
            "JSON nested over 1,000 levels from line 1",
            id="deep",
        ),
        (b"[1, 2]", {"strip_outer_array": False}, ["[1, 2]"], None),
        (b"", {}, [], None),
        (b"1\n\n{\n2", {}, [], "invalid JSON from line 3"),
        (b"{\n}", {"multiline": True}, ["{\n}"], None),
        (b"{}\n{}", {"multiline": True}, [], "invalid JSON from line 1"),
        (b'"\xff"', {}, [], "not UTF-8"),
    ],
)
def test_file_is_fully_parsed_or_rejected(spark, content, options, documents, reason):
    parsed = parse_files(
        make_df(spark, [{"content": content}], "content binary"), **options
    ).first()
    assert (parsed.documents, parsed.reason) == (documents, reason)


def test_object_key_order_is_preserved_regardless_of_other_records(spark):
    pages = [
        make_envelope({"x": {"z": 1, "a": 2}}, *other_records)
        for other_records in ([], [7])
    ]
    assert extract_field_values(spark, pages, [Field("x", "x")]) == [
        ('{"z":1,"a":2}',)
    ] * 2 + [(None,)]


def test_parses_very_large_json(spark):
    def wrap(affixes, filler):
        return concat_ws("", affixes[0], filler, affixes[1])

    envelope_parts = [lit(part) for part in make_envelope(record(note="@")).split("@")]
    single_row_df = spark.range(1, numPartitions=1).selectExpr(
        "string(id) AS file_name"
    )
    long_string_df = single_row_df.withColumn(
        "json_data", wrap(envelope_parts, repeat("file_name", 21_000_000))
    )
    assert count_row_occurrences(
        cast_raw(long_string_df), "amount_generated", "status"
    ) == {(100, "ok"): 1}

    element = concat(wrap(envelope_parts, repeat("file_name", 750)), lit(","))
    long_array_df = single_row_df.withColumn(
        "content", wrap([lit("["), lit("0]")], repeat(element, 140_000))
    )
    assert parse_files(long_array_df).select("reason", size("documents")).first() == (
        None,
        140_001,
    )


def test_unparseable_raw_rows_are_quarantined(spark):
    deeply_nested_json = '{"a":' * 2000 + "1" + "}" * 2000
    raw_rows = [
        {"file_name": "a.json", "json_data": text, "loaded_at": LOADED_AT}
        for text in ("{", deeply_nested_json, make_envelope())
    ]
    quarantined_df = bad_records(cast_raw(make_df(spark, raw_rows, "raw_documents")))
    assert count_row_occurrences(quarantined_df, "pos", "reason", "record") == {
        (None, INVALID, "{"): 1,
        (None, TOO_DEEP, deeply_nested_json): 1,
    }


def test_value_counts_resolves_json_paths_in_parsed_table(spark, tmp_path):
    texts = [
        '{"a": [{"b?": 12.50}, {"b?": null}, {"B?": 1}, 3, {"b?": [7.0, "7"]}]}'
    ] * 2 + ['{"a": {"b?": 1}}', "{"]
    raw_rows = [
        {"file_name": "a.json", "json_data": text, "loaded_at": LOADED_AT}
        for text in texts
    ]
    parsed = ParsedRaw(spark, str(tmp_path))
    parsed.append(make_df(spark, raw_rows, "raw_documents"))
    assert count_row_occurrences(parsed.quarantine.read(), "json_data", "reason") == {
        ("{", INVALID): 1
    }
    assert set(
        count_row_occurrences(
            value_counts(parsed.table.read(), ["a", "a[].b?", "a[].b?[]", "missing"])
        )
    ) == {
        ("a", "array", None, 2, 1),
        ("a", "object", None, 1, 1),
        ("a[].b?", "number", "12.5", 2, 1),
        ("a[].b?", "null", None, 2, 1),
        ("a[].b?", "array", None, 2, 1),
        ("a[].b?[]", "number", "7", 2, 1),
        ("a[].b?[]", "string", "7", 2, 1),
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_enforce_strict_formats_and_round_half_away_from_zero(
    spark, setting, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    leap_day = date(2024, 2, 29)
    expected = {
        ("2024-02-29", "12.5"): (leap_day, 13, "ok"),
        ("2024-02-29", "-12.5"): (leap_day, -13, "ok"),
        ("2024-02-29", "+0." + "4" + "9" * 60): (leap_day, 0, "ok"),
        (None, "9" * 30 + ".5"): (None, Decimal(10**30), "ok"),
        (None, None): (None, None, "ok"),
        ("2023-02-29", "5"): (None, 5, "bad_period"),
        ("2024-02", "abc"): (None, None, "bad_period"),
        ("2024-02-29", ""): (leap_day, None, "bad_value"),
        ("2024-02-29", "1e3"): (leap_day, None, "bad_value"),
    }
    feed_df = make_df(
        spark,
        [make_feed_row(period=period, value=value) for period, value in expected],
        "feed_records",
    )
    assert cast_feed(feed_df).select(
        "period", "amount_generated", "status"
    ).collect() == list(expected.values())


def test_bad_record_preserves_original_payload(spark):
    invalid_record = record(value="n/a")
    raw_rows = [
        {
            "file_name": "a.json",
            "json_data": make_envelope(record(), invalid_record),
            "loaded_at": LOADED_AT,
        }
    ]
    (quarantined_row,) = bad_records(
        cast_raw(make_df(spark, raw_rows, "raw_documents"))
    ).collect()
    assert quarantined_row[:4] == ("a.json", 1, "bad_value", "n/a")
    assert json.loads(quarantined_row.record) == invalid_record


def test_field_rejects_unsupported_type():
    with pytest.raises(ValueError, match="unsupported type"):
        Field("share", "share", "double")
