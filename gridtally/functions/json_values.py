"""Strict JSON validation and page envelope parsing, implemented as native Spark expressions over JSON strings."""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    octet_length,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    zip_with,
)

from gridtally.functions.arrays import evaluate_once
from gridtally.schemas import AMOUNT, Field

# JSON paths to a page envelope's records and to the total record count of the run.
RECORDS_PATH = "response.data"
TOTAL_PATH = "response.total"

# Parse failure reasons.
INVALID = "invalid JSON"
TOO_DEEP = "JSON nested over 1,000 levels"
TOO_LARGE = "a document over 128 MB or a repeated key"

# Accept only standard JSON, with no limit on string or number length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# A variant is limited to 128 MB and can be up to four times the size of its JSON source.
_SAFE_VARIANT_BYTES = 32 * 2**20
# Enough optional digits to format the smallest double without scientific notation.
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340
# Maps Spark variant type names to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
_SENTINEL = secrets.token_hex(16)
_NUMBER_MARKER = f"#{secrets.token_hex(8)}#"
# Captures (1) the text before the next number with a fraction or exponent outside a string, and (2) that number.
_NEXT_FLOAT_PATTERN = (
    r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)"""
)
_NUMBER_PARTS_PATTERN = r"\A(-?)(\d+)\.?(\d*)(?:[eE]([+-]?0*\d{1,4}))?\z"


def first_non_whitespace_char(text: Column) -> Column:
    """Return the first character that is not JSON whitespace, or an empty string for blank text."""
    return regexp_extract(text, r"[^ \t\r\n]", 0)


def is_valid_json(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON value with no duplicate object keys. Never returns null."""
    return _has_sentinel(_parse_with_sentinel(text))


def json_error_reason(text: Column) -> Column:
    """Return the reason ``text`` fails ``is_valid_json``, or null if it is valid."""
    return when(~is_valid_json(text), why_unreadable(text))


def why_unreadable(text: Column) -> Column:
    """Classify a failure as malformed JSON or a parser limit, using a streaming parse that materializes no values."""

    def is_well_formed(options: dict[str, str]) -> Column:
        wrapped = concat(lit('{"skipped":'), text, lit(f',"seal":"{_SENTINEL}"}}'))
        return from_json(wrapped, "seal string", _STRICT_JSON_OPTIONS | options)[
            "seal"
        ].eqNullSafe(_SENTINEL)

    return (
        when(~is_well_formed({"maxNestingDepth": str(2**31 - 1)}), INVALID)
        .when(~is_well_formed({}), TOO_DEEP)
        .when(octet_length(text) > _SAFE_VARIANT_BYTES, TOO_LARGE)
        .otherwise(INVALID)
    )


def try_parse_variant(text: Column) -> Column:
    """Parse ``text`` as a variant, or return null if it fails ``is_valid_json``."""
    return evaluate_once(
        _parse_with_sentinel(text),
        lambda parsed: when(_has_sentinel(parsed), parsed[0]),
    )


def may_contain_values(json_text: Column, values: Sequence[str]) -> Column:
    """Prefilter JSON without parsing it. Returns false only if no field can equal one of ``values``.

    An alphanumeric code appears either literally or with at least one character as a Unicode escape. Other values,
    such as numbers, have too many representations to rule out, so they disable the filter.
    """
    if not all(re.fullmatch("[A-Za-z][A-Za-z0-9]*", value) for value in values):
        return lit(True)
    # Omit the last hex digit of each escape because it can be uppercase or lowercase.
    escape_prefixes = {
        f"\\u{ord(char) // 16:03x}" for value in values for char in value
    }
    return reduce(
        or_,
        [
            json_text.contains(substring)
            for substring in [*values, *sorted(escape_prefixes)]
        ],
        lit(False),
    )


def envelope_figures(text: Column) -> Column:
    """Parse an envelope once and return a struct of its reported ``total`` and its record count (``records``).

    The total must be a string or number of 1 to 18 digits and is null otherwise. The record count is 0 if there is
    no records array. Invalid JSON yields a null total and a record count of 0.
    """

    def extract_counts(envelope: Column) -> Column:
        total_text = variant_to_text(
            try_variant_get(envelope, f"$.{TOTAL_PATH}", "variant")
        )
        total = regexp_extract(total_text, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")
        # Casting to boolean avoids copying the records. Elements that fail the cast become null but are still counted.
        record_count = array_size(
            try_variant_get(envelope, f"$.{RECORDS_PATH}", "array<boolean>")
        )
        return struct(
            total.alias("total"),
            coalesce(record_count, lit(0)).cast("bigint").alias("records"),
        )

    return evaluate_once(try_parse_variant(text), extract_counts)


def split_json_array(text: Column) -> Column:
    """Split a JSON array of any size into one compact JSON string per element, or return null if it is invalid.

    Elements are parsed individually, preserving key order and numeric precision.
    """

    def element_to_json(variant: Column, rendered: Column) -> Column:
        # from_json strips the quotes from string elements, so those must be serialized again.
        is_string = schema_of_variant(variant) == "STRING"
        return when(is_string, to_json(variant)).otherwise(
            coalesce(_unmark_numbers(rendered), lit("null"))
        )

    def extract_elements(parsed: Column) -> Column:
        rendered = from_json(_mark_numbers(text), "array<string>", _STRICT_JSON_OPTIONS)
        return when(
            _has_sentinel(get(parsed, 1)),
            zip_with(parsed[0], rendered, element_to_json),
        )

    wrapped = concat(lit("["), text, lit(f',[0,"{_SENTINEL}"]]'))
    return evaluate_once(
        from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS),
        extract_elements,
    )


def on_one_line(valid_json: Column) -> Column:
    """Remove line breaks from JSON. Values are unaffected because valid JSON has no raw line breaks in strings."""
    has_newline = valid_json.contains("\n") | valid_json.contains("\r")
    return when(
        has_newline, regexp_replace(valid_json, r"[\r\n][ \t\r\n]*", "")
    ).otherwise(valid_json)


def parse_record_maps(valid_json: Column) -> Column:
    """Parse an envelope's records as maps from key to variant. Non-object records become null."""
    return try_variant_get(
        try_parse_variant(valid_json),
        f"$.{RECORDS_PATH}",
        "array<map<string, variant>>",
    )


def parse_record_structs(valid_json: Column, fields: Sequence[Field]) -> Column:
    """Parse an envelope's records as structs for ``extract_field_texts``, or return null if it has no records array.

    The fast path is a single ``from_json``, which fails on non-object records and converts fractional numbers to
    strings via double, losing precision. Envelopes at risk of either fall back to per-record parsing, with
    fractional numbers quoted first. Amount fields, where fractions are expected, are variants on both paths.
    """

    def parse_exact_record(record_map: Column, rendered: Column) -> Column:
        def to_struct(texts: Column) -> Column:
            return struct(*[texts[index] for index in range(len(fields))])

        def extract_exact_texts(text_map: Column) -> Column:
            return transform(
                array(*[try_element_at(text_map, lit(field.key)) for field in fields]),
                _restore_exact_text,
            )

        text_map = from_json(
            when(record_map.isNotNull(), rendered),
            "map<string, string>",
            _STRICT_JSON_OPTIONS,
        )
        return evaluate_once(evaluate_once(text_map, extract_exact_texts), to_struct)

    def extract_records(parsed: Column) -> Column:
        output_schema = _build_records_schema(
            fields, [field.column for field in fields]
        )
        is_exact = parsed["unread"].isNull() & ~_may_lose_precision(valid_json, fields)
        marked = from_json(
            _mark_numbers(valid_json),
            "response struct<data: array<string>>",
            _STRICT_JSON_OPTIONS,
        )
        fallback = zip_with(
            parse_record_maps(valid_json),
            marked["response"]["data"],
            parse_exact_record,
        )
        return when(is_exact, parsed["response"]["data"].cast(output_schema)).otherwise(
            fallback.cast(output_schema)
        )

    schema = f"response struct<data: {_build_records_schema(fields, [field.key for field in fields])}>, unread string"
    return evaluate_once(
        from_json(
            valid_json,
            schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unread"},
        ),
        extract_records,
    )


def extract_field_texts(record: Column, fields: Sequence[Field]) -> list[Column]:
    """Return the fields of a ``parse_record_structs`` record as string columns: strings unquoted, numbers in exact
    plain decimal notation, and other values as compact JSON with key order preserved.

    Keys are matched exactly. Missing keys, JSON nulls and non-object records all yield null.
    """
    return [record[field.column].cast("string").alias(field.column) for field in fields]


def variant_to_text(variant: Column) -> Column:
    """Convert a variant to text: strings unquoted, numbers as plain decimals, JSON null as null, the rest as JSON."""
    text = variant.cast("string")
    # A number with an exponent is stored as a double, which Spark would format as e.g. 1.0E21.
    is_double = text.contains(".") & (schema_of_variant(variant) == "DOUBLE")
    plain_decimal = call_function(
        "format_number", variant.try_cast("double"), lit(_PLAIN_NUMBER_FORMAT)
    )
    return when(is_double, plain_decimal).otherwise(text)


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = substring_index(schema_of_variant(variant), "<", 1)
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return coalesce(try_element_at(type_map, spark_type), lit("number"))


def _parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` as the first element of the array ``[text, sentinel]``.

    Spark's parser rejects duplicate keys but ignores trailing content after the first value. The sentinel is a
    random string that no input contains, so it is the second element only if ``text`` is exactly one complete value.
    """
    return from_json(
        concat(lit("["), text, lit(f',"{_SENTINEL}"]')),
        "array<variant>",
        _STRICT_JSON_OPTIONS,
    )


def _has_sentinel(parsed: Column) -> Column:
    return get(parsed, 1).try_cast("string").eqNullSafe(_SENTINEL)


def _may_lose_precision(valid_json: Column, fields: Sequence[Field]) -> Column:
    """Check whether any of ``fields``, or any escaped or unusual key, may hold a number that is parsed as a double.

    Amounts of up to 38 digits without an exponent are safe, as are arrays of strings with only word characters.
    """

    def build_key_lookbehind(is_amount: bool) -> str:
        keys = "|".join(
            re.escape(field.key)
            for field in fields
            if (field.type == AMOUNT) == is_amount
        )
        return rf'(?<="(?:{keys})":)'

    # Most values are strings, so check for an opening quote first to short-circuit the match.
    unsafe_value = (
        r'(?! ?+")(?=\s*+(?:\{|\[(?!(?:[\s,]*+"\w*+")*+\s*+\])|-?\d++[.eE]|-?\d{39}))'
    )
    unsafe_amount = r"(?!\s*+-?[\d.]{1,38}+(?![\d.eE]))"
    return valid_json.rlike(
        rf':{unsafe_value}(?:{build_key_lookbehind(False)}|{build_key_lookbehind(True)}{unsafe_amount}|(?<!"[\w-]{{1,64}}":))'
    )


def _mark_numbers(valid_json: Column) -> Column:
    """Replace each number that has a fraction or exponent with a marker-prefixed string to preserve its digits."""
    return regexp_replace(valid_json, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def _unmark_numbers(rendered: Column) -> Column:
    return regexp_replace(rendered, rf'"?{_NUMBER_MARKER}([\d.eE+-]++)"?', "$1")


def _restore_exact_text(rendered: Column) -> Column:
    def normalize_if_number(text: Column) -> Column:
        return when(
            rendered.startswith(_NUMBER_MARKER), _to_plain_decimal(text)
        ).otherwise(text)

    return evaluate_once(_unmark_numbers(rendered), normalize_if_number)


def _to_plain_decimal(number: Column) -> Column:
    """Format a JSON number as a plain decimal without redundant zeros, unless its exponent has five or more digits."""
    sign, int_part, frac_part, exponent = (
        regexp_extract(number, _NUMBER_PARTS_PATTERN, group) for group in range(1, 5)
    )

    def expand_exponent(point_pos: Column) -> Column:
        zero = lit("0")
        int_length = greatest(point_pos, lit(1))
        digits = concat(
            repeat(zero, 1 - point_pos), int_part, frac_part, repeat(zero, point_pos)
        )
        trimmed = rtrim(
            rtrim(overlay(digits, lit("."), int_length + 1, 0), zero), lit(".")
        )
        return regexp_replace(
            concat(sign, trimmed), r"\A(?:-?0*(?=0\z)|(-?)0*(?=\d))", "$1"
        )

    point_pos = length(int_part) + coalesce(exponent.try_cast("int"), lit(0))
    return when(int_part == "", number).otherwise(
        evaluate_once(point_pos, expand_exponent)
    )


def _build_records_schema(fields: Sequence[Field], names: Sequence[str]) -> str:
    field_ddls = [
        f"`{name.replace('`', '``')}`: {'variant' if field.type == AMOUNT else 'string'}"
        for field, name in zip(fields, names)
    ]
    return f"array<struct<{', '.join(field_ddls)}>>"
