"""Validates tool arguments against the subset of JSON Schema used in tool definitions."""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from fractions import Fraction
from typing import Any
from urllib.parse import unquote

from gridtally.llm.canonical_json import canonical

Schema = Mapping[str, Any] | bool

_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}
# Maps each validation keyword to the JSON type it applies to (None for all types) and its predicate.
_KEYWORD_VALIDATORS: dict[str, tuple[str | None, Callable[[Any, Any], bool]]] = {
    "type": (
        None,
        lambda value, type_names: _has_type(
            value, [type_names] if isinstance(type_names, str) else type_names
        ),
    ),
    "enum": (None, lambda value, allowed: canonical(value) in map(canonical, allowed)),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", lambda value, minimum: len(value) >= minimum),
    "maxLength": ("string", lambda value, maximum: len(value) <= maximum),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value) is not None),
    "minItems": ("array", lambda value, minimum: len(value) >= minimum),
    "maxItems": ("array", lambda value, maximum: len(value) <= maximum),
    "uniqueItems": (
        "array",
        lambda value, enabled: not enabled
        or len(set(map(canonical, value))) == len(value),
    ),
    "minProperties": ("object", lambda value, minimum: len(value) >= minimum),
    "maxProperties": ("object", lambda value, maximum: len(value) <= maximum),
    "required": ("object", lambda value, keys: value.keys() >= set(keys)),
}
# The minimum and maximum number of subschemas a value must match for each combinator.
_COMBINATOR_MATCH_BOUNDS = {"anyOf": (1, math.inf), "oneOf": (1, 1), "not": (0, 0)}
# Keywords whose value is a single schema, a list of schemas, or a mapping of names to schemas.
_SINGLE_SCHEMA_KEYWORDS = ("additionalProperties", "items", "not")
_SCHEMA_LIST_KEYWORDS = ("allOf", "anyOf", "oneOf", "prefixItems")
_SCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
_ANNOTATION_KEYWORDS = "$schema $comment title description default deprecated discriminator examples format".split()


def check_schema(root: Schema) -> None:
    """Raise ValueError if a keyword is unsupported by ``iter_violations`` or a ``$ref`` does not resolve to a subschema."""
    subschemas = [
        subschema
        for subschema in _iter_subschemas(root)
        if not isinstance(subschema, bool)
    ]
    for subschema in subschemas:
        if unsupported := subschema.keys() - {
            "$ref",
            *_KEYWORD_VALIDATORS,
            *_SINGLE_SCHEMA_KEYWORDS,
            *_SCHEMA_LIST_KEYWORDS,
            *_SCHEMA_MAP_KEYWORDS,
            *_ANNOTATION_KEYWORDS,
        }:
            raise ValueError(
                f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
            )
        if "$ref" in subschema and _resolve_ref(subschema["$ref"], root) not in (
            True,
            False,
            *subschemas,
        ):
            raise ValueError(f"{subschema['$ref']} names no part of the schema")


def iter_violations(
    value: Any, root: Schema, is_exempt: Callable[[Any], bool]
) -> Iterator[str]:
    """Yield ``path: keyword`` for each constraint that ``value`` violates.

    Values for which ``is_exempt`` returns true are unresolved placeholders. They match any type, and a value that
    contains one is not reported for matching too many subschemas under ``not`` or ``oneOf``.
    """

    def validate(value: Any, schema: Schema, path: str) -> Iterator[str]:
        if schema is False:
            yield f"{path}: not allowed"
        if isinstance(schema, bool) or is_exempt(value):
            return
        for keyword, (applies_to, is_valid) in _KEYWORD_VALIDATORS.items():
            if (
                keyword in schema
                and applies_to in (None, _type_name(value))
                and not is_valid(value, schema[keyword])
            ):
                yield f"{path}: {keyword}"
        for keyword, (min_matches, max_matches) in _COMBINATOR_MATCH_BOUNDS.items():
            if keyword in schema:
                options = (
                    schema[keyword]
                    if keyword in _SCHEMA_LIST_KEYWORDS
                    else [schema[keyword]]
                )
                num_matches = sum(
                    not any(validate(value, option, path)) for option in options
                )
                if num_matches < min_matches or (
                    num_matches > max_matches and is_resolved(value)
                ):
                    yield f"{path}: {keyword}"
        if "$ref" in schema:
            yield from validate(value, _resolve_ref(schema["$ref"], root), path)
        for subschema in schema.get("allOf", ()):
            yield from validate(value, subschema, path)
        for segment, member, subschema in _iter_members(value, schema):
            yield from validate(member, subschema, path + segment)

    def is_resolved(value: Any) -> bool:
        return not is_exempt(value) and all(
            is_resolved(member) for _, member, _ in _iter_members(value, {})
        )

    return validate(value, root, "$")


def _iter_members(
    value: Any, schema: Mapping[str, Any]
) -> Iterator[tuple[str, Any, Schema]]:
    """Yield (path segment, member, subschema) for each array item or object property of ``value``."""
    if isinstance(value, list):
        prefix_schemas = schema.get("prefixItems", ())
        for index, item in enumerate(value):
            yield f"[{index}]", item, (
                prefix_schemas[index]
                if index < len(prefix_schemas)
                else schema.get("items", True)
            )
    elif isinstance(value, dict):
        for key in sorted(value):
            yield f".{key}", value[key], schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )


def _iter_subschemas(schema: Schema) -> Iterator[Schema]:
    """Recursively yield the schema and all of its subschemas."""
    yield schema
    if not isinstance(schema, bool):
        subschemas = [
            schema[keyword] for keyword in _SINGLE_SCHEMA_KEYWORDS if keyword in schema
        ]
        subschemas += [
            subschema
            for keyword in _SCHEMA_LIST_KEYWORDS
            for subschema in schema.get(keyword, ())
        ]
        subschemas += [
            subschema
            for keyword in _SCHEMA_MAP_KEYWORDS
            for subschema in schema.get(keyword, {}).values()
        ]
        for subschema in subschemas:
            yield from _iter_subschemas(subschema)


def _resolve_ref(reference: str, root: Schema) -> Any:
    """Resolve a JSON pointer such as ``#/$defs/Point`` against ``root``, returning None if it is not found."""
    document, *segments = unquote(reference).split("/")
    node = root if document == "#" else None
    for segment in segments:
        if isinstance(node, list):
            node = {str(index): item for index, item in enumerate(node)}
        node = (
            node.get(segment.replace("~1", "/").replace("~0", "~"))
            if isinstance(node, Mapping)
            else None
        )
    return node


def _type_name(value: Any) -> str:
    return _TYPE_NAMES.get(type(value), "object")


def _has_type(value: Any, type_names: list[str]) -> bool:
    return _type_name(value) in type_names or (
        "integer" in type_names and _type_name(value) == "number" and value % 1 == 0
    )
