"""Strict JSON parsing and canonical serialization based on RFC 8785, except that integers keep full precision."""

from __future__ import annotations

import json
import math
from decimal import Decimal
from json.encoder import encode_basestring
from typing import Any


def parse_strict_json(text: str) -> Any:
    """Parse a single JSON value, raising ``ValueError`` on duplicate keys or non-finite numbers."""
    return json.loads(
        text,
        object_pairs_hook=_reject_duplicate_keys,
        parse_float=_parse_finite_float,
        parse_constant=_parse_finite_float,
    )


def canonical(value: Any) -> str:
    """Serialize to JSON with no whitespace, keys sorted by UTF-16 code unit, minimal escapes and shortest-form numbers."""
    if isinstance(value, str):
        return encode_basestring(value)
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(
                f"{encode_basestring(key)}:{canonical(value[key])}" for key in keys
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, float):
        normalized = Decimal(repr(value + 0.0)).normalize()
        return (
            f"{normalized:f}" if -7 < normalized.adjusted() < 21 else f"{normalized:e}"
        )
    return json.dumps(value)


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(obj := dict(pairs)) < len(pairs):
        raise ValueError("an object repeats a key")
    return obj


def _parse_finite_float(text: str) -> float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return number
