"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_df

# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row node value key owner content count length score spans n_words verdict group a.b".split()
SYLLABLES = {
    "north": "th er in on an st ing ly sh wh ea ou".split(),
    "south": "que ción do ña ll rr ta co os as ez ía".split(),
    "east": "ра но ст ко ли ве да по ть ен ов ми".split(),
}


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a multi-partition DataFrame from tuples, adding extra columns to expose name collisions."""
    column_names = StructType.fromDDL(schema).names
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_names
    ]
    return make_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).select("*", *extra_columns)


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
