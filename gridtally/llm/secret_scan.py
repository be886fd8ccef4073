"""Detects and redacts credentials in text using only built-in SQL functions.

A high-recall regex extracts candidates, and a random forest filters out false positives: checksums, identifiers,
numbers, placeholders and plain words. Its features are the candidate's length, character transitions and dictionary
coverage, the surrounding words, and the document's path. It is trained on manually labelled findings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridtally.functions.arrays import evaluate_once
from gridtally.llm.forest import Forest, train_forest
from gridtally.llm.frames import column, unpack_row, pack_row
from gridtally.llm.scratch import scratch_tables

PLACEHOLDER = "<SECRET>"
CONTEXT_CHARACTERS = 48

# Prefixes of well-known services' API keys, followed by those of JWTs and private keys.
KEY_PREFIXES = tuple(
    "AKIA ASIA AIza ghp_ gho_ ghs_ ghu_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ sk- sk_live_ xoxb- xoxp-".split()
)
OTHER_PREFIXES = ("eyJ", "-----BEGIN")
# Context keywords that indicate a credential, and those that indicate a harmless random string.
SECRET_WORDS = tuple("""
    accesskey apikey auth authorization bearer credential key pass passphrase passwd password privatekey pwd secret
    secretkey token
    """.split())
HARMLESS_WORDS = tuple(
    "build checksum commit digest etag hash id integrity md5 public sha uuid".split()
)
# Path substrings that suggest real credentials, and those that suggest dummy ones.
CONFIG_PATHS = ("conf", "deploy", ".env", "prod", "secret", "settings")
SAMPLE_PATHS = ("doc", "example", "fixture", "lock", "readme", "test")
# Common words in identifiers and placeholders.
DICTIONARY = tuple("""
    access account action address application archive array backup buffer button cache change check class client column
    config connection content context control count create current data default delete detail document dummy element
    enter environment error event example export factory false field file filter format function group handle header
    here image import index input insert item java label language layer length level library list load local login main
    manager message method model module name network node none null number object option order output package page
    parse password path placeholder process product project property provider query random read record redacted release
    remove replace report request required resource response result return sample schema search secret select server
    service session setting source start state status store stream string system table target template test text time
    token true type update user util value version view window with write your
    """.split())

_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Header lines such as "Proc-Type:" contain single hyphens. A truncated key ends at its last base64 line.
_COMPLETE_KEY = rf"(?:[^-]++|-(?!-))++-----END {_KEY_LABEL}"
_TRUNCATED_KEY = r"(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{20,}+)++"
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})"
_QUOTED_VALUE = r"""(?<=["'])(?<=(?:[=:]|=>)[ \t]{0,16}.)[^\s"']{6,}+(?=["'])"""
_TAGGED_VALUE = r"(?<=\w>)[^\s<>]{6,}+(?=</)"
_BARE_VALUE = r"""(?<=[=:][ \t]?)(?![/=])[^\s"',;&@<>(){}\[\]]{6,}(?<![.!?])"""
_LONG_TOKEN = r"(?=[\w+/-]{16})(?=[\w+/-]{20}|[A-Za-z_+/-]*+\d)[\w+/-]++(?:\.[\w-]{16,}+){0,2}(?:={1,2}(?![\w\"']))?"
_CANDIDATE_SUBPATTERNS = (
    _PRIVATE_KEY,
    _QUOTED_VALUE,
    _TAGGED_VALUE,
    _BARE_VALUE,
    _LONG_TOKEN,
)
CANDIDATE_PATTERN = rf"(?<![\w+/-])(?=\S{{6}})(?:{'|'.join(_CANDIDATE_SUBPATTERNS)})"

# Words up to this length need a leading boundary, as they can be suffixes of unrelated words ("key" in "monkey").
_SHORT_WORD_LENGTH = 4
_FRAGMENT_LENGTH = 4
_DICTIONARY_FRAGMENTS = sorted(
    {
        word[i : i + _FRAGMENT_LENGTH]
        for word in DICTIONARY
        for i in range(len(word) - _FRAGMENT_LENGTH + 1)
    }
)


def train_secret_forest(
    findings: DataFrame,
    max_findings: int = 100_000,
    num_trees: int = 24,
    max_depth: int = 9,
) -> Forest:
    """Train a forest on findings (``value``, ``before``, ``after``, ``path``) with verified ``is_secret`` labels.

    At most ``max_findings`` rows are used, sampled by hash. Rows without a value or a label are ignored, and null
    context is treated as empty. Raises ``ValueError`` if no rows remain.
    """
    input_columns = [
        coalesce(name, lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    ]
    labelled_df = findings.filter("value != '' AND is_secret IS NOT NULL").select(
        *input_columns, "is_secret"
    )
    sample_df = labelled_df.orderBy(xxhash64(*labelled_df.columns)).limit(max_findings)
    features = _extract_features(*map(col, ("value", "before", "after", "path")))
    with scratch_tables(findings.sparkSession) as store:
        training_df = store(
            sample_df.select(
                features.alias("features"), col("is_secret").alias("label")
            )
        )
        if training_df.isEmpty():
            raise ValueError("there are no labelled findings to learn from")
        return train_forest(training_df, num_trees, max_depth)


def find_secrets(
    documents: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Scan each text in full and return one row per candidate secret.

    Each row has the document id, ``start`` (zero-based character offset), ``value``, the context (``before``,
    ``after``, ``path``), the forest's ``score``, and ``is_secret`` (whether the score is at least ``threshold``).

    Null and empty texts have no candidates, a null path is treated as empty, and null ids are preserved. Findings
    from duplicate rows are deduplicated.
    """
    scanned_df = _scan_documents(
        documents, column(id_column).alias("id"), forest, text_column, path_column
    )
    scored_candidates = arrays_zip(
        "candidates", F.slice("gaps", 1, size("values")).alias("gaps"), "scores"
    )
    hashed_df = scanned_df.withColumn("content", xxhash64("text"))
    findings_df = hashed_df.select(
        "id", "path", "content", posexplode(scored_candidates)
    ).selectExpr(
        "id",
        "path",
        "content",
        "pos",
        "col.candidates.*",
        "length(col.gaps) AS gap",
        "col.scores AS score",
    )
    document_window = Window.partitionBy("id", "path", "content").orderBy("pos")
    start = F.sum(col("gap") + F.length("value")).over(document_window) - F.length(
        "value"
    )
    return findings_df.distinct().select(
        col("id").alias(id_column),
        start.alias("start"),
        *("value", "before", "after", "path", "score"),
        (col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    documents: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Replace the secrets ``find_secrets`` would flag with ``<SECRET>`` and add ``n_secrets``, without a shuffle.

    All rows are returned, including duplicates, and all other text is unchanged. Null texts stay null.
    """
    scanned_df = _scan_documents(
        documents, pack_row(), forest, text_column, path_column
    )
    redacted_values = zip_with(
        "values",
        "scores",
        lambda value, score: when(score < threshold, value).otherwise(PLACEHOLDER),
    )
    redacted_text = array_join(
        zip_with("gaps", redacted_values, lambda gap, value: concat_ws("", gap, value)),
        "",
    )
    secret_count = size(F.filter("scores", lambda score: score >= threshold))
    return unpack_row(
        scanned_df,
        {text_column: coalesce(redacted_text, "text"), "n_secrets": secret_count},
    )


def _scan_documents(
    documents: DataFrame,
    passthrough: Column,
    forest: Forest,
    text_column: str,
    path_column: str,
) -> DataFrame:
    """Split each text into candidate ``values`` and surrounding ``gaps`` (null if no candidates), and add ``scores``."""
    path = coalesce(column(path_column).cast("string"), lit(""))
    df = documents.select(
        passthrough,
        column(text_column).cast("string").alias("text"),
        path.alias("path"),
    )
    text = coalesce("text", lit(""))

    def split_on_candidates(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, CANDIDATE_PATTERN))
        return evaluate_once(gaps, lambda gaps: _with_contexts(values, gaps))

    parts = evaluate_once(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), split_on_candidates
    )
    df = df.withColumn("parts", parts).select(*df.columns, "parts.*")
    features = transform(
        "candidates",
        lambda candidate: _extract_features(
            candidate.value, candidate.before, candidate.after, col("path")
        ),
    )
    return df.withColumn("features", features).withColumn(
        "scores", forest.scores("features")
    )


def _with_contexts(values: Column, gaps: Column) -> Column:
    def add_context(value: Column, index: Column) -> Column:
        # A long name before a value may itself be a candidate, so include the previous candidate and its leading gap.
        before = concat_ws(
            "", get(gaps, index - 1), get(values, index - 1), get(gaps, index)
        )
        context_length = lit(CONTEXT_CHARACTERS)
        after = left(get(gaps, index + 1), context_length)
        return struct(
            value.alias("value"),
            right(before, context_length).alias("before"),
            after.alias("after"),
        )

    return struct(
        values.alias("values"),
        gaps.alias("gaps"),
        transform(values, add_context).alias("candidates"),
    )


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    length = F.length(value)
    lowercase_value = lower(value)
    left_context = _normalise_context(before)

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def follows_keyword(keywords: Sequence[str]) -> Column:
        """Check whether the name preceding the candidate on the same line has one of ``keywords`` as a component."""
        return left_context.rlike(
            rf"{_word_pattern(keywords)}\w{{0,12}}[^\w\n]{{1,7}}(?:is |basic )?\z"
        )

    fragments = regexp_extract_all(
        lowercase_value, lit(f"(?=([a-z]{{{_FRAGMENT_LENGTH}}}))")
    )
    features = {
        "length": length,
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "symbols": match_rate("[^A-Za-z0-9]"),
        "hex_digits": match_rate("[0-9A-Fa-f]"),
        "class_changes": match_rate("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"),
        "vowel_changes": match_rate("(?i)[aeiou][b-df-hj-np-tv-z]"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": size(
            F.filter(fragments, lambda fragment: fragment.isin(_DICTIONARY_FRAGMENTS))
        )
        / length,
        "known_prefix": value.rlike(
            "^" + _alternation_pattern(KEY_PREFIXES + OTHER_PREFIXES)
        ),
        "named_secret": follows_keyword(SECRET_WORDS),
        "named_harmless": follows_keyword(HARMLESS_WORDS),
        "secret_word_near": _normalise_context(concat_ws(" ", before, after)).rlike(
            _word_pattern(SECRET_WORDS)
        ),
        "assigned": left_context.rlike(r"""[=:>] ?\\?["'`]?\z"""),
        "in_address": before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
        "config_path": path.rlike("(?i)" + _alternation_pattern(CONFIG_PATHS)),
        "sample_path": path.rlike("(?i)" + _alternation_pattern(SAMPLE_PATHS)),
    }
    return struct(
        *[feature.cast("double").alias(name) for name, feature in features.items()]
    )


def _normalise_context(context: Column) -> Column:
    """Split camelCase names like ``authToken`` with underscores, collapse spaces and tabs, and lowercase the text."""
    underscored = regexp_replace(
        context, "(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_"
    )
    return lower(regexp_replace(underscored, r"[ \t]+", " "))


def _word_pattern(words: Sequence[str]) -> str:
    """Build a regex that matches any of ``words``, or its plural, as a component of an identifier."""
    return (
        _alternation_pattern(
            [
                word if len(word) > _SHORT_WORD_LENGTH else f"(?<![a-z]){word}"
                for word in words
            ]
        )
        + "s?(?![a-z])"
    )


def _alternation_pattern(words: Sequence[str]) -> str:
    return "(?:" + "|".join(word.replace(".", r"\.") for word in words) + ")"
