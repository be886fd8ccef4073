"""Synthetic labelled findings to bootstrap the secret scanner until a team has its own reviewed findings.

No value is a real credential: Spark generates each one from hashes of the row id.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from gridtally.llm.secret_scan import DICTIONARY, KEY_PREFIXES

_HEX = digits + "abcdef"
_BASE62 = ascii_letters + digits
# (prefix, suffix) pairs that surround a value; %s is replaced with the value's name.
_ASSIGNMENT_TEMPLATES = (
    *(
        ('%s = "', '"'),
        ("%s=", "\n"),
        ("%s: ", "\n"),
        ('"%s": "', '",'),
        ("%s = '", "';"),
        ("?%s=", "&"),
    ),
    *(("'%s' => '", "',"), ("<%s>", "</")),
)
_MENTION_TEMPLATES = (("%s ", " "), ("%s is ", ". "))
_PROSE_TEMPLATES = (("", " "), ("\n", ", "), ("(", ") "), ("| ", " | "))
_URL_TEMPLATES = (
    ("postgres://admin:", "@db.invalid/main"),
    ("https://deploy:", "@git.invalid/app"),
)
_KEY_NAMES = (
    "token",
    "api_key",
    "secret",
    "access_token",
    "client_secret",
    "authToken",
    "Bearer",
    "credentials",
)
_PASSWORD_NAMES = ("password", "passwd", "db_pass", "pwd", "secret")
_HARMLESS_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "etag",
    "request_id",
    "md5",
    "integrity",
    "digest",
    "public_key",
)
_PLAIN_NAMES = (
    "name",
    "Note",
    "class",
    "file",
    "title",
    "License",
    "card",
    "phone",
    "version",
    "colour",
)
_PATHS = (
    "",
    "",
    "web",
    "src/app.py",
    "config/prod.yml",
    ".env",
    "tests/test_app.py",
    "docs/readme.md",
    "yarn.lock",
)
_SYLLABLES = "an ber ble ch de ea eau ei en er ha heit in ing la ly ment nd on ou que re sch st th tion ung wh".split()


def generate_synthetic_findings(
    spark: SparkSession, num_findings: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings for credentials and typical false positives, each in realistic contexts."""
    rand = _RandomSqlBuilder()
    hexadecimal = rand.text(_HEX, 24, 64)
    uuid = f"concat_ws('-', {', '.join(rand.text(_HEX, size, size) for size in (8, 4, 4, 4, 12))})"
    random_values = [
        hexadecimal,
        f"upper({hexadecimal})",
        uuid,
        rand.text(_BASE62, 16, 64),
        rand.text(_BASE62 + "+/", 28, 88),
    ]
    prefixed_keys = [
        f"{rand.word(KEY_PREFIXES)} || {rand.text(_BASE62, 20, 50)}",
        f"{rand.word(KEY_PREFIXES[:2])} || {rand.text(ascii_uppercase + '234567', 16, 16)}",
        f"concat_ws('.', 'eyJ' || {', '.join(rand.text(_BASE62 + '_-', 20, 90) for _ in range(3))})",
        f"'-----BEGIN PRIVATE KEY-----\\n' || {rand.text(_BASE62 + '+/', 64, 400)} || '\\n-----END PRIVATE KEY-----'",
    ]
    passwords = [
        rand.text(_BASE62 + digits + "!#$%*", 8, 20),
        rand.text(ascii_lowercase + digits * 2, 10, 24),
    ]
    long_word = rand.joined(_SYLLABLES, 3, 12)
    placeholders = [
        *(
            rand.joined(DICTIONARY, 1, 5, separator)
            for separator in ("_", "-", ".", "/")
        ),
        f"upper({rand.joined(DICTIONARY, 2, 4, '_')})",
        f"{rand.joined([word.title() for word in DICTIONARY], 2, 5)} || {rand.text(digits, 1, 2)}",
        f"{rand.word(('', '', '', *KEY_PREFIXES[3:6]))} || repeat({rand.word('xX0*')}, {rand.number(6, 40)})",
        f"{rand.word(KEY_PREFIXES)} || {rand.joined(DICTIONARY, 3, 5, '_')}",
        long_word,
        f"initcap({rand.joined(_SYLLABLES, 2, 4)})",
    ]
    plain_values = [
        rand.text(digits, 6, 24),
        f"upper({long_word})",
        f"initcap({long_word})",
        f"concat_ws('-', {', '.join(rand.text(digits, 2, 4) for _ in range(4))})",
        f"concat_ws('-', upper({rand.joined(_SYLLABLES, 1, 3, '-')}), {rand.joined(digits, 2, 3, '.')})",
    ]
    all_names = _KEY_NAMES + _PASSWORD_NAMES + _HARMLESS_NAMES + _PLAIN_NAMES
    finding_specs = [
        (True, random_values, _KEY_NAMES, _ASSIGNMENT_TEMPLATES),
        (
            True,
            random_values,
            _KEY_NAMES,
            _ASSIGNMENT_TEMPLATES + _MENTION_TEMPLATES + _URL_TEMPLATES,
        ),
        (True, prefixed_keys, all_names, _ASSIGNMENT_TEMPLATES + _PROSE_TEMPLATES),
        (True, passwords, _PASSWORD_NAMES, _ASSIGNMENT_TEMPLATES + _URL_TEMPLATES),
        (
            False,
            random_values,
            _HARMLESS_NAMES,
            _ASSIGNMENT_TEMPLATES + _MENTION_TEMPLATES,
        ),
        (
            False,
            random_values + passwords,
            _PLAIN_NAMES,
            _ASSIGNMENT_TEMPLATES + _PROSE_TEMPLATES,
        ),
        (
            False,
            placeholders,
            _KEY_NAMES + _PASSWORD_NAMES,
            _ASSIGNMENT_TEMPLATES + _MENTION_TEMPLATES + _URL_TEMPLATES,
        ),
        (
            False,
            placeholders + plain_values * 2,
            _HARMLESS_NAMES + _PLAIN_NAMES,
            _ASSIGNMENT_TEMPLATES + _PROSE_TEMPLATES,
        ),
    ]
    finding_sql = rand.one_of(
        [_build_finding_sql(rand, *spec) for spec in finding_specs]
    )
    ids_df = spark.range(seed << 32, (seed << 32) + num_findings)
    return ids_df.selectExpr(
        f"inline(array({finding_sql}))", f"{rand.word(_PATHS)} AS path"
    )


class _RandomSqlBuilder:
    """Builds SQL expressions for independent pseudorandom values, each determined by the row's ``id``."""

    def __init__(self) -> None:
        self._salts = count()

    def number(self, min_value: int, max_value: int, seed_expr: str = "0") -> str:
        return f"int({min_value} + pmod(xxhash64(id, {next(self._salts)}, {seed_expr}), {max_value - min_value + 1}))"

    def one_of(self, expressions: Sequence[str]) -> str:
        branches = " ".join(
            f"WHEN {index} THEN {value}" for index, value in enumerate(expressions)
        )
        return f"transform(array({self.number(0, len(expressions) - 1)}), choice -> CASE choice {branches} END)[0]"

    def word(self, words: Sequence[str], seed_expr: str = "0") -> str:
        return f"split({_to_sql_literal('~'.join(words))}, '~')[{self.number(0, len(words) - 1, seed_expr)}]"

    def joined(
        self, words: Sequence[str], min_words: int, max_words: int, separator: str = ""
    ) -> str:
        parts = f"transform(sequence(1, {self.number(min_words, max_words)}), place -> {self.word(words, 'place')})"
        return f"array_join({parts}, '{separator}')"

    def text(self, alphabet: str, min_length: int, max_length: int) -> str:
        return self.joined(list(alphabet), min_length, max_length)


def _build_finding_sql(
    rand: _RandomSqlBuilder,
    is_secret: bool,
    values: Sequence[str],
    names: Sequence[str],
    templates: Sequence[tuple[str, str]],
) -> str:
    template = rand.word(["^".join(pair) for pair in templates])
    name = rand.word([*names, *(name.upper() for name in names)])
    leading_text, trailing_text = (
        rand.joined([*_SYLLABLES, *DICTIONARY], 1, 4, " ") for _ in range(2)
    )
    return (
        f"named_struct('value', {rand.one_of(values)}, "
        f"'before', {leading_text} || ' ' || replace(split_part({template}, '^', 1), '%s', {name}), "
        f"'after', split_part({template}, '^', 2) || {trailing_text}, 'is_secret', {is_secret})"
    )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("'", "\\'").replace("\n", "\\n") + "'"
