"""Synthetic labelled findings to train the secret scanner until a team has reviewed its own.

Every value is generated from a hash of its row number; none is or was a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.llm.frames import with_columns_once
from movemerit.llm.secrets import DICTIONARY

# Variable and config key names for credentials and for harmless values that resemble them.
_TOKEN_NAMES = (
    "token|api_key|apiKey|secret|client_secret|access_token|auth|secret_key|credentials"
)
_PASSWORD_NAMES = "password|passwd|db_password|pwd|passphrase"
_DIGEST_NAMES = (
    "commit|sha256|sha1|md5|checksum|etag|revision|integrity|request_id|uuid|public_key"
)
_ASSIGNMENTS = """ = "|="|: "|": "| = '|=|: | = """
_PATHS = "||||web|crawl|src/app.py|.env|config/app.yml|tests/api.py|README.md|yarn.lock|out.log"
_SYLLABLES = (
    "an|be|ch|con|de|en|er|ge|ha|ing|keit|la|ment|nd|on|ou|que|re|sch|st|th|tion|ung"
)
_TOKEN_PREFIXES = "ghp_|glpat-|xoxb-|sk_live_|sk-|AIza"

# Each case is (is_secret, value types, types of preceding context).
_CASES = (
    (True, "hex|hex|alphanumeric|base64|uuid|issued", "token_name"),
    (True, "hex|alphanumeric|web_token", "token_name|bearer"),
    (True, "issued|issued|access_id|web_token|key_file", "prose|token_name|other_name"),
    (True, "password|password|alphanumeric", "password_name|password_name|url"),
    (False, "hex|hex|alphanumeric|base64|uuid", "digest_name|digest_mention|prose"),
    (False, "identifier|placeholder|filler", "token_name|password_name|bearer|url"),
    (False, "identifier|file|word|number|uuid", "prose|other_name"),
    (False, "word|word|file|number", "prose|token_mention"),
)


def generate_starter_findings(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``count`` rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    digests = (
        F.unhex(F.sha2(F.concat_ws("-", "id", F.lit(salt)), 512)) for salt in "ab"
    )
    df = with_columns_once(
        spark.range(count, numPartitions=1), noise=F.concat(*digests)
    )
    df = with_columns_once(df, **_generate_values())
    df = with_columns_once(df, **_contexts())
    cases = (
        F.struct(
            _choose_column(list(map(F.col, values.split("|"))), "value").alias("value"),
            _choose_column(list(map(F.col, contexts.split("|"))), "context").alias(
                "before"
            ),
            F.lit(is_secret).alias("is_secret"),
        )
        for is_secret, values, contexts in _CASES
    )
    df = with_columns_once(df, case=_choose_column(list(cases), "case")).select(
        "id", "case.*"
    )
    suffix = F.when(F.col("before").contains("://"), "@host/").otherwise(
        F.concat(
            F.regexp_extract("before", """["']$""", 0), _choose_string(" |\n", "gap")
        )
    )
    return df.select(
        "value",
        "before",
        F.concat(
            suffix, _generate_word("after", 2), F.lit(" "), _generate_word("later", 3)
        ).alias("after"),
        _choose_string(_PATHS, "path").alias("path"),
        "is_secret",
    )


def _generate_values() -> dict[str, Column]:
    hex_digits = F.lower(F.hex("noise"))
    encoded = F.regexp_replace(F.base64("noise"), r"\s", "")
    alnum = F.regexp_replace(encoded, "[^A-Za-z0-9]", "")
    terms = [_choose_string("|".join(DICTIONARY), f"term{n}") for n in range(4)]
    selected_terms = F.slice(F.array(*terms), 1, 2 + _hash_index("terms", 3))
    hex_value = F.left(
        hex_digits, _choose_string("24|32|32|40|40|64", "length").cast("int")
    )
    word = F.left(_generate_word("word", 14), 8 + _hash_index("length", 22))
    dashes = "-" * 5
    return {
        "hex": _choose_column([hex_value, hex_value, F.upper(hex_value)], "upper"),
        "alphanumeric": F.left(alnum, 16 + _hash_index("length", 33)),
        "base64": F.concat(
            F.left(encoded, 27 + 4 * _hash_index("length", 15)), F.lit("=")
        ),
        "uuid": F.regexp_replace(
            F.left(hex_digits, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        ),
        "issued": F.concat(
            _choose_string(_TOKEN_PREFIXES, "issuer"),
            F.left(alnum, 20 + _hash_index("length", 28)),
        ),
        "access_id": F.concat(F.lit("AKIA"), F.upper(F.left(alnum, F.lit(16)))),
        "web_token": F.regexp_replace(alnum, "^(.{33})(.{40})", "eyJ$1.eyJ$2."),
        "key_file": F.format_string(
            f"{dashes}BEGIN %1$s{dashes}\n%2$s\n{dashes}END %1$s{dashes}",
            F.lit("PRIVATE KEY"),
            F.repeat(alnum, 1 + _hash_index("length", 12)),
        ),
        "password": _choose_column(
            [
                F.concat(
                    F.initcap(_generate_word("word", 3)),
                    _hash_index("digits", 10_000),
                    _choose_string("!|#|$|", "sign"),
                ),
                F.concat(
                    F.left(alnum, 5 + _hash_index("length", 8)),
                    _choose_string("!|#|%|*", "sign"),
                    F.right(alnum, F.lit(3)),
                ),
            ],
            "style",
        ),
        "identifier": _choose_column(
            [
                F.concat(terms[0], *map(F.initcap, terms[1:])),
                F.array_join(selected_terms, "_"),
                F.array_join(selected_terms, "."),
            ],
            "style",
        ),
        "placeholder": _choose_column(
            [
                F.upper(F.concat_ws("_", F.lit("your"), selected_terms)),
                F.concat_ws("-", selected_terms, F.lit("here")),
                F.format_string("${%s}", F.upper(F.array_join(selected_terms, "_"))),
            ],
            "style",
        ),
        "filler": F.repeat(
            _choose_string("x|X|*|0", "sign"), 8 + _hash_index("length", 33)
        ),
        "file": F.concat_ws("/", selected_terms, _generate_word("word", 3)),
        "word": _choose_column([word, word, F.initcap(word), F.upper(word)], "upper"),
        "number": F.left(
            F.regexp_replace(hex_digits, "[a-f]", ""), 8 + _hash_index("length", 20)
        ),
    }


def _contexts() -> dict[str, Column]:
    prose = F.concat(
        _generate_word("first", 3),
        F.lit(" "),
        _generate_word("second", 2),
        _choose_string(" | |, |.\n", "stop"),
    )

    def build_assignment(names: str) -> Column:
        name = _choose_string(names, "name")
        return F.concat(
            prose,
            _choose_column([name, F.upper(name)], "shout"),
            _choose_string(_ASSIGNMENTS, "equals"),
        )

    return {
        "prose": prose,
        "token_name": build_assignment(_TOKEN_NAMES),
        "password_name": build_assignment(_PASSWORD_NAMES),
        "digest_name": build_assignment(_DIGEST_NAMES),
        "other_name": build_assignment("name|title|class|file|note|value|type|order"),
        "digest_mention": F.concat(
            prose, _choose_string(_DIGEST_NAMES, "name"), F.lit(" ")
        ),
        "token_mention": F.concat(
            prose, _choose_string(_TOKEN_NAMES, "name"), F.lit(" ")
        ),
        "bearer": F.lit("Authorization: Bearer "),
        "url": F.concat(
            prose,
            _choose_string("https|postgres|amqp", "scheme"),
            F.lit("://"),
            _generate_word("user", 2),
            F.lit(":"),
        ),
    }


def _hash_index(salt: str, n_choices: int) -> Column:
    return F.pmod(F.hash("id", F.lit(salt)), F.lit(n_choices))


def _choose_column(options: Sequence[Column], salt: str) -> Column:
    return F.array(*options)[_hash_index(salt, len(options))]


def _choose_string(options: str, salt: str) -> Column:
    return F.split(F.lit(options), r"\|")[_hash_index(salt, options.count("|") + 1)]


def _generate_word(salt: str, n_syllables: int) -> Column:
    return F.concat(
        *(_choose_string(_SYLLABLES, f"{salt}{n}") for n in range(n_syllables))
    )
