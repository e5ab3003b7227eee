"""Synthetic labelled findings for training an initial secret detection model until reviewed findings are available.

All credentials are fake and derived from a hash of the row ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    split,
    struct,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from skyledger.llm.secret_scan import (
    DICTIONARY,
    HARMLESS_WORDS,
    ISSUER_PREFIXES,
    SECRET_WORDS,
)

NUM_EXAMPLES = 12_000

# Source paths: neutral locations, live configuration, and docs, examples or test fixtures.
_PLAIN_PATHS = ("", "crawl", "forum/thread", "news", "src/main.py", "wiki")
_LIVE_PATHS = (*_PLAIN_PATHS, ".env", "config/production.yml", "deploy/settings.py")
_SAMPLE_PATHS = ("docs/setup.md", "examples/client.js", "tests/fixtures/users.json")

_RANDOM_VALUE_TYPES = ("hex", "capital_hex", "letters_and_digits", "base64", "uuid")
_TEXT_VALUE_TYPES = (
    "camel_case",
    "snake_case",
    "file_path",
    "word",
    "foreign_word",
    "placeholder",
    "filler",
    "date",
)

# Each case is (value types, context types, is_secret label).
_CASES = (
    (_RANDOM_VALUE_TYPES, ("secret_name",), True),
    ((*_RANDOM_VALUE_TYPES, "password"), ("secret_name", "url_login"), True),
    (("weak_password",), ("secret_name", "url_login"), True),
    (
        ("issued", "issued_capitals", "web_token", "private_key"),
        ("secret_name", "other_name", "prose"),
        True,
    ),
    ((*_RANDOM_VALUE_TYPES, "number"), ("harmless_name",), False),
    (("hex", "capital_hex", "uuid", "number"), ("prose", "other_name"), False),
    (_TEXT_VALUE_TYPES, ("prose", "other_name", "harmless_name"), False),
    (_TEXT_VALUE_TYPES, ("secret_name",), False),
    (
        ("weak_password", "password", "placeholder", "word"),
        ("sample_file", "sample_remark", "other_name"),
        False,
    ),
)


def _seeded_int(salt: str, upper_bound: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(upper_bound)).cast("int")


def _seeded_choice(salt: str, choices: Sequence[str]) -> Column:
    return get(split(lit("\t".join(choices)), "\t"), _seeded_int(salt, len(choices)))


def _concat_parts(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))


def _alias(column: Column, name: str) -> Column:
    return column.alias(name)


def _generate_values() -> dict[str, Column]:
    digest, base64, letters, length = map(
        col, ("digest", "base64", "letters", "length")
    )
    first, second, third = (col(f"word_{n}") for n in range(3))
    year = (1990 + _seeded_int("year", 40)).cast("string")
    return {
        "hex": left(digest, length),
        "capital_hex": upper(left(digest, length)),
        "letters_and_digits": left(letters, length),
        "base64": left(base64, length),
        "uuid": regexp_replace(
            digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "number": left(
            regexp_replace(digest, "[a-f]", ""), 8 + _seeded_int("digits", 16)
        ),
        "password": _concat_parts(
            letters.substr(1, 5),
            _seeded_choice("sign", "!#$%*+?^"),
            right(letters, 3 + _seeded_int("n", 9)),
        ),
        "weak_password": _concat_parts(
            initcap(first), year, _seeded_choice("sign", ("", "!", "#"))
        ),
        "issued": _concat_parts(
            _seeded_choice("issuer", ISSUER_PREFIXES), left(letters, length + 8)
        ),
        "issued_capitals": _concat_parts(
            _seeded_choice("issuer", ("AKIA", "ASIA")), upper(letters.substr(1, 16))
        ),
        "web_token": _concat_parts(
            "eyJ",
            letters.substr(1, 33),
            ".eyJ",
            reverse(letters),
            ".",
            letters.substr(34, 43),
        ),
        "private_key": _concat_parts(
            "-----BEGIN PRIVATE KEY-----\n",
            repeat(base64, 6),
            "\n-----END PRIVATE KEY-----",
        ),
        "camel_case": _concat_parts(
            first,
            initcap(second),
            initcap(third),
            _seeded_choice("tail", ("", "", "2", "V2")),
        ),
        "snake_case": concat_ws(
            "_", first, second, third, _seeded_choice("tail", ("v1", "here", "64"))
        ),
        "file_path": _concat_parts(
            first,
            "/",
            year,
            "/",
            second,
            "-",
            third,
            _seeded_choice("tail", ("", ".html")),
        ),
        "word": _concat_parts(
            left(
                translate(digest, "0123456789", "ehinorstul"),
                6 + _seeded_int("more", 14),
            )
        ),
        "foreign_word": initcap(
            left(
                translate(digest, "0123456789", "éänorsñtui"),
                6 + _seeded_int("more", 14),
            )
        ),
        "placeholder": _concat_parts(
            _seeded_choice("open", ("<", "${", "{{", "[")),
            upper(first),
            "_",
            upper(second),
            "}",
        ),
        "filler": _concat_parts(
            _seeded_choice("issuer", ("", "", "sk-", "ghp_")),
            repeat(_seeded_choice("fill", "xX*0."), length),
        ),
        "date": _concat_parts(
            year, "-0", (1 + _seeded_int("month", 9)).cast("string"), "-17T08:30:00"
        ),
    }


def _generate_contexts() -> dict[str, Column]:
    prose = _concat_parts(
        col("word_3"), _seeded_choice("glue", (" ", " and ", ". The ", ",\n"))
    )
    quote = _seeded_choice("quote", ("", "", '"', "'"))
    suffix = _concat_parts(
        quote, _seeded_choice("end", (" ", "\n", ", ")), col("word_4")
    )
    live_path = _seeded_choice("path", _LIVE_PATHS)
    any_path = _seeded_choice("path", _LIVE_PATHS + _SAMPLE_PATHS)

    def assignment_prefix(keywords: Sequence[str]) -> Column:
        name = _concat_parts(
            _seeded_choice("scope", ("", "", "api_", "db_", "access-")),
            _seeded_choice("name", keywords),
        )
        cased_name = when(_seeded_int("case", 4) == 0, upper(name)).otherwise(name)
        return _concat_parts(
            prose, cased_name, _seeded_choice("assign", ("=", " = ", ": ", " ")), quote
        )

    url_prefix = _concat_parts(
        prose,
        _seeded_choice("scheme", ("https", "postgres", "redis")),
        "://",
        col("word_4"),
        ":",
    )
    secret_path = when(col("kind").contains("password"), live_path).otherwise(any_path)
    contexts = {
        "secret_name": (assignment_prefix(SECRET_WORDS), suffix, secret_path),
        "harmless_name": (assignment_prefix(HARMLESS_WORDS), suffix, any_path),
        "other_name": (
            assignment_prefix(("title", "note", "href", "class", "author", "result")),
            suffix,
            any_path,
        ),
        "url_login": (url_prefix, lit("@db.internal/main"), live_path),
        "prose": (_concat_parts(prose, quote), suffix, any_path),
        "sample_file": (
            assignment_prefix(SECRET_WORDS),
            suffix,
            _seeded_choice("path", _SAMPLE_PATHS),
        ),
        "sample_remark": (
            assignment_prefix(SECRET_WORDS),
            _concat_parts(quote, _seeded_choice("remark", (" # dummy", " (fake)"))),
            any_path,
        ),
    }
    return {
        name: struct(*map(_alias, parts, ("before", "after", "path")))
        for name, parts in contexts.items()
    }


def _select_option(name: str, options: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col(name) == option, value) for option, value in options.items())
    )


def generate_synthetic_findings(
    spark: SparkSession, count: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate ``count`` deterministic findings with the columns that ``secret_scan.train`` expects."""
    digest = sha2(col("id").cast("string"), 512)
    base64 = regexp_replace(F.base64(unhex(digest)), r"\s", "")
    cases = [
        struct(
            _seeded_choice("kind", value_types).alias("kind"),
            _seeded_choice("setting", context_types).alias("setting"),
            lit(label),
        )
        for value_types, context_types, label in _CASES
    ]
    seed_df = spark.range(count, numPartitions=1).select(
        "id",
        inline(array(get(array(*cases), _seeded_int("which", len(cases))))).alias(
            "kind", "setting", "is_secret"
        ),
        digest.alias("digest"),
        base64.alias("base64"),
        regexp_replace(base64, "[+/=]", "").alias("letters"),
        (12 + _seeded_int("length", 53)).alias("length"),
        *(_seeded_choice(f"word {n}", DICTIONARY).alias(f"word_{n}") for n in range(5)),
    )
    findings = seed_df.withColumns(
        {
            "value": _select_option("kind", _generate_values()),
            "context": _select_option("setting", _generate_contexts()),
        }
    )
    return findings.select("value", "context.*", "is_secret")
