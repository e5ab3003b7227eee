"""String expressions with ASCII-only case handling."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    lit,
    regexp_count,
    regexp_replace,
    to_json,
    translate,
    trim,
    when,
)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(text: Column | str, words: Iterable[str]) -> Column:
    """Count case-insensitive, whole-word matches of ``words``. A word is a run of ASCII letters and digits."""
    pattern = f"(?i)(?<![a-z0-9])(?:{'|'.join(words)})(?![a-z0-9])"
    return regexp_count(text, lit(pattern)).cast("long")


def statement_shape(statement: Column | str) -> Column:
    """Fingerprint a SQL statement by lowercasing it, masking numbers and collapsing whitespace."""
    masked = regexp_replace(ascii_lower(statement), "[0-9]+", "?")
    return trim(regexp_replace(masked, r"[ \t\r\n]+", " "))


def json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string, using only the required escapes in their shortest lowercase form."""
    escaped = to_json(array(text))
    for digit in "ABCDEF":
        escaped = regexp_replace(
            escaped, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", f"$1{digit.lower()}"
        )
    quoted = concat(lit('"'), text, lit('"'))
    return when(text.rlike(r'["\\\x00-\x1f]'), btrim(escaped, lit("[]"))).otherwise(
        quoted
    )
