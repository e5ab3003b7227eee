"""Strict JSON payload parsing that preserves the original formatting of numbers.

Spark's JSON functions accept trailing garbage and reformat numbers: an exposure of ``0.00001`` is
returned as ``1.0E-5``. These expressions avoid both problems and run in the JVM using two code paths:

* Fast path: payloads with the usual layout are validated and parsed by one regex from ``json_patterns``.
* Fallback: all other payloads go through Spark's parser via ``json_exact``.

Both produce the same fields. The fast path handles nearly all rows.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    endswith,
    explode_outer,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    try_parse_json,
    when,
)

from skyledger.functions.json_exact import (
    extract_fields,
    is_valid_json,
    extract_typed_keys,
)
from skyledger.functions.json_patterns import (
    CHARACTERS,
    NUMBER,
    UNESCAPED_SCALAR,
    build_value_pattern,
    build_fields_pattern,
)
from skyledger.functions.logic import column, evaluate_once

# This control character never appears unescaped in valid JSON, so it is a safe delimiter for captured values.
_SEPARATOR = "\x1f"


@cache
def is_invalid_json(source: str = "msg") -> Column:
    """Return whether the column is non-null but not a single, strictly valid JSON value. Never returns null."""
    payload = col(source)
    return ~(
        payload.isNull()
        | payload.rlike(rf"\A{build_value_pattern()}\z")
        | is_valid_json(payload)
    )


def _capture_fields(
    payload: Column, paths: Sequence[str], as_json: Collection[str]
) -> Column:
    """Return the raw values at ``paths``, each followed by the separator, plus a final ``}`` on a full match."""
    capture_groups = {
        path: f"({build_value_pattern() if path in as_json else UNESCAPED_SCALAR})"
        for path in paths
    }
    pattern = rf"(?s)\A(?:{build_fields_pattern(capture_groups)}\z(?<=(.))|.*)"
    return regexp_replace(
        payload, pattern, _SEPARATOR.join(f"${i + 1}" for i in range(len(paths) + 1))
    )


def _regex_matched() -> Column:
    """Return whether the fast path matched. If it did not, the capture groups may still hold partial matches."""
    return endswith("_captured", lit("}"))


@cache
def _parse_fallback(paths: tuple[str, ...], as_json: tuple[str, ...]) -> Column:
    payload = col("_text")
    return when(
        ~_regex_matched() & is_valid_json(payload),
        extract_fields(payload, paths, as_json),
    )


@cache
def _extract_field(position: int, as_json: bool) -> Column:
    token = get("_tokens", position)
    captured = when(
        ~token.isin("", "null"), token if as_json else replace(token, lit('"'))
    )
    return when(_regex_matched(), captured).otherwise(get("_parsed", position))


def with_fields(
    df: DataFrame,
    fields: Mapping[str, str],
    source: Column | str = "msg",
    as_json: Collection[str] = (),
    drop_invalid: bool = False,
) -> DataFrame:
    """Add a string column for each ``name: path`` in ``fields``, parsing each payload once.

    A path is a case-sensitive key or a dot-separated sequence of keys. Strings are unquoted, numbers keep
    their original formatting, and objects and arrays are returned as JSON text. A field is null if it is
    missing or JSON null, or if the payload is not a valid object. For duplicate keys, the last value is
    used. An escaped unpaired surrogate, which UTF-8 cannot encode, becomes ``?``.

    Paths in ``as_json`` are returned as JSON text regardless of type, so strings keep their quotes.
    ``drop_invalid`` removes rows with an invalid payload in the same pass.
    """
    paths = tuple(sorted(set(fields.values()), key=lambda path: path.split(".")))
    if any(inner.startswith(f"{outer}.") for outer, inner in pairwise(paths)):
        raise ValueError("Read an object and the fields inside it in separate calls.")
    payload = column(source)
    parsed_df = (
        df.withColumns(
            {"_text": payload, "_captured": _capture_fields(payload, paths, as_json)}
        )
        .withColumn("_parsed", _parse_fallback(paths, tuple(as_json)))
        .withColumn("_tokens", evaluate_once(split("_captured", _SEPARATOR)))
    )
    extracted = array(
        struct(
            *(
                _extract_field(paths.index(p), p in as_json).alias(name)
                for name, p in fields.items()
            )
        )
    )
    if drop_invalid:
        is_valid = isnull("_captured") | _regex_matched() | isnotnull("_parsed")
        extracted = when(is_valid, extracted)
    # Emit the fields from a generator so predicate pushdown cannot duplicate the parsing in downstream filters.
    return parsed_df.select(*df.columns, inline(extracted))


def number(field: Column | str) -> Column:
    """Parse the field as a double if it is a finite JSON number, otherwise return null."""
    text = column(field)
    value = text.try_cast("double")
    return when(text.rlike(rf"\A{NUMBER}\z") & (F.abs(value) < float("inf")), value)


def parse_small_int(field: Column | str) -> Column:
    """Parse the field as an int if it is up to nine digits with an optional minus sign, otherwise return null."""
    text = column(field)
    return when(text.rlike(r"\A-?\d{1,9}\z"), text.try_cast("int"))


def normalize_payload_values(source: str = "msg") -> Column:
    """Replace every number in the payload with ``0`` and every string value with ``"0"``.

    Preserves keys, types and validity. Each emitter has few distinct normalized payloads, so grouping by them
    greatly reduces the number of rows to parse.
    """
    preserved_pattern = rf'(?:[^"\d-]+|"{CHARACTERS}"\s*:)*+'
    value_pattern = rf'("){CHARACTERS}"|{NUMBER}(?![-+.eE\d])'
    return regexp_replace(
        source, rf"\G({preserved_pattern})(?:{value_pattern})", r"$1$2\0$2"
    )


def explode_keys(df: DataFrame, source: str = "msg") -> DataFrame:
    """Explode each valid object into one row per ``key_path`` and ``json_type``, up to two levels deep."""
    payload = col(source)
    return df.select(
        "*", inline(when(is_valid_json(payload), extract_typed_keys(payload)))
    )


def explode_numbers(df: DataFrame, source: str = "msg") -> DataFrame:
    """Explode each object into one row per ``field`` with a finite numeric ``value``, up to two levels deep.

    Quoted numbers are included. Number formatting does not matter here, so Spark's built-in parser is used.
    """

    def explode_entries(value: Column, *aliases: str) -> Column:
        return explode_outer(value.try_cast("map<string,variant>")).alias(*aliases)

    outer_df = df.select("*", explode_entries(try_parse_json(source), "_key", "_outer"))
    inner_df = outer_df.select(
        "*", explode_entries(col("_outer"), "_inner_key", "_inner")
    )
    leaves_df = inner_df.withColumn(
        "_leaf", evaluate_once(coalesce("_inner", "_outer").try_cast("string"))
    )
    field = concat_ws(".", "_key", "_inner_key").alias("field")
    return leaves_df.select(
        *df.columns, field, evaluate_once(number("_leaf")).alias("value")
    ).filter(isnotnull("value"))
