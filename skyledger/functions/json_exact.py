"""Strict, lossless JSON parsing on top of ``from_json``.

By default, ``from_json`` ignores trailing content, reformats numbers, and does not distinguish ``1`` from
``"1"``. Payloads are therefore *encoded* first: ``{"a": 1.50, "b": "1"}`` becomes ``{"sa": "1.50", "sb": "s1"}``.
This preserves every number as text, and the first character of any parsed value identifies its type.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_size,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
)

from skyledger.functions.json_patterns import CHARACTERS, NUMBER
from skyledger.functions.text import json_string

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TAG = "s"


def is_valid_json(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON value. Trailing content fails at least one of the two wrapped parses."""

    def is_single_element(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit(prefix), text, lit(suffix))
        return array_size(
            from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
        ).eqNullSafe(1)

    return is_single_element("[", "]") & is_single_element('[{"":', "}]")


def _encode_scalars(text: Column) -> Column:
    tagged = regexp_replace(text, f'"({CHARACTERS})"', f'"{_STRING_TAG}$1"')
    return regexp_replace(tagged, f'"({CHARACTERS})"|({NUMBER})', '"$1$2"')


def _decode_scalars(encoded: Column) -> Column:
    return regexp_replace(
        encoded, f'"({NUMBER})"|("){_STRING_TAG}({CHARACTERS}")', "$1$2$3"
    )


def _strip_string_tag(tagged: Column) -> Column:
    return substr(tagged, lit(len(_STRING_TAG) + 1))


def _object_entries(encoded: Column) -> Column:
    """Return an encoded object's ``(key, value)`` entries in reverse order, or an empty array for non-objects."""
    entries = reverse(map_entries(from_json(encoded, "map<string,string>")))
    return when(encoded.rlike(r"\A\s*\{"), entries).otherwise(array())


def _distinct_object_entries(encoded: Column) -> Column:
    def deduplicate_by_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )

    return flatten(transform(array(_object_entries(encoded)), deduplicate_by_key))


def _json_type(encoded: Column) -> Column:
    return (
        when(encoded.isNull(), "null")
        .when(encoded.startswith(_STRING_TAG), "string")
        .when(encoded.startswith("{"), "object")
        .when(encoded.startswith("["), "array")
        .when(encoded.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def extract_fields(
    valid_json: Column, paths: Sequence[str], as_json: Collection[str]
) -> Column:
    """Return an array of the text at each dotted path. Strings are unquoted, except at the paths in ``as_json``."""

    def get_child(encoded: Column, key: Column) -> Column:
        tagged_key = concat(lit(_STRING_TAG), key)
        return get(
            F.filter(
                _object_entries(encoded), lambda entry: entry["key"] == tagged_key
            ),
            0,
        )["value"]

    def extract_field(path: Column) -> Column:
        def decode_value(encoded: Column) -> Column:
            string_value = _strip_string_tag(encoded)
            if as_json:
                string_value = when(
                    path.isin(*as_json), json_string(string_value)
                ).otherwise(string_value)
            return when(encoded.startswith(_STRING_TAG), string_value).otherwise(
                _decode_scalars(encoded)
            )

        return aggregate(
            split(path, r"\."), _encode_scalars(valid_json), get_child, decode_value
        )

    return transform(lit(list(paths)), extract_field)


def extract_typed_keys(valid_json: Column) -> Column:
    """Return an array of distinct ``(key_path, json_type)`` pairs for an object and its direct child objects."""

    def build_typed_key(prefix: Column, entry: Column) -> Column:
        path = concat(prefix, _strip_string_tag(entry["key"]))
        return struct(
            path.alias("key_path"), _json_type(entry["value"]).alias("json_type")
        )

    def expand_entry(entry: Column) -> Column:
        prefix = concat(_strip_string_tag(entry["key"]), lit("."))
        children = transform(
            _distinct_object_entries(entry["value"]),
            lambda child: build_typed_key(prefix, child),
        )
        return concat(array(build_typed_key(lit(""), entry)), children)

    return array_distinct(
        flatten(
            transform(
                _distinct_object_entries(_encode_scalars(valid_json)), expand_entry
            )
        )
    )
