"""Tests comparing the JSON expressions with Python's parser. Payloads are synthetic, many deliberately malformed."""

import json

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from skyledger.functions.payload import (
    explode_keys,
    explode_numbers,
    is_invalid_json,
    number,
    normalize_payload_values,
    parse_small_int,
    with_fields,
)
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows

EDGE_CASE_PAYLOADS = [
    '{"a": 1.50, "b": 0.00001, "roi": {"h": 1E+2, "w": -0}}',
    '{"a": 1, "a": 2.0}',
    '{"a": 1, "a": null}',
    '{"roi": {"h": 1}, "roi": {"w": 2}}',
    '{"roi": {"h": 1}, "roi": "8x8"}',
    '{"roi": "{\\"h\\": 1}"}',
    '{"x": {"a": 1}, "h": 2}',
    '{"x": "\\"a\\": 1"}',
    '{"\\u0061": "\\u00e9\\n"}',
    '{"a": "\\ud83d\\ue00a", "b": ["\\ude00", "\\ud83dx", "\\ud83d\\ude00"]}',
    '{"a": "null", "b": ""}',
    '{"a": "}", "b": "s"}',
    '{"roi.h": 1, "roi": {"h": 2}}',
    '{"a": 123456789012345678901234567890123456789012.10}',
    '{"a": ' + "[" * 60 + "]" * 60 + "}",
    '{"x": "' + "\\n" * 20_000 + '", "y": [' + "1," * 20_000 + '1], "a": 7}',
    '[{"a": 1}]',
    ' {"a": 1}\n',
    *(
        '{"a": 1}' + suffix
        for suffix in (" x", "]", "}", ",", ',"b":2', '{"a": 2}', "\x1f}")
    ),
    *(
        '{"a": %s}' % invalid
        for invalid in (
            "01",
            "1.",
            ".5",
            "+1",
            "1.5.5",
            "NaN",
            "'x'",
            '"\t"',
            '"\\q"',
            "1,",
            "[1,]",
        )
    ),
    *("", " ", "{", "nul", "1 2", "1,2", "{1.5: 2}", '﻿{"a": 1}', "1\x1f}"),
]
JSON_PATHS = ("a", "b", "roi.h", "roi.w")

_whitespace = st.sampled_from(["", "", " ", " ", " ", "\n"])
_scalars = st.sampled_from(
    ["0", "1.50", "-2e-3", "true", "false", "null", '"1.0"', '""']
) | st.builds(
    json.dumps, st.text('as{}[]:,"\\\n1. é😀 ', max_size=5), ensure_ascii=st.booleans()
)


def _objects(values):
    members = st.lists(
        st.tuples(st.sampled_from(["a", "b", "roi", "roi", "h", "w", "A", ""]), values),
        max_size=4,
    )
    return st.builds(
        lambda pairs, ws: "{" + f",{ws}".join(f'"{k}":{ws}{v}' for k, v in pairs) + "}",
        members,
        _whitespace,
    )


def _containers(values):
    return _objects(values) | st.lists(values, max_size=3).map(
        lambda items: f"[{', '.join(items)}]"
    )


@st.composite
def _payloads(draw):
    text = draw(_objects(st.recursive(_scalars, _containers, max_leaves=5)))
    if draw(st.integers(0, 3)) == 0:
        position = draw(st.integers(0, len(text)))
        text = (
            text[:position]
            + draw(st.text('{}[]",:0\\', max_size=1))
            + text[position + 1 :]
        )
    return text


def _iter_key_types(value, prefix=""):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        tuple: "number",
        bool: "boolean",
        type(None): "null",
    }
    for key, child in value.items() if isinstance(value, dict) else ():
        yield prefix + key, type_names[type(child)]
        if not prefix:
            yield from _iter_key_types(child, f"{key}.")


def assert_matches_python_parser(spark, payloads):
    df = create_df(spark, [(text,) for text in set(payloads)], "msg string")
    parsed_df = with_fields(
        df, {f"field{n}": path for n, path in enumerate(JSON_PATHS)}
    )
    for text, *fields, is_invalid in collect_rows(
        parsed_df.withColumn("invalid", is_invalid_json())
    ):
        assert is_invalid != brute_force.is_json(text), text
        for path, actual in zip(JSON_PATHS, fields):
            expected = brute_force.field(text, path)
            assert (
                brute_force.parse_strict_json(actual)
                if isinstance(expected, dict | list)
                else actual
            ) == expected, (text, path)

    keys_df = explode_keys(
        df.withColumn("shape", normalize_payload_values()), "shape"
    ).drop("shape")
    valid_payloads = filter(brute_force.is_json, set(payloads))
    assert_same_rows(
        keys_df,
        {
            (text, *key)
            for text in valid_payloads
            for key in _iter_key_types(brute_force.parse_strict_json(text))
        },
    )


def test_edge_case_payloads(spark):
    assert_matches_python_parser(spark, EDGE_CASE_PAYLOADS)


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(_payloads(), min_size=30, max_size=40))
def test_generated_payloads(spark, payloads):
    assert_matches_python_parser(spark, payloads)


def test_null_payload_is_valid_and_has_no_fields(spark):
    df = create_df(spark, [(None,), ("[]",), ("{",), ('{ "a": 1 }',)], "msg string")
    valid_df = with_fields(df, {"a": "a"}, drop_invalid=True)
    assert collect_rows(valid_df) == [(None, None), ("[]", None), ('{ "a": 1 }', "1")]


@pytest.mark.parametrize("layout", ['{"a": %s}', '{ "a" : %s }'])
def test_as_json_fields_preserve_type_and_number_format(spark, layout):
    values = [
        '"text"',
        '"[1]"',
        '"q\\""',
        '""',
        "1.50",
        "true",
        '{"x":[1e999,"2"]}',
        '{"x":{"y":{"z":0.10}}}',
    ]
    df = create_df(
        spark, [(layout % value,) for value in [*values, "null"]], "msg string"
    )
    assert [
        row[1] for row in collect_rows(with_fields(df, {"a": "a"}, as_json=["a"]))
    ] == [*values, None]


def test_with_fields_rejects_parent_and_child_paths_in_one_call(spark):
    with pytest.raises(ValueError, match="separate calls"):
        with_fields(create_df(spark, [], "msg string"), {"roi": "roi", "h": "roi.h"})


def test_number_parsing_follows_json_grammar(spark):
    expected = [
        ("1.50", 1.5, None),
        ("-12", -12.0, -12),
        ("007", None, 7),
        ("1e3", 1000.0, None),
        ("1234567890", 1234567890.0, None),
        *(
            (text, None, None)
            for text in ("1e999", "nan", "Infinity", " 1", "1\n", "1d", "0x1", "", None)
        ),
    ]
    df = create_df(spark, [row[:1] for row in expected], "text string")
    assert (
        collect_rows(
            df.select(
                "text", number("text").alias("a"), parse_small_int("text").alias("b")
            )
        )
        == expected
    )


def test_explode_numbers_discovers_numeric_fields(spark):
    payloads = [
        '{"a": 1.5, "b": "2", "c": true, "d": "nan", "e": [3], "f": {"g": -4, "h": {"i": 5}}}',
        "7",
        "{",
        None,
    ]
    numbers_df = explode_numbers(
        create_df(spark, [(text,) for text in payloads], "msg string")
    ).drop("msg")
    assert_same_rows(numbers_df, [("a", 1.5), ("b", 2.0), ("f.g", -4.0)])
