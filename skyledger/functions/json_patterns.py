"""Regular expressions for typical serialized JSON: shallow nesting, with spaces only after colons and commas.

Every match is valid JSON. Quantifiers are possessive, so matching runs in linear time without growing the stack.
"""

import re
from collections.abc import Mapping

# RFC 8259 patterns for string contents without escapes, arbitrary string contents, and numbers.
UNESCAPED = r'[^"\\\x00-\x1f]*'
CHARACTERS = rf'{UNESCAPED}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){UNESCAPED})*+'
NUMBER = r"-?(?!0\d)\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"

SCALAR = f'{NUMBER}|"{CHARACTERS}"|true|false|null'
UNESCAPED_SCALAR = f'{NUMBER}|"{UNESCAPED}"|true|false|null'

MAX_DEPTH = 2


def _object_pattern(member: str) -> str:
    """Build an object pattern. ``member`` matches a key-value pair, starting after the key's opening quote."""
    return rf'\{{(?:"(?:{member})(?:, *(?=")|(?=\}})))*+\}}'


def _array_pattern(element: str) -> str:
    return rf"\[(?:{element}(?:, *+(?!\])|(?=\])))*+\]"


def build_value_pattern(depth: int = MAX_DEPTH) -> str:
    """Build a pattern for a JSON value with at most ``depth`` levels of objects and arrays."""
    if depth == 0:
        return f"(?:{SCALAR})"
    inner = build_value_pattern(depth - 1)
    member = f'{UNESCAPED}": *{inner}'
    return f"(?:{SCALAR}|{_object_pattern(member)}|{_array_pattern(inner)})"


def build_fields_pattern(
    field_patterns: Mapping[str, str], depth: int = MAX_DEPTH
) -> str:
    """Build an object pattern in which each dotted path in ``field_patterns``, if present, must match its pattern.

    Capture groups retain their last match, so duplicate keys resolve to the last value. Objects with a
    duplicate parent key are not matched, because they could leave a stale capture.
    """
    members = {}
    for path, pattern in field_patterns.items():
        key, separator, _ = path.partition(".")
        escaped_key = re.escape(key)
        if separator:
            child_patterns = {
                field.partition(".")[2]: field_patterns[field]
                for field in field_patterns
                if field.startswith(f"{key}.")
            }
            pattern = f'(?!(?s:.*)"{escaped_key}"){build_fields_pattern(child_patterns, max(depth - 1, 1))}'
        members[escaped_key] = f'{escaped_key}": *{pattern}'
    other_members = (
        f'(?!(?:{"|".join(members)})"){UNESCAPED}": *{build_value_pattern(depth - 1)}'
    )
    return _object_pattern("|".join([*members.values(), other_members]))
