"""Validate and split raw JSON text of any depth and size.

Spark's parser limits nesting depth, number length and document size, and it reads some numbers as doubles.
These functions avoid those limitations, so one unusual record cannot invalidate the enclosing document.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    btrim,
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

# JSON tokens (RFC 8259). The closing quote is optional so that a malformed string is scanned only once.
_STRICT_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+("?)'
_STRICT_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"

# These patterns assume well-formed JSON. A regex can only match a fixed nesting depth;
# deeper values fall back to bracket counting.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FLAT = rf'[^"\[\]{{}}]++|{_STRING}'
_PATTERN_LEVELS = 6
_NESTED = (
    "|".join([rf"[\[{{](?:{_FLAT}"] * _PATTERN_LEVELS) + r")*+[\]}]" * _PATTERN_LEVELS
)
_PART = rf'(?:[^"\[\]{{}},\s]++|{_STRING}|{_NESTED}|\s++(?![,\]}}]))++'
# Safe as a delimiter because it never appears unescaped in well-formed JSON.
_SPLIT_MARKER = "\x00"


def is_well_formed(text: Column) -> Column:
    """Check whether the text is a single valid JSON value.

    The text is reduced to structural tokens: a scalar becomes 0, an array [0,0] and an object {"0,"0}. A regex then
    validates the token order. Brackets are matched on a stack, with each comma closing and reopening its container.
    """
    tokens = regexp_replace(
        regexp_replace(text, _STRICT_STRING, "s$1"), _STRICT_SCALAR, "0"
    )
    tokens = regexp_replace(tokens, r"[ \t\r\n]++", "")
    tokens = _apply_replacements(
        tokens, {'{s":': '{"', ',s":': ',"', 's"': "0", "{}": "0", "[]": "0"}
    )
    has_valid_order = tokens.rlike(r'\A(?:(?:\[|\{")*+0[\]}]*+(?:,"?+(?!\z)|\z))++\z')
    brackets = _apply_replacements(
        tokens, {',"': "}{", ",": "][", '"': "", "0": "", "{}": "", "[]": ""}
    )

    def update_stack(stack: Column, bracket: Column) -> Column:
        is_matching_pair = concat(left(stack, lit(1)), bracket).isin("[]", "{}")
        return when(is_matching_pair, substr(stack, lit(2))).otherwise(
            concat(bracket, stack)
        )

    return has_valid_order & (
        aggregate(split(brackets, ""), lit(""), update_stack) == ""
    )


def is_object_text(text: Column) -> Column:
    return text.rlike(r"\A\s*+\{")


def extract_raw_elements(text: Column) -> Column:
    """Return the raw text of each element of a well-formed JSON array, or null for non-arrays."""
    return when(text.rlike(r"\A\s*+\["), _split_top_level(text))


def extract_raw_field(text: Column, name: str) -> Column:
    """Return the raw text of the last value for ``name`` in a well-formed JSON object, or null if there is none."""
    key_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name
    )
    matches = F.filter(
        _split_top_level(text), lambda member: member.rlike(rf'\A"{key_pattern}"')
    )
    value = regexp_extract(
        try_element_at(matches, lit(-1)), rf"(?s)\A{_STRING}\s*+:\s*+(.*+)", 1
    )
    return when(is_object_text(text), value)


def has_inexact_number(text: Column) -> Column:
    """Check whether a field may hold a number that Spark parses as a double (an exponent or over 38 digits)."""
    return text.rlike(r":\s*+-?(?:[\d.]++[eE]|[\d.]{39})")


def with_quoted_numbers(text: Column) -> Column:
    """Wrap every number in well-formed JSON in quotes, preserving its exact text."""
    return regexp_replace(
        text, rf'\G((?:[^"\d-]++|{_STRING})*+)([\d-][\d.eE+-]*+)', '$1"$2"'
    )


def _split_top_level(container: Column) -> Column:
    """Split a JSON array or object on its top-level commas."""
    # The last alternative matches the closing bracket, so a trailing '' means the regex consumed the whole input.
    pattern = rf"\G(?:(?:\A\s*+[\[{{]|,)\s*+({_PART})\s*+|[\]}}]\s*+\z)"
    matches = array(regexp_extract_all(container, lit(pattern), 1))
    complete_matches = F.filter(
        matches, lambda parts: try_element_at(parts, lit(-1)) == ""
    )
    return array_remove(
        coalesce(get(complete_matches, 0), _split_by_depth(container)), ""
    )


def _split_by_depth(container: Column) -> Column:
    body = regexp_replace(container, r"\A\s*+[\[{]|[\]}]\s*+\z", "")
    tokens = regexp_extract_all(
        body, lit(rf"(?:{_FLAT}|{_NESTED})++|[\[{{]++|[\]}}]++"), 0
    )
    comma_regex = rf'\G((?:[^"\[{{,]++|{_STRING}|{_NESTED})*+),'

    def make_state(depth: Column, text: Column) -> Column:
        return struct(depth.alias("depth"), text.alias("text"))

    def consume_token(acc: Column, token: Column) -> Column:
        depth_sign = (
            when(token.rlike(r"\A[\[{]++\z"), 1)
            .when(token.rlike(r"\A[\]}]"), -1)
            .otherwise(0)
        )
        marked = when(
            acc["depth"] == 0, regexp_replace(token, comma_regex, f"$1{_SPLIT_MARKER}")
        ).otherwise(token)
        return make_state(
            acc["depth"] + depth_sign * length(token), concat(acc["text"], marked)
        )

    marked = aggregate(tokens, make_state(lit(0), lit("")), consume_token)["text"]
    return transform(
        split(marked, _SPLIT_MARKER), lambda part: btrim(part, lit(" \t\r\n"))
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
