"""Tests for column functions against plain Python reference implementations."""

import json
from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql.functions import col, isnotnull

from quoteloom.functions.json_text import (
    extract_raw_elements,
    is_well_formed,
    extract_raw_field,
)
from quoteloom.functions.numbers import divide_half_even
from quoteloom.functions.similarity import count_matching_characters
from quoteloom.functions.text import canonical_symbol
from quoteloom.functions.times import (
    timestamp_literal,
    iso_text,
    utc_day,
    whole_seconds_between,
)
from quoteloom.operators.parsing import with_parsed_json
from tests.support import model
from tests.support.tables import at


def test_count_matching_characters_matches_difflib(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("abc_é\U0001f4c8", k=rng.randrange(1, 14)))
        for _ in range(4000)
    ]
    pairs = list(zip(texts[::2], texts[1::2]))
    pairs += [
        ("tide", "diet"),
        ("diet", "tide"),
        ("", "a"),
        ("a", ""),
        ("ab" * 150, "ba" * 140),
    ]
    scored_df = spark.createDataFrame(pairs, "a string, b string").select(
        "*", count_matching_characters(col("a"), col("b"))
    )
    for left, right, match_count in scored_df.collect():
        assert Fraction(2 * match_count, len(left) + len(right)) == model.similarity(
            left, right
        ), (left, right)


def test_divide_half_even_is_exact_near_ties(spark):
    pairs = [
        (Decimal(numerator) / 100, denominator)
        for numerator in range(-60, 61)
        for denominator in (1, 2, 3, 4, 8)
    ]
    pairs += [
        (Decimal("125000000000.01"), 10**12),
        (Decimal("134999999999.99"), 10**12),
    ]
    df = spark.createDataFrame(pairs, "n decimal(20,2), d long")
    for numerator, denominator, quotient in df.select(
        "*", divide_half_even(col("n"), col("d"), 2)
    ).collect():
        assert quotient == model.round_half_even(Fraction(numerator) / denominator, 2)


def test_canonical_symbol_trims_only_unicode_whitespace(spark):
    expected_by_symbol = {
        "\u00a0\tbtc\u3000\n": "BTC",
        " a b ": "A B",
        "\u200bx": "\u200bX",
        "straße": "STRASSE",
        " ": "",
    }
    df = spark.createDataFrame(
        [(symbol,) for symbol in expected_by_symbol], "symbol string"
    )
    assert dict(df.select("symbol", canonical_symbol()).collect()) == expected_by_symbol


def test_time_functions_use_utc_and_round_down(spark):
    midnight = timestamp_literal(at("2025-03-09"))
    before_midnight = timestamp_literal(at("2025-03-08T23:59:58.5"))
    columns = [iso_text(before_midnight), utc_day(midnight), utc_day(before_midnight)]
    columns += [
        whole_seconds_between(before_midnight, midnight),
        whole_seconds_between(midnight, before_midnight),
    ]
    assert list(
        spark.range(1).select(*(column.cast("string") for column in columns)).first()
    ) == [
        "2025-03-08T23:59:58.500000+00:00",
        "2025-03-09",
        "2025-03-08",
        "1",
        "-2",
    ]


def extract_array_elements(
    spark, text: str, field_name: str | None = None
) -> list[str] | None:
    array_col = (
        extract_raw_field(col("text"), field_name) if field_name else col("text")
    )
    return (
        spark.createDataFrame([(text,)], "text string")
        .select(extract_raw_elements(array_col))
        .first()[0]
    )


def test_array_elements_are_extracted_verbatim(spark):
    elements = [
        '{"a": 1.50,"b":"],}\\"\\\\"}',
        "1e400",
        "-0.0",
        "null",
        '[ [],{"items":[1]} ]',
        '"\\u00e9"',
    ]
    array_json = "[\n" + " ,".join(elements) + " ]"
    assert extract_array_elements(spark, f" {array_json}") == elements
    assert (
        extract_array_elements(
            spark,
            f'{{"x":{{"items":[0]}}, "y":"items" ,"items" : {array_json},"z":[1,2]}}',
            "items",
        )
        == elements
    )
    assert extract_array_elements(spark, '{"items":5}', "items") is None


def test_array_extraction_handles_deep_nesting_and_escaped_keys(spark):
    elements = [
        "1.2345678901234567891e19",
        "[" * 40 + "1,2" + "]" * 40,
        '{"a,":[0,' * 3000 + '"]"' + ",[]]}" * 3000,
        "{}",
    ]
    assert extract_array_elements(spark, f"[ {' , '.join(elements)} ]") == elements
    assert extract_array_elements(
        spark, f'{{"items":0,"x":{elements[2]},"\\u0069te\\u006Ds":[1,"a"]}}', "items"
    ) == ["1", '"a"']
    assert extract_array_elements(spark, " [ ] ") == []


def test_json_validation_and_parsing_match_strict_reference_parser(spark):
    rng = Random(2)
    fragments = [
        *'[]{},:"\\ \n-.0e1sk\x01',
        '"a"',
        '"b":',
        "true",
        "nul",
        "\\u00e9",
        "\\x",
    ]

    def generate_value(depth: int):
        scalars = [0, -1.5e-9, None, True, 's"\\,:]', "é\n"]
        items = (
            [generate_value(depth - 1) for _ in range(rng.randrange(3))]
            if depth
            else None
        )
        return rng.choice(
            [*scalars, *[items, dict(zip("ab", items))] * 4] if depth else scalars
        )

    def mutate_json(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", *fragments])
            + text[position + rng.randrange(2) :]
        )

    texts = [
        json.dumps(generate_value(4), indent=rng.choice([None, 1])) for _ in range(1500)
    ]
    texts += [
        *map(mutate_json, texts * 4),
        "",
        "1,2",
        "[1]]",
        '{"a":1},"end of document"',
        '{"a":1},0]',
        '[1,"a":2]',
    ]
    parsed_df = with_parsed_json(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    for text, *validity_flags in parsed_df.select(
        "text", is_well_formed(col("text")), isnotnull("document")
    ).collect():
        assert validity_flags == [model.parse(text) is not model.MALFORMED] * 2, text
