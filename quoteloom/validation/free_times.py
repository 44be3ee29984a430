"""Parsing of free-form timestamps, such as 'Sun, March 9th, 2025 at 3pm CET'.

The input is a date, a time of day with an optional time zone, or both. It is normalized step by step to a canonical
format. Any unrecognized token, such as an extra word or an unknown time zone, makes the whole string unparseable.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    find_in_set,
    format_string,
    from_json,
    get,
    last_day,
    least,
    left,
    length,
    lit,
    lower,
    nullifzero,
    pmod,
    regexp_replace,
    rpad,
    split,
    timestamp_micros,
    trim,
    try_element_at,
    unix_date,
    when,
)

from quoteloom.functions.text import strip
from quoteloom.operators.parsing import with_pushdown_barrier

MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

# UTC offsets for the RFC 2822 time zone names and other common, unambiguous abbreviations.
TIMEZONE_OFFSET_HOURS = {
    **{"z": 0, "ut": 0, "utc": 0, "gmt": 0},
    **{
        "est": -5,
        "edt": -4,
        "cst": -6,
        "cdt": -5,
        "mst": -7,
        "mdt": -6,
        "pst": -8,
        "pdt": -7,
    },
    **{"wet": 0, "west": 1, "cet": 1, "cest": 2, "eet": 2, "eest": 3, "msk": 3},
    **{
        "hkt": 8,
        "sgt": 8,
        "jst": 9,
        "kst": 9,
        "aest": 10,
        "aedt": 11,
        "nzst": 12,
        "nzdt": 13,
    },
}


def _full_or_abbreviated_pattern(names: list[str]) -> str:
    return "|".join([*names, *(name[:3] for name in names)])


_MONTH_PATTERN = rf"({_full_or_abbreviated_pattern(MONTHS)}|sept)\.?"
_DAY_OR_MONTH_PATTERN = r"(\d\d?)"
_UNAMBIGUOUS_DAY_PATTERN = r"(1[3-9]|[23]\d)"
_YEAR_PATTERN = r"(\d{4}|\d\d)"

# Capture groups: hour, minute, second, fraction, AM/PM, time zone name, and UTC offset sign, hours and minutes.
_TIME_PATTERN = (
    r"(?:(?<![^ ,])(?:at )?|(?<=\d)t)(\d\d?)(?=:| ?[ap]\.?m\b)(?::([0-5]\d)(?::([0-5]\d)(?:[.,](\d+))?)?)?"
    rf"(?: ?([ap])\.?m\b\.?)?(?: ?({'|'.join(TIMEZONE_OFFSET_HOURS)})\b| ?([+-])([01]\d|2[0-3]):?([0-5]\d)?)?(?![^ ,])"
)
_TIME_PARTS = (
    "hour",
    "minute",
    "second",
    "fraction",
    "half",
    "zone",
    "sign",
    "offset_hours",
    "offset_minutes",
)
_FILLER_PATTERN = rf"\b(?:{_full_or_abbreviated_pattern(WEEKDAYS)}|of|on|the)\b\.?|(?<=\d)(?:st|nd|rd|th)\b|,"

# Date patterns mapped to their year|month|day replacements. The first match takes precedence.
_DATE_PATTERNS = {
    rf"(\d{{4}})[-/.]{_DAY_OR_MONTH_PATTERN}(?:[-/.]{_DAY_OR_MONTH_PATTERN})?": "$1|$2|$3",
    r"(\d{4})(\d\d)(\d\d)": "$1|$2|$3",
    rf"{_UNAMBIGUOUS_DAY_PATTERN}[-/.]{_DAY_OR_MONTH_PATTERN}[-/.]{_YEAR_PATTERN}": "$3|$2|$1",
    rf"{_DAY_OR_MONTH_PATTERN}[-/.]{_DAY_OR_MONTH_PATTERN}[-/.]{_YEAR_PATTERN}": "$3|$1|$2",
    rf"(\d{{4}})[-/ ]{_MONTH_PATTERN}(?:[-/ ]{_DAY_OR_MONTH_PATTERN})?": "$1|$2|$3",
    rf"{_DAY_OR_MONTH_PATTERN}\.?[-/ ]?{_MONTH_PATTERN}(?:[-/ ]?{_YEAR_PATTERN})?": "$3|$2|$1",
    rf"{_MONTH_PATTERN}(?:[-/ ]{_DAY_OR_MONTH_PATTERN})?(?:[-/ ]{_YEAR_PATTERN})?": "$3|$1|$2",
    "": "||",
}


def with_free_form_timestamp(
    df: DataFrame, output_column: str, text: Column, reference_date: Column
) -> DataFrame:
    """Add the timestamp parsed from ``text``, or null if parsing fails. The time zone defaults to UTC.

    Missing date parts are taken from ``reference_date``, and a missing time defaults to midnight. Ambiguous numeric
    dates are month-first, two-digit years resolve to within 50 years of ``reference_date``, and weekdays are ignored.
    """
    normalized_text = strip(regexp_replace(lower(text), r"\p{IsWhite_Space}++", " "))
    normalized_df = with_pushdown_barrier(
        df,
        "_tidy",
        regexp_replace(normalized_text, r"(?<=\d{8})t(\d\d)(\d\d)(\d\d)", "t$1:$2:$3"),
    )

    group_refs = "|".join(f"${index}" for index in range(1, len(_TIME_PARTS) + 1))
    time_text = regexp_replace(
        "_tidy", rf"(?s)\A(?:.*?{_TIME_PATTERN})?.*+\z", group_refs
    )
    text_without_time = regexp_replace(
        "_tidy", f"(?s){_TIME_PATTERN}(?<rest>.*)", "${rest}"
    )
    date_text = trim(
        regexp_replace(text_without_time, f"(?:{_FILLER_PATTERN}| )++", " ")
    )
    for pattern, replacement in _DATE_PATTERNS.items():
        date_text = regexp_replace(date_text, rf"\A{pattern}\z", f"D|{replacement}")
    parts_df = with_pushdown_barrier(
        with_pushdown_barrier(normalized_df, "_clock", split(time_text, r"\|")),
        "_date",
        split(date_text, r"\|"),
    )

    # The input is lowercased, so the uppercase "D" marker can only come from a matched date pattern.
    is_parseable = (col("_tidy").rlike(r"\d") | (get("_date", 2) != "")) & (
        get("_date", 0) == "D"
    )
    epoch_micros = (
        unix_date(_build_date(reference_date)).cast("long") * 86_400_000_000
        + _micros_since_utc_midnight()
    )
    return with_pushdown_barrier(
        parts_df, output_column, when(is_parseable, timestamp_micros(epoch_micros))
    ).drop("_tidy", "_clock", "_date")


def _build_date(reference_date: Column) -> Column:
    year_text, month_text, day_text = (get("_date", index) for index in (1, 2, 3))
    reference_year = F.year(reference_date)
    parsed_year = year_text.try_cast("int")
    nearest_year = (
        reference_year - 50 + pmod(parsed_year - reference_year + 50, lit(100))
    )
    year = when(length(year_text) == 2, nearest_year).otherwise(
        coalesce(parsed_year, reference_year)
    )
    month_from_name = find_in_set(
        left(month_text, lit(3)), lit(",".join(name[:3] for name in MONTHS))
    )
    month = coalesce(
        month_text.try_cast("int"), nullifzero(month_from_name), F.month(reference_date)
    )

    month_start = when(year > 0, format_string("%04d-%d-1", year, month)).try_cast(
        "date"
    )
    days_in_month = F.day(last_day(month_start))
    day = coalesce(
        day_text.try_cast("int"), least(F.day(reference_date), days_in_month)
    )
    return when(day.between(1, days_in_month), date_add(month_start, day - 1))


def _micros_since_utc_midnight() -> Column:
    parts = {name: get("_clock", index) for index, name in enumerate(_TIME_PARTS)}

    def get_numeric_part(name: str) -> Column:
        return coalesce(parts[name].try_cast("long"), lit(0))

    parsed_hour = get_numeric_part("hour")
    am_pm = parts["half"]
    hour = when((am_pm == "") & (parsed_hour < 24), parsed_hour).when(
        (am_pm != "") & (parsed_hour <= 12),
        parsed_hour % 12 + (am_pm == "p").cast("int") * 12,
    )
    zone_offsets = from_json(lit(json.dumps(TIMEZONE_OFFSET_HOURS)), "map<string,int>")
    offset_minutes = (
        get_numeric_part("offset_hours") * 60 + get_numeric_part("offset_minutes")
    ) * when(parts["sign"] == "-", -1).otherwise(1)
    utc_minutes = (
        hour * 60
        + get_numeric_part("minute")
        - coalesce(try_element_at(zone_offsets, parts["zone"]) * 60, offset_minutes)
    )
    return (utc_minutes * 60 + get_numeric_part("second")) * 1_000_000 + rpad(
        parts["fraction"], 6, "0"
    ).cast("long")
