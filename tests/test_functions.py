"""Reading dirty text. The corrupted values are made up for the tests."""

import csv
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, parse_json, unix_micros

from tests.support.builders import create_df
from tillworks.functions import dates, json_text, numbers, text
from tillworks.sources.json_lines import parse_lines


@pytest.fixture
def apply(spark):
    """Evaluate a column expression on input strings and return an {input: result} dict."""

    def evaluate(expression, inputs):
        df = create_df(spark, [(value,) for value in inputs], "text string")
        return dict(df.select("text", expression(F.col("text"))).collect())

    return evaluate


def test_pattern_must_match_entire_string(apply):
    expected = {"12": True, "12\n": False, " 12": False, None: None}
    assert apply(lambda col: text.matches(col, numbers.DIGITS), expected) == expected


def test_to_day_parses_only_valid_dates_in_exact_format(apply):
    expected = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    expected |= dict.fromkeys(
        ["2026-02-29", "2026-9-1", "2026-09-01 10:00:00", "0000-01-01", ""]
    )
    assert apply(dates.to_day, expected) == expected


def test_to_day_validates_and_drops_time_component(apply):
    expected = {"2026-09-01 23:59:59": date(2026, 9, 1), "2026-09-01 25:00:00": None}
    assert (
        apply(lambda col: dates.to_day(col, dates.DATE_OPTIONAL_TIME_PATTERN), expected)
        == expected
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/St_Johns"])
def test_iso_timestamp_parsing_matches_python(apply, configure, session_zone):
    configure({"spark.sql.session.timeZone": session_zone})
    times = ["02:30", "00:00:00", "23:59:59.9", "10:00:00.000000", "10:00:01.12345678"]
    offsets = ["", "Z", "+05:30", "-00:45", "-00:00", "+23:59"]
    days = ["2026-03-08", "1969-12-31"]
    timestamps = days + [
        f"{day}T{time}{offset}" for day in days for time in times for offset in offsets
    ]
    parsed = {ts: datetime.fromisoformat(ts) for ts in timestamps}
    instants = {ts: dt.replace(tzinfo=dt.tzinfo or UTC) for ts, dt in parsed.items()}

    def apply_to_instants(expression):
        return apply(lambda col: expression(dates.to_instant(col)), timestamps)

    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    utc_instants = {ts: dt.astimezone(UTC) for ts, dt in instants.items()}
    assert apply(dates.standard_iso_time, timestamps) == {
        ts: dt.isoformat() for ts, dt in parsed.items()
    }
    assert apply_to_instants(unix_micros) == {
        ts: (dt - epoch) // microsecond for ts, dt in utc_instants.items()
    }
    assert apply_to_instants(dates.utc_day) == {
        ts: dt.date() for ts, dt in utc_instants.items()
    }
    assert apply_to_instants(dates.utc_iso_time) == {
        ts: dt.isoformat() for ts, dt in utc_instants.items()
    }


def test_to_instant_rejects_formats_spark_parses_leniently(apply):
    invalid_timestamps = [
        "2031",
        "10:00:00",
        "2026-10-03 10:00",
        "2026-10-03T10",
        " 2026-10-03",
        "now",
    ]
    assert apply(dates.to_instant, invalid_timestamps) == dict.fromkeys(
        invalid_timestamps
    )


def test_to_double_parses_only_decimal_notation(apply):
    expected = {"1e3": 1000.0, "+5": 5.0, ".5": 0.5, " 2.50 ": 2.5}
    expected |= dict.fromkeys(["5d", "0x1p3", "NaN", "\t5", "1,000"])
    assert apply(numbers.to_double, expected) == expected


def test_exact_amount_preserves_digits_beyond_double_precision(apply):
    expected = {
        "12345678901234567.891": Decimal("12345678901234567.891"),
        "0.0000005": Decimal("0.000001"),
        "1e-999999999": Decimal(0),
    }
    actual = apply(
        lambda amount: numbers.exact_amount(amount, numbers.to_double(amount)), expected
    )
    assert actual == expected


def test_parse_lines_requires_exactly_one_valid_json_object(spark):
    valid_lines = ["{}", ' {"a": [1, {"a": null}]}\t']
    invalid_lines = [
        '{"a": 1}{"a": 2}',
        '{"a": 1}]',
        '{"a": 1},2',
        '{"a": NaN}',
        '{"a": 1, "a": 1}',
    ]
    invalid_lines += ["{'a': 1}", '{"a": 1,}', '{"a": 01}', "[{}]", "null", '{"a": ']
    lines_df = create_df(
        spark,
        [(line,) for line in [*valid_lines, *invalid_lines, "", " \t"]],
        "payload string",
    )
    actual = dict(parse_lines(lines_df).select("payload", isnotnull("event")).collect())
    assert actual == dict.fromkeys(valid_lines, True) | dict.fromkeys(
        invalid_lines, False
    )


def test_get_field_as_string_preserves_json_representation(apply):
    expected = {
        '{"a": "x"}': "x",
        '{"a": 2}': "2",
        '{"a": 2.0}': "2.0",
        '{"a": [1]}': "[1]",
    }
    expected |= {'{"a": null}': None, '{"A": 1}': None}
    for number in ("1.50", "1.5", "1E+2", "-0", "1e400", "1" * 40, "1" * 39 + "2"):
        expected[f'{{"b": {{"a": 7.0}}, "c": "\\"a\\": 8", "a": {number}}}'] = number
    actual = apply(
        lambda line: json_text.get_field_as_string(line, parse_json(line), "a"),
        expected,
    )
    assert actual == expected


def test_json_type_recognizes_numbers_beyond_double_range(apply):
    expected = {
        "1e400": "number",
        '"Infinity"': "string",
        "null": "null",
        "[1]": "array",
    }
    assert apply(lambda col: json_text.json_type(parse_json(col)), expected) == expected


def test_set_json_fields_preserves_other_fields(apply):
    record = {
        "kept": None,
        "nested": {"a": [1.5, None, "\u00e9\n"]},
        "": True,
        "note": "old",
    }

    def update_note(line):
        return json_text.set_json_fields(line, parse_json(line), {"note": lit("new")})

    extreme_numbers_json = (
        f'{{"a": 1e400, "b": [-{"1" * 40}, "2e5"], "c": 0.{"3" * 50}, "note": 1E2}}'
    )
    for line, updated_line in apply(
        update_note, [json.dumps(record), extreme_numbers_json]
    ).items():
        expected = json.loads(line, parse_float=Decimal) | {"note": "new"}
        assert json.loads(updated_line, parse_float=Decimal) == expected
