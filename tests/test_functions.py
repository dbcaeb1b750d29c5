"""Tests for type conversions, JSON parsing and keyword rules, using hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from socialmart.functions import cells
from socialmart.functions.json_fields import first_non_empty
from socialmart.functions.literals import sql_text
from socialmart.operators.classify import classify, filter_by_label
from socialmart.plans import vocabulary
from socialmart.sources.json_objects import parse_objects
from tests.support import make_df, collect_records, values


def evaluate(spark, data_type, function, inputs) -> list:
    df = make_df(spark, f"position INT, cell {data_type}", enumerate(inputs))
    return [value for _, value in values(df.select("position", function("cell")))]


def check(spark, data_type, function, cases):
    assert evaluate(spark, data_type, function, [cell for cell, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_as_id_preserves_precision_and_rejects_invalid_values(spark):
    valid = [
        ("7000000000000000001", 7000000000000000001),
        ("007", 7),
        (str(2**63 - 1), 2**63 - 1),
    ]
    invalid = [str(2**63), "7.00000E+18", "-1", "+1", " 1", "1\n", "'1", "١", "", None]
    check(spark, "STRING", cells.as_id, valid + [(cell, None) for cell in invalid])


def test_as_count_floors_and_rejects_values_outside_bigint_range(spark):
    valid = [(3.9, 3), (-0.5, -1), (-(2.0**63), -(2**63))]
    invalid = [2.0**63, float("nan"), float("inf"), float("-inf"), None]
    check(spark, "DOUBLE", cells.as_count, valid + [(cell, None) for cell in invalid])


def test_text_as_count_floors_without_precision_loss(spark):
    valid = [
        ("12.0", 12),
        ("\t7 \n", 7),
        ("-1.5", -2),
        ("-0.01", -1),
        ("-3.000", -3),
        ("0.99999999999999999999999", 0),
        ("9007199254740993", 9007199254740993),
    ]
    invalid = [
        "1.2K",
        "n/a",
        "1.",
        ".5",
        "+1",
        "1e3",
        " 7",
        f"{-(2**63)}.5",
        "9" * 20,
        "",
    ]
    check(
        spark, "STRING", cells.text_as_count, valid + [(cell, None) for cell in invalid]
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_utc_regardless_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    # This time falls in New York's daylight saving gap.
    expected = datetime(2026, 3, 8, 2, 30, 9)
    valid = [
        "2026-03-08T02:30:09.999Z",
        "2026-03-08 02:30:09",
        "2026-03-08T02:30:09+05:00",
    ]
    invalid = [
        "2026-03-08",
        "1772978709",
        "2026-02-30T10:00:00",
        "2026-03-08T24:00:00",
        "",
        None,
    ]
    invalid += ["2026-03-08T23:59:60", "0000-01-01T00:00:00"]
    cases = [(cell, expected) for cell in valid] + [(cell, None) for cell in invalid]
    check(spark, "STRING", cells.as_time, cases)

    df = make_df(spark, "cell STRING", [(valid[0],)]).select(
        cells.as_time("cell").alias("time")
    )
    formatted_df = df.select(
        cells.to_utc_date("time"), cells.format_utc_timestamp("time")
    )
    assert values(formatted_df) == [(date(2026, 3, 8), "2026-03-08 02:30:09")]


def test_as_date_key_requires_only_valid_date_prefix(spark):
    valid = [("2026-03-08", 20260308), ("2028-02-29 sometime", 20280229)]
    invalid = ["2026-02-29", "2026-13-40", "2026-3-8", " 2026-03-08", "today", None]
    check(
        spark, "STRING", cells.as_date_key, valid + [(cell, None) for cell in invalid]
    )


def test_sql_text_round_trips_special_characters(spark):
    texts = [
        "it's",
        "\\",
        "\\'",
        "100\\%",
        "a\nb",
        "${env:HOME}",
        "\\u0041",
        "😍",
        '"',
        "--",
        "/*",
    ]
    [row] = (
        spark.range(1)
        .select(F.expr(f"array({', '.join(map(sql_text, texts))})"))
        .collect()
    )
    assert row[0] == texts


def test_parse_objects_requires_single_well_formed_object(spark):
    # The malformed inputs are synthetic.
    valid = [
        "{}",
        ' {"n": 1} ',
        '{"n": "wrong type"}',
        '{"n": 1, "n": 2}',
        '{"o": [1]}',
    ]
    invalid = [
        "",
        "null",
        "5",
        "[]",
        '[{"n": 1}]',
        "<html>",
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}}',
        '{"n": 1}{"n": 2}',
        "{'n': 1}",
        '{"n": NaN}',
        '{"n": 1,}',
        '{"o": {"a": 1,}, "n": 1}',
        '{"n": 1}, "m": 2',
        '{"n": 1}, "o": {}',
        '{"n": 1}, {"n": 2}',
        '{"n": 1}, 5',
        "{}, null",
        '{"postId":"7","url":"u"}],"images":["a"',
        '{"postId":"8"}],"_closed":true}<html>',
        '{"n": 1}],"_values":[{"n": 2}',
        '{"n": 1}]}',
        '{"n": "x"}],"o":[1',
    ]
    df = make_df(spark, "body STRING", [(text,) for text in valid + invalid])
    parsed_df = parse_objects(df, "body", "n BIGINT, o STRUCT<a STRING>")
    assert values(parsed_df.filter("readable"), "body") == sorted(
        (text,) for text in valid
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    df = make_df(
        spark, "body STRING", [('{"n": "1", "tags": {"a": 1}, "N": 5, "last": "ok"}',)]
    )
    parsed_df = parse_objects(df, "body", "n BIGINT, tags ARRAY<STRING>, last STRING")
    assert values(parsed_df.select("item.*")) == [(None, None, "ok")]


def test_first_non_empty_distinguishes_string_zero_from_numeric_zero(spark):
    cases = {
        '"0"': "0",
        "0": "next",
        '""': "next",
        "null": "next",
        "[]": "next",
        '" "': " ",
    }
    cases |= dict.fromkeys(["-0", "0.00", "-0.0", "0e0", "{ }"], "next")
    cases["7000000000000000001"] = "7000000000000000001"
    payloads = [(a, f'{{"inner": {{"a": "0"}}, "a": {a}, "b": "next"}}') for a in cases]
    df = make_df(spark, "a STRING, payload STRING", payloads)
    parsed_df = parse_objects(df, "payload", "a STRING, b STRING")
    assert dict(values(parsed_df.select("a", first_non_empty("a", "b")))) == cases


@pytest.mark.parametrize(
    "rules",
    [
        vocabulary.STAR_CAMPAIGNS,
        vocabulary.STAR_INTENTS,
        vocabulary.FACEBOOK_CAMPAIGNS,
        vocabulary.INSTAGRAM_CAMPAIGNS,
        vocabulary.EXPLORATION_INTENTS,
    ],
)
def test_classify_uses_first_matching_rule_for_every_keyword_pair(spark, rules):
    texts = [f"x{a} {b}".lower() for a, _ in rules.keywords for b, _ in rules.keywords]
    df = make_df(spark, "text STRING", [(text,) for text in [*texts, "", None]])
    for row in collect_records(classify(df, "text", label=rules)):
        text = (row["text"] or "").upper()
        matching_labels = (
            label for keyword, label in rules.keywords if keyword in text
        )
        assert row["label"] == next(matching_labels, rules.default), row


def test_whole_word_matching_ignores_substrings(spark):
    df = make_df(
        spark, "text STRING", [("chocolate",), ("so late!",), ("admin",), ("how much",)]
    )
    rules = vocabulary.STAR_INTENTS
    assert values(filter_by_label(df, "text", rules, vocabulary.COMPLAINT)) == [
        ("chocolate",),
        ("so late!",),
    ]
    whole_word_df = classify(df, "text", whole_word=True, intent=rules)
    assert values(whole_word_df.filter(f"intent <> '{rules.default}'"), "text") == [
        ("so late!",)
    ]
