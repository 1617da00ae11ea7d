from datetime import date

import pytest
from pyspark.sql import functions as F

from tabforge.functions import dates, numeric, text
from tabforge.functions.columns import col, finite
from tests.support import INF, NAN, table


def evaluate(spark, data_type, values, expression):
    """Evaluate an expression on column ``x`` for each value, preserving input order."""
    df = table(spark, enumerate(values), f"place int, x {data_type}")
    return [value for _, value in sorted(df.select("place", expression).collect())]


def test_parse_date_requires_strict_day_month_year_format(spark):
    cases = {
        "1-2-2019": date(2019, 2, 1),
        "01-02-2019": date(2019, 2, 1),
        "29-02-2024": date(2024, 2, 29),
        "29-02-2023": None,
        "31-4-2020": None,
        "1-2-2019\n": None,
        "1-2-2019 10:00": None,
        "2019-02-01": None,
        "1-2-\N{ARABIC-INDIC DIGIT TWO}019": None,
        None: None,
    }
    assert evaluate(spark, "string", cases, dates.parse_date("x")) == list(
        cases.values()
    )


def test_parse_date_accepts_custom_format(spark):
    parsed = evaluate(
        spark, "string", ["2019/02/01", "soon"], dates.parse_date("x", "yyyy/MM/dd")
    )
    assert parsed == [date(2019, 2, 1), None]


def test_weeks_start_on_monday(spark):
    days = [date(2024, 1, 1), date(2024, 1, 7), None]
    assert evaluate(spark, "date", days, dates.date_parts("x")["weekday"]) == [
        0,
        6,
        None,
    ]


def test_length_counts_code_points(spark):
    titles = ["e\N{COMBINING ACUTE ACCENT}", "\N{GAME DIE}", " a ", "", None]
    assert evaluate(spark, "string", titles, text.text_length("x")) == [
        2,
        1,
        3,
        0,
        None,
    ]


def test_has_digit_matches_unicode_decimal_digits(spark):
    titles = ["a\n2", "\N{DEVANAGARI DIGIT ONE}", "\N{SUPERSCRIPT TWO}", "IV", None]
    assert evaluate(spark, "string", titles, text.has_digit("x")) == [1, 1, 0, 0, 0]


def test_keywords_match_as_literal_substrings(spark):
    genres = [
        "ARPG",
        "Open-World",
        "open\N{NON-BREAKING HYPHEN}world",
        "c++",
        "cc",
        None,
    ]
    flags = evaluate(
        spark,
        "string",
        genres,
        text.any_keyword_flag("x", ["RPG", "open-world", "c++"]),
    )
    assert flags == [1, 1, 0, 1, 0, 0]


def test_keyword_tier_returns_first_matching_tier(spark):
    tier = text.keyword_tier("x", {1: ["rpg"], 2: ["sim"]})
    assert evaluate(spark, "string", ["sim rpg", "Simple", "racer", None], tier) == [
        1,
        2,
        0,
        0,
    ]


@pytest.mark.parametrize("as_expression", [False, True])
def test_finite_replaces_nan_and_infinities_with_null(spark, as_expression):
    column = F.col("x") if as_expression else "x"
    cleaned = evaluate(spark, "double", [NAN, INF, -INF, -1e308], finite(column))
    assert cleaned == [None, None, None, -1e308]


@pytest.mark.parametrize(
    ("curve", "expected"),
    [
        (numeric.relu, [0, 1e6]),
        (numeric.sigmoid, [0, 1]),
        (numeric.tanh, [-1, 1]),
        (numeric.leaky_relu, [-1e5, 1e6]),
        (numeric.elu, [-1, 1e6]),
    ],
)
def test_activations_handle_extreme_values_and_preserve_nulls(spark, curve, expected):
    assert evaluate(spark, "double", [-1e6, 1e6, None], curve("x")) == [*expected, None]


def test_grade_thresholds_are_exclusive(spark):
    grade = numeric.grade_bands("x", {"good": 0.7, "fair": 0.6}, "poor")
    grades = evaluate(spark, "double", [0.71, 0.7, 0.6, NAN, None], grade)
    assert grades == ["good", "fair", "poor", "poor", "poor"]


def test_interactions_do_not_overflow_or_truncate(spark):
    assert evaluate(spark, "int", [2**31 - 1], numeric.interaction("x", "x")) == [
        (2**31 - 1) ** 2
    ]
    assert evaluate(spark, "double", [1.5], numeric.interaction("x", "x")) == [2.25]


def test_row_mean_skips_missing_values(spark):
    mean = numeric.row_mean(["x", F.col("x") * 3, F.lit(None)])
    assert evaluate(spark, "double", [1.0, NAN], mean) == [2.0, None]


@pytest.mark.parametrize(
    "name", ["serial no.", "a`b", "\N{CYRILLIC CAPITAL LETTER ZHE}"]
)
def test_column_names_support_special_characters(spark, name):
    assert spark.range(1).toDF(name).select(col(name), finite(name)).first() == (0, 0.0)
