from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import decode, lit, lpad, unhex

from starmart.functions.dates import to_date_key, in_calendar, date_from_key
from starmart.functions.numbers import (
    is_finite,
    clamped_log1p,
    money_total,
    ratio,
    ratio_or_zero,
)
from starmart.functions.text import WHITE_SPACE, capitalize, clean_text, normalize_text
from tests.shop import create_dataframe


def evaluate_expression(spark, data_type, values, expression):
    df = create_dataframe(spark, f"x {data_type}", [[value] for value in values])
    return [result for (result,) in df.select(expression).collect()]


def test_whitespace_constant_matches_unicode_property(spark):
    code_points_df = spark.range(0x10000).filter("id NOT BETWEEN 55296 AND 57343")
    character = decode(unhex(lpad(F.hex("id"), 4, "0")), "UTF-16BE")
    matches = code_points_df.filter(character.rlike(r"\p{IsWhite_Space}")).collect()
    assert {chr(row.id) for row in matches} == set(WHITE_SPACE)


def test_clean_text_trims_whitespace_and_fills_nulls(spark):
    texts = [
        f"{WHITE_SPACE}a  B{WHITE_SPACE}",
        WHITE_SPACE,
        None,
        "\N{ZERO WIDTH SPACE}a",
    ]
    assert evaluate_expression(spark, "string", texts, clean_text("x")) == [
        "a  B",
        "",
        "None",
        texts[3],
    ]


def test_capitalize_lowercases_everything_after_the_first_letter(spark):
    texts = ["pessoa FISICA", "\xe9", "", None]
    assert evaluate_expression(spark, "string", texts, capitalize("x")) == [
        "Pessoa fisica",
        "\xc9",
        "",
        None,
    ]


def test_normalize_text_changes_only_case_and_whitespace(spark):
    assert evaluate_expression(
        spark, "string", ["NF\xa0 0\t1-\xc1"], normalize_text("x")
    ) == ["nf 0 1-\xe1"]
    assert evaluate_expression(
        spark, "string", ["NF\xa0 0\t1"], normalize_text("x", separator="")
    ) == ["nf01"]


def test_date_keys_round_trip(spark):
    dates = [date(2010, 1, 1), date(2024, 2, 29), date(2030, 12, 31), None]
    keys = evaluate_expression(spark, "date", dates, to_date_key("x"))
    assert keys == [20100101, 20240229, 20301231, None]
    assert evaluate_expression(spark, "int", keys, date_from_key("x")) == dates


def test_calendar_bounds_are_inclusive(spark):
    dates = ["2009-12-31", "2010-01-01", "2030-12-31", "2031-01-01", None]
    assert evaluate_expression(spark, "date", dates, in_calendar("x")) == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_numeric_functions_handle_nulls_and_zeros(spark):
    edge_cases = [None, float("nan"), float("inf"), float("-inf"), -1e308]
    assert evaluate_expression(spark, "double", edge_cases, is_finite("x")) == [
        False
    ] * 4 + [True]
    assert evaluate_expression(spark, "int", [0, 4], ratio(lit(1), "x")) == [None, 0.25]
    assert evaluate_expression(spark, "int", [0, None], ratio_or_zero(lit(1), "x")) == [
        0,
        0,
    ]
    assert evaluate_expression(spark, "int", [None, -5, 0], clamped_log1p("x")) == [
        0,
        0,
        0,
    ]
    assert evaluate_expression(spark, "decimal(18,2)", [None], money_total("x")) == [0]
