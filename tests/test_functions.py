"""Unit tests for column expressions against hand-computed values."""

from datetime import datetime

import pytest

from chaincrew.functions.aggregates import correlation, lenient_sum, slope, strict_sum
from chaincrew.functions.betting import grade_bet, provider_rank
from chaincrew.functions.clock import parse_local_kickoff, parse_utc_kickoff
from chaincrew.functions.numbers import extract_first_number, is_finite, parse_decimal
from chaincrew.functions.plays import is_garbage_time, is_scrimmage, is_success
from tests.support import settings

INT32_MAX = 2**31 - 1


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Assert that an expression maps each input row to its expected value."""

    def assert_cases(expression, schema, cases):
        rows = [inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases]
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            actual = spark.createDataFrame(rows, schema).select(expression).collect()
        assert dict(zip(cases, [row[0] for row in actual], strict=True)) == cases

    return assert_cases


def test_parse_decimal_accepts_only_plain_decimals(check):
    invalid = [
        "PK",
        "NaN",
        "Infinity",
        "61,5",
        "7½",
        "−3",
        "1e3",
        "3d",
        "٣",
        "7\n",
        "",
        None,
    ]
    cases = {"+7": 7.0, " -3.50 ": -3.5, ".5": 0.5, **dict.fromkeys(invalid)}
    check(parse_decimal("text"), "text string", cases)


def test_extract_first_number_ignores_surrounding_text(check):
    cases = {
        "35-10": 35.0,
        "-.12": -0.12,
        "85%": 85.0,
        "1,234": 1234.0,
        ".4*": 0.4,
        "1e3": 1.0,
    }
    cases |= {"7.": 7.0, "1.2.3": 1.2, "a - 2": 2.0, "1, 2": 1.0}
    check(
        extract_first_number("text"),
        "text string",
        cases | dict.fromkeys(["B", "-", "n/a", "", None]),
    )


def test_is_finite(check):
    cases = {
        0.0: True,
        float("inf"): False,
        float("-inf"): False,
        float("nan"): False,
        None: None,
    }
    check(is_finite("x"), "x double", cases)


def test_kickoff_is_parsed_as_utc(check):
    expected = datetime(2022, 3, 13, 2, 30)
    valid = [
        "2022-03-13T02:30:00Z",
        "2022-03-13T02:30:00.000Z",
        "2022-03-13T04:30:00+02:00",
    ]
    invalid = [
        "TBD",
        "2022",
        "now",
        "2022-02-30T00:00:00Z",
        "2022-03-13T02:30:00+99:00",
        None,
    ]
    cases = dict.fromkeys(valid, expected) | dict.fromkeys(invalid)
    check(parse_utc_kickoff(), "start_date string", cases)


def test_local_kickoff_moves_a_night_game_back_a_day(check):
    cases = {"2022-09-04T02:30:00Z": datetime(2022, 9, 3, 19, 30)}
    check(parse_local_kickoff(), "start_date string", cases)


def test_garbage_time_starts_above_margin_threshold(check):
    garbage_time = [(1, 44), (2, -38), (3, 28), (4, -23), (4, -INT32_MAX - 1)]
    competitive = [(1, 43), (2, 37), (3, -27), (4, 22), (5, 50), (None, 50), (4, None)]
    cases = dict.fromkeys(garbage_time, True) | dict.fromkeys(competitive, False)
    check(is_garbage_time(), "period int, score_diff int", cases)


def test_success_depends_on_the_down(check):
    successful = [(1, 10, 6), (2, 10, 8), (2, 90, 63), (3, 4, 4), (4, 1, 1)]
    failed = [(1, 10, 5), (2, 10, 7), (3, 4, 3), (5, 1, 9), (1, None, 9), (None, 1, 9)]
    cases = dict.fromkeys(successful, True) | dict.fromkeys(failed, False)
    check(is_success(), "down int, distance int, yards_gained int", cases)


def test_scrimmage_requires_exactly_one_of_rush_or_pass(check):
    cases = {(0, 1, 0): True, (0, 0, 1): True, (0, 1, 1): False, (1, 1, 0): False}
    cases |= {(None, 1, 0): None, (0, INT32_MAX, 1): False}
    check(is_scrimmage(), "kickoff_play int, rush int, pass int", cases)


def test_provider_rank_requires_exact_name_match(check):
    cases = {
        "consensus": 1,
        "Bovada": 8,
        "Consensus": None,
        "consensus ": None,
        None: None,
    }
    check(provider_rank(), "provider string", cases)


def test_grade_bet(check):
    cases = {-6.5: "Win", -7.0: "Push", -7.5: "Lose", None: None}
    check(grade_bet("28 + spread - 21"), "spread double", cases)


def test_lenient_and_strict_sums_differ_on_nulls(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 1, NULL), (2, NULL, NULL) AS t(whole, holed, void)"
    )
    sums = [agg_fn(name) for agg_fn in (lenient_sum, strict_sum) for name in df.columns]
    actual = df.selectExpr(*[f"nanvl({sum_expr}, NULL)" for sum_expr in sums]).first()
    assert tuple(actual) == (3, 1, 0, 3, None, None)


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(3).selectExpr("id AS x", "1 - 2 * id AS y", "0.1D AS flat")
    agg_exprs = [
        agg_fn(*pair)
        for agg_fn in (correlation, slope)
        for pair in ("xy", ("x", "flat"))
    ]
    actual = df.selectExpr(*agg_exprs, slope("flat", "x")).first()
    assert tuple(actual) == pytest.approx((-1, None, -2, 0, None))
