"""Tests for column expressions against hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from campaignmart.functions import dates, promotions, quotas, text
from campaignmart.sources.literals import create_literal_df
from tests.support.results import to_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each (*inputs, expected) case."""

    def assert_expression_results(schema, expression, cases):
        input_df = create_literal_df(spark, [case[:-1] for case in cases], schema)
        assert to_tuples(input_df.select("*", expression.alias("result"))) == cases

    return assert_expression_results


def test_tier_decision_table(check):
    tier = promotions.promotion_tier("plan", "label")
    check(
        "recorded string, status string, plan string, label string",
        promotions.repaired_tier("recorded", "status", tier),
        [
            (None, "L", "SIM Only", "D-UNL", "SIMO_HIGH"),
            ("NONE", "L", "SIM Only", "D-0.5GB", "SIMO_LOW"),
            ("", "L", "SIM Only", "D-1.999999GB", "SIMO_LOW"),
            (None, "L", "SIM Only", "D-2GB", "SIMO_MED"),
            (None, "L", "SIM Only", "D-9.99GB", "SIMO_MED"),
            (None, "L", "SIM Only", "D-10GB", "SIMO_HIGH"),
            ("NONE", "L", "SIM Only", None, "NONE"),
            ("", "L", "SIM Only", "D-500MB", ""),
            (None, "L", "Premium Handset Plan", "junk", "Handset"),
            (None, "L", "Multi SIM only", "D-5GB", "Multi SIM only"),
            (None, "L", "SIM only", "D-5GB", None),
            (None, "C", "SIM Only", "D-5GB", None),
            (None, None, "SIM Only", "D-5GB", None),
            ("none", "L", "SIM Only", "D-5GB", "none"),
            (None, "L", None, None, None),
        ],
    )


def test_allowance_kinds(check):
    labels_by_kind = {
        "NUMBER": ["D-6GB", "20GB", "D- 5 GB", "GD-B7", "999999999999.999999"],
        "UNLIMITED": ["D-UNL", "UNLGB"],
        "MISSING": [None, "", "D-GB"],
        "INVALID": [
            "D-500MB",
            "d-4gb",
            "D-2,5GB",
            " UNL",
            " ",
            "5\n",
            "-3",
            "1e2",
            "5.",
            "1.1234567",
            "1234567890123",
        ],
    }
    cases = [
        (label, kind) for kind, labels in labels_by_kind.items() for label in labels
    ]
    check("label string", promotions.allowance_kind("label"), cases)


def test_strict_number_parsing_reports_invalid_value(check):
    strict_expr = text.strip_to_number("label", promotions.LABEL_TOKENS, strict=True)
    check(
        "label string",
        strict_expr,
        [("D-1.5GB", Decimal("1.5")), ("D-GB", None), (None, None)],
    )
    with pytest.raises(SparkRuntimeException, match="D-500MB"):
        check("label string", strict_expr, [("D-500MB", None)])


def test_broadband_group_is_backfilled_only_when_missing_and_live(check):
    check(
        "recorded string, status string, now string",
        promotions.backfilled_group("recorded", "status", "now"),
        [
            (None, "L", "Fibre", "Fibre"),
            ("", "L", None, None),
            ("NONE", "L", "Fibre", "NONE"),
            ("", "l", "Fibre", ""),
        ],
    )


def test_quotas_are_exact_and_rounded_up(check):
    schema = "n bigint, rate decimal(9,4)"
    zero_quota_cases = [(100, None, 0), (100, Decimal(-1), 0), (None, Decimal(5), 0)]
    percent_cases = [
        (100, Decimal(7), 7),
        (101, Decimal(10), 11),
        (10**15 + 1, Decimal("0.0001"), 10**9 + 1),
    ]
    check(schema, quotas.percent_quota("n", "rate"), percent_cases + zero_quota_cases)
    check(
        schema,
        quotas.ratio_quota("n", "rate"),
        [(50, Decimal("1.1"), 55), (3, Decimal("1.5"), 5), *zero_quota_cases],
    )


def test_weeks_run_from_monday_to_sunday(check):
    check(
        "launch timestamp_ntz",
        dates.week_end("launch"),
        [
            (datetime(2019, 1, 27, 23, 59, 59, 999999), date(2019, 1, 27)),
            (datetime(2019, 1, 28), date(2019, 2, 3)),
            (datetime(1969, 12, 28, 23), date(1969, 12, 28)),
            (None, None),
        ],
    )


def test_first_run_date_cutoff_is_inclusive(check):
    check(
        "received timestamp_ntz",
        dates.first_run_date("received"),
        [
            (datetime(2019, 2, 3, 12), date(2019, 2, 4)),
            (datetime(2019, 2, 4, 6), date(2019, 2, 4)),
            (datetime(2019, 2, 4, 6, 0, 0, 1), date(2019, 2, 11)),
        ],
    )


def test_seconds_between_ignores_daylight_saving_time(check):
    case = (
        datetime(2019, 3, 10),
        datetime(2019, 3, 11, 0, 0, 0, 1),
        Decimal("86400.000001"),
    )
    check("a timestamp_ntz, b timestamp_ntz", dates.seconds_between("a", "b"), [case])


def test_parse_short_date(check):
    valid_cases = [
        ("05-MAR-19", date(2019, 3, 5)),
        ("29-feb-20", date(2020, 2, 29)),
        ("31-Dec-99", date(2099, 12, 31)),
    ]
    invalid_cases = [
        (value, None)
        for value in (
            "29-FEB-19",
            "7-MAY-19",
            "05-XXX-19",
            "00-JAN-19",
            "05-MAR-19\n",
            "",
            None,
        )
    ]
    check("day string", dates.parse_short_date("day"), valid_cases + invalid_cases)


def test_concat_fields_preserves_null_field_positions(check):
    cases = [(None, 7, " x", ",7, x"), (None, None, None, ",,")]
    check("a string, b bigint, c string", text.concat_fields(["a", "b", "c"]), cases)
