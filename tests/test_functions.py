import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.types import DateType, DecimalType, IntegerType, TimestampType

from dealflow.functions.brackets import (
    company_size_bracket,
    deal_size_bracket,
    icp_band,
    lead_route,
)
from dealflow.functions.dates import (
    date_literal,
    timestamp_literal,
    quarter_end,
    utc_date,
    utc_period_start,
)
from dealflow.functions.exact import rounded_ratio
from dealflow.functions.names import extract_company_domain, company_key
from dealflow.functions.parsing import parse_as
from dealflow.session import temporary_settings
from tests.support import parse_utc, rows_of


def evaluate(spark, data_type, cases, expression):
    """Evaluate ``expression`` with each key of ``cases`` as column ``x`` and return an input-to-result mapping."""
    input_df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    results = rows_of(input_df.select(expression.alias("y")), ordered=True)
    return {value: result for value, (result,) in zip(cases, results, strict=True)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rounded_ratio_matches_exact_fractions(spark, ansi):
    rng = random.Random(1)
    pairs = [
        (201, 200),
        (-201, 200),
        (1, -2),
        (-1, 3000),
        (5 * 10**20 - 1, 10**21),
        (10**26, 3 * 10**20),
        (7, 0),
    ]
    pairs += [
        (Decimal(rng.randint(-999, 999)) / 100, rng.randint(-40, 40))
        for _ in range(500)
    ]

    def expected_ratio(numerator, denominator, scale):
        if denominator == 0:
            return None
        scaled = Fraction(numerator) / denominator * 10**scale
        magnitude = math.floor(abs(scaled) + Fraction(1, 2))
        return (magnitude if scaled > 0 else -magnitude) / 10**scale

    input_df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(38,2), b decimal(38,0)",
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = input_df.select(
            *(rounded_ratio("a", "b", scale) for scale in range(3))
        ).collect()
    assert list(map(tuple, results)) == [
        tuple(expected_ratio(*pair, scale) for scale in range(3)) for pair in pairs
    ]
    assert math.copysign(1, results[3][1]) == 1


@pytest.mark.parametrize(
    ("bracket", "cases"),
    [
        (
            company_size_bracket,
            {
                "50": "1",
                "51": "2",
                "200": "2",
                "201": "3",
                "1000": "3",
                "1001": "4",
                None: None,
            },
        ),
        (
            deal_size_bracket,
            {"24999.99": "1", "25000": "2", "75000": "3", "150000": "4", None: None},
        ),
        (icp_band, {"49.99": "1", "50": "2", "74.99": "2", "75": "3", None: None}),
        (lead_route, {"49.99": "D", "50": "N", "74.99": "N", "75": "B", None: None}),
    ],
)
def test_bracket_bounds(spark, bracket, cases):
    cases = {
        value and Decimal(value): label_prefix for value, label_prefix in cases.items()
    }
    assert evaluate(spark, "decimal(12,2)", cases, bracket("x").substr(1, 1)) == cases


@pytest.mark.usefixtures("far_from_utc")
def test_date_functions_use_utc(spark):
    q1_end = timestamp_literal(parse_utc("2026-03-31T23:59:59.999999"))
    pre_epoch = timestamp_literal(parse_utc("1969-12-31T23:59:59.5"))
    tokyo_ts = datetime(2026, 7, 1, 8, tzinfo=timezone(timedelta(hours=9)))
    cols = [
        utc_date(q1_end),
        utc_date(pre_epoch),
        utc_period_start(q1_end, "week"),
        quarter_end(date_literal(tokyo_ts)),
    ]
    assert list(spark.range(1).select(cols).first()) == [
        date(2026, 3, 31),
        date(1969, 12, 31),
        date(2026, 3, 30),
        date(2026, 6, 30),
    ]


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            IntegerType(),
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1\n", " 1", "٣", ""],
        ),
        (
            DecimalType(5, 2),
            {"-0.005": Decimal("-0.01"), "999.994": Decimal("999.99")},
            ["999.995", ".5", "1e1"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2026-03", "0000-01-01", "2026-03-01T00"],
        ),
        (
            TimestampType(),
            {"2025-01-01T00:30:00.25+02:00": parse_utc("2024-12-31T22:30:00.25")},
            [
                "2025-01-01T00:30:00",
                "2025-01-01T24:00:00Z",
                "2025-01-01T00:00:00.1234567Z",
            ],
        ),
    ],
)
def test_parsing_is_strict(spark, data_type, good, bad):
    cases = good | dict.fromkeys(bad)
    assert evaluate(spark, "string", cases, parse_as("x", data_type)) == cases


def test_company_key_normalization(spark):
    cases = {
        "  ÉMILE   SA ": "émile sa",
        "a\tb": "a\tb",
        " N/A": None,
        " ": None,
        None: None,
    }
    assert evaluate(spark, "string", cases, company_key("x")) == cases


def test_company_domain_extraction(spark):
    cases = {
        " A@X.example ": "x.example",
        "@y": "y",
        "a@b@c": None,
        "a@": None,
        "a@freemail.example": None,
    }
    assert evaluate(spark, "string", cases, extract_company_domain("x")) == cases
