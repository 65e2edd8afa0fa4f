"""Tests for value parsing, sales classification and number formatting."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from branchtally.functions import classes, labels, parsing, periods
from tests.support import evaluate


def make_null_cases(*values) -> dict:
    return dict.fromkeys([*values, None])


CASES = {
    "number": (
        parsing.to_number,
        "string",
        {
            "12": 12.0,
            " -1.5\t": -1.5,
            "+.5": 0.5,
            "8.": 8.0,
            "1.2E+06": 1.2e6,
            "1e-999": 0.0,
            "1" * 30: float("1" * 30),
        }
        | make_null_cases(
            "90d",
            "36f",
            "0x1p4",
            "inf",
            "NaN",
            "1e999",
            "9" * 400,
            "2,400",
            "$4",
            ".",
            "-",
            "1e",
            "1\n",
            "١٢",
        ),
    ),
    "date": (
        parsing.to_datetime,
        "string",
        {
            "05/03/2024": datetime(2024, 3, 5),
            " 5-3-2024 9:07\t": datetime(2024, 3, 5, 9, 7),
            "2024-3-5T23:59:59": datetime(2024, 3, 5, 23, 59, 59),
            "08/09/2024 00:30": datetime(2024, 9, 8, 0, 30),
            "10/10/1582": datetime(1582, 10, 10),
            "1/1/0001": datetime(1, 1, 1),
        }
        | make_null_cases(
            "31/02/2024",
            "29/2/1900",
            "5/3/24",
            "5/3-2024",
            "2024/03/05",
            "1/1/0000",
            "1/1/2024 24:00",
            "",
        )
        | make_null_cases(
            "1/1/2024 1:5",
            "1/1/2024  1:05",
            "1/1/2024 1:05:60",
            "2024-03-05T01:05:00Z",
            "2024",
            "1/1/2024\n",
        ),
    ),
    "key": (
        parsing.to_key,
        "string",
        {"1211.0": 1211, " -7 ": -7, str(2**63 - 1): 2**63 - 1}
        | make_null_cases("1.5", "mil", str(2**63)),
    ),
    "flag": (
        parsing.to_flag,
        "string",
        {"1.0": 1, "1.7": 1, "-1.7": -1, "2": 2, "si": 0, "3e9": 0, None: 0},
    ),
    "product type": (
        classes.product_type,
        "string",
        {
            "libranza": "Crédito",
            "Libranza": "Inversión",
            "libre inversión": "Inversión",
            None: "Inversión",
        },
    ),
    "tier": (
        lambda amount: classes.amount_tier(amount, F.lit(10), F.lit(20)),
        "double",
        {0.5: "Bajo", 10.0: "Bajo", 10.5: "Medio", 20.0: "Medio", 20.5: "Alto"}
        | make_null_cases(0.0, -1.0),
    ),
    "strategic": (
        classes.strategic_label,
        "int",
        {1: "Estratégico", 0: "No estratégico"} | make_null_cases(2),
    ),
    "month": (
        periods.month_name,
        "int",
        {1: "Enero", 12: "Diciembre"} | make_null_cases(0, 13),
    ),
    "week start": (
        periods.week_start,
        "timestamp_ntz",
        {
            datetime(2025, 1, 5, 23): date(2024, 12, 30),
            datetime(2025, 1, 6): date(2025, 1, 6),
        },
    ),
    "money": (
        labels.money_label,
        "double",
        {
            1.2345e12: "$1234.5B",
            1e9: "$1.0B",
            999.96e6: "$1000.0M",
            -2.5e9: "$-2500.0M",
            250e3: "$0.2M",
            None: None,
        },
    ),
    "billions": (
        labels.billions_label,
        "double",
        {1.25e9: "$1.25B", 0.125e9: "$0.12B", None: None},
    ),
    "whole money": (
        labels.whole_money_label,
        "double",
        {1250000.9: "$1,250,000", -0.5: "$0", -1999.9: "$-1,999"},
    ),
    "plain number": (
        labels.number_label,
        "double",
        {2.36979773664e10: "23,697,977,366.4", 0.12344: "0.1234"},
    ),
    "count": (labels.count_label, "long", {1234567: "1,234,567", 0: "0"}),
    "rate": (
        labels.rate_label,
        "double",
        {0.1234: "12.34%", 0.125: "12.5%", 0.12: "12.0%", 0.00125: "0.12%", None: None},
    ),
    "percent": (
        labels.percent_label,
        "double",
        {7.3: "7.30%", 2.675: "2.67%", None: None},
    ),
    "signed percent": (
        labels.signed_percent_label,
        "double",
        {3.1: "+3.10%", -0.125: "-0.12%", 0.0: "+0.00%"},
    ),
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_column_function_returns_expected_values(spark, settings, case, ansi):
    function, data_type, expected = CASES[case]
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(expected, evaluate(spark, function, list(expected), data_type)))
            == expected
        )
