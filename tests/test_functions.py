"""Tests for column expressions on hand-picked edge cases."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallymill.functions import dates, fields, labels, money, text, vocabulary
from tallymill.sources.schemas import MONEY
from tests.support import make_df, settings


def assert_column_function_results(spark, function, data_type, cases):
    """Assert ``function`` maps each key of ``cases``, as ``data_type`` columns, to its value."""
    rows = [args if isinstance(args, tuple) else (args,) for args in cases]
    column_names = [f"argument_{n}" for n in range(len(rows[0]))]
    results = make_df(spark, rows, **dict.fromkeys(column_names, data_type)).select(
        function(*map(F.col, column_names))
    )
    assert dict(zip(cases, (row[0] for row in results.collect()), strict=True)) == cases


def test_profit_rounds_half_away_from_zero(spark):
    cases = {
        ("10.125", 10): Decimal("0.13"),
        (10, "10.125"): Decimal("-0.13"),
        (10, None): None,
    }
    assert_column_function_results(spark, money.profit, MONEY, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", [MONEY, "double"])
def test_achievement_is_null_for_zero_or_null_target(spark, ansi, kind):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_function_results(
            spark,
            money.percent_of,
            kind,
            {(150, 200): 75, (150, 0): None, (150, None): None},
        )
        assert_column_function_results(
            spark, money.target_variance, kind, {(150, 200): -50, (150, None): None}
        )


def test_percentages_are_rounded_exactly_once(spark):
    rng = random.Random(0)
    pairs = [
        (1, 20_000),
        (-1, 20_000),
        (10**13, 2 * 10**17 + 1),
        (10**18 - 1, 1),
        (2, -3),
    ]
    pairs += [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**9)) for _ in range(200)
    ]

    def compute_expected_percent(numerator, denominator):
        basis_points = Fraction(numerator * 10_000, denominator)
        rounded = math.floor(abs(basis_points) + Fraction(1, 2))
        return Decimal(rounded if basis_points > 0 else -rounded) / 100

    cases = {
        (Decimal(n) / 10_000, Decimal(d) / 10_000): compute_expected_percent(n, d)
        for n, d in pairs
    }
    assert_column_function_results(spark, money.percent_of, MONEY, cases)


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert_column_function_results(
        spark,
        money.finite,
        "double",
        {"nan": None, "inf": None, "-inf": None, -2.5: -2.5},
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1] * 10, 1.0),
        ([0.001, 2.5, "nan"], 2.501),
        ([1e308, -1], 1e308),
        (["inf", None], None),
    ],
)
def test_finite_sum_is_exact_for_cents_and_handles_edge_cases(spark, amounts, total):
    df = make_df(spark, [(amount,) for amount in amounts], amount="double")
    assert df.agg(money.finite_sum("amount")).first()[0] == total


def test_only_null_categories_are_filled(spark):
    assert_column_function_results(
        spark, vocabulary.filled_category, "string", {None: "Unknown", "": "", " ": " "}
    )


def test_only_exact_country_codes_are_mapped_to_names(spark):
    country_names = {
        "US": "United States",
        "UK": "United Kingdom",
        "FR": "France",
        "CA": "Canada",
        "DE": "Germany",
    }
    unchanged = {code: code for code in ("us", "GB", "USA", " US", None)}
    assert_column_function_results(
        spark, vocabulary.country_name, "string", country_names | unchanged
    )


def test_tier_boundaries(spark):
    cases = {
        **dict.fromkeys([300, "nan", "inf"], "High Value"),
        **dict.fromkeys([299.99, 100], "Medium Value"),
        **dict.fromkeys([99.99, -5, None], "Low Value"),
    }
    assert_column_function_results(spark, vocabulary.value_tier, "double", cases)


def test_region_group_matches_only_export_spellings(spark):
    unmatched_cases = dict.fromkeys(["United States", "US", "usa", None], "Other")
    cases = {"USA": "North America", "UK": "Europe", **unmatched_cases}
    assert_column_function_results(spark, vocabulary.region_group, "string", cases)


def test_standard_country_folds_ascii_case_only(spark):
    with_kelvin_sign = "U\u212a"
    cases = {" usa ": "United States", "japan ": "japan", " ": None}
    cases[with_kelvin_sign] = with_kelvin_sign
    assert_column_function_results(spark, vocabulary.standard_country, "string", cases)


def test_label_rules_are_configurable(spark):
    thresholds = {"some": 1, "many": 10}
    cases = {0: "none", 9: "some", 10: "many"}
    assert_column_function_results(
        spark, lambda count: labels.assign_tier(count, thresholds, "none"), "int", cases
    )
    assert_column_function_results(
        spark,
        lambda value: labels.recode(value, {}),
        "string",
        {"as it was": "as it was"},
    )


def test_simplified_keeps_letters_and_digits_of_any_script(spark):
    cases = {"Café & Söhne, No. 1": "cafésöhneno1", "ΟΔΟΣ": "οδος", "½ - ²": None}
    assert_column_function_results(spark, text.simplified, "string", cases)


def test_month_labels_and_placeholder_dates(spark):
    assert_column_function_results(
        spark, dates.month_label, "date", {"2025-03-31": "2025-03", None: "undated"}
    )
    cases = {"1970-01-01": False, "1970-01-02": True, "2099-12-31": False}
    assert_column_function_results(spark, dates.is_real_date, "date", cases)


def test_split_record_follows_rfc_4180(spark):
    # The malformed records are synthetic.
    malformed_cases = dict.fromkeys(['a,"open', 'in"side,b', '"a"b,c', ' "a",b'])
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
    }
    assert_column_function_results(
        spark, fields.split_record, "string", cases | malformed_cases
    )


def test_split_record_does_not_truncate_long_records(spark):
    line = ",".join(['"' + 'x""' * 50 + '"'] * 5000)
    assert_column_function_results(
        spark,
        lambda record: F.size(fields.split_record(record)),
        "string",
        {line: 5000},
    )


def test_parse_money_accepts_only_valid_formats(spark):
    cases = {
        "$1,200.50": Decimal("1200.5"),
        "-$3.10": Decimal("-3.1"),
        "($3.10)": Decimal("-3.1"),
        "99,999,999,999,999.9999": Decimal("99999999999999.9999"),
    }
    invalid_cases = dict.fromkeys(
        ["", "12,5", "$-3", "(-3)", "1.", "1.23456", " 4", "0" * 15, "4\n"]
    )
    assert_column_function_results(
        spark, fields.parse_money, "string", cases | invalid_cases
    )


def test_field_parsers_are_stricter_than_casts(spark):
    invalid_cases = dict.fromkeys([" 7", "+7", "7.0", "2147483648"])
    assert_column_function_results(
        spark, fields.PARSERS["int"], "string", {"007": 7, **invalid_cases}
    )
    invalid_cases = dict.fromkeys(
        ["2025-02-29", "2025-1-5", "2025-01", "2025-01-05T00"]
    )
    assert_column_function_results(
        spark,
        fields.PARSERS["date"],
        "string",
        {"2024-02-29": date(2024, 2, 29), **invalid_cases},
    )
