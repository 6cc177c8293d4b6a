import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from lanemark import Params
from lanemark.functions import dates, money
from lanemark.functions.predicates import like_any
from tests.builders import create_df


def evaluate(spark, expression, schema, rows):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def test_like_any_matches_builtin_like(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a_.\n😀", repeat=length)
    ]
    patterns = [
        "".join(parts)
        for length in range(4)
        for parts in product(["a", "_", "%", ".", r"\_"], repeat=length)
    ]
    text = F.col("text")
    checks = [
        like_any(text, [pattern]).eqNullSafe(text.like(pattern)) for pattern in patterns
    ]
    checks.append(
        like_any(text, ["a_%", "%.", "_"]).eqNullSafe(
            text.like("a_%") | text.like("%.") | text.like("_")
        )
    )
    results = evaluate(
        spark, F.array(*checks), "text string", [(value,) for value in [*texts, None]]
    )
    assert all(map(all, results))


def test_parse_timestamp_requires_exact_format_and_valid_values(spark):
    expected = {
        ("2024-02-29", "23:59:59"): datetime(2024, 2, 29, 23, 59, 59),
        ("2025-03-30", "02:30:00"): datetime(
            2025, 3, 30, 2, 30
        ),  # Falls in the session time zone's DST gap.
        ("2025-02-30", "10:00:00"): None,
        ("0000-00-00", "10:00:00"): None,
        ("2025-3-1", "10:00:00"): None,
        (" 2025-03-01", "10:00:00"): None,
        ("2025-03-01", "24:00:00"): None,
        ("2025-03-01", "10:00:60"): None,
        ("2025-03-01", "10:00:00\n"): None,
        ("2025-03-01", "10:00:00.5"): None,
        ("2025-03-01", ""): None,
        (None, "10:00:00"): None,
    }
    actual = evaluate(
        spark,
        dates.parse_timestamp("day", "time"),
        "day string, time string",
        list(expected),
    )
    assert dict(zip(expected, actual, strict=True)) == expected


def test_parse_amount_accepts_only_valid_numbers(spark):
    valid = {
        " 5 ": "5",
        "+.5": "0.5",
        "5.": "5",
        "1e3": "1000",
        "0.00000000005": "1e-10",
        "9" * 18: "9" * 18,
    }
    valid |= {"0e50": "0", " 0.00E99999 ": "0"}
    invalid = [
        "",
        " ",
        "n/a",
        "1,000",
        "5d",
        "0x10",
        "NaN",
        "\t5",
        "٥",
        "1e",
        ".",
        str(10**18),
        "1e99999999999",
        None,
    ]
    rows = [(text,) for text in [*valid, *invalid]]
    actual = evaluate(spark, money.parse_amount(F.col("text")), "text string", rows)
    assert actual == [*map(Decimal, valid.values()), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("unknown_currency", "unknown"),
    [("null", None), ("as_eur", Decimal("123456.789012"))],
)
def test_currency_conversion_preserves_precision(spark, unknown_currency, unknown):
    factor = money.eur_factor(F.col("currency"), Params().eur_rates, unknown_currency)
    amount_eur = money.parse_amount(F.lit("12.3456789012")) * factor
    actual = evaluate(
        spark, amount_eur, "currency string", [("PLN",), ("pln",), (None,)]
    )
    assert actual == [Decimal("27160.49358264"), unknown, unknown]


def test_small_exchange_rates_preserve_precision(spark):
    rates = [("HUF", Decimal("0.00254")), ("IDR", Decimal("0.00005731"))]
    amount_eur = money.parse_amount(F.lit("12.3456789012")) * money.eur_factor(
        F.col("currency"), rates, "as_eur"
    )
    actual = evaluate(spark, amount_eur, "currency string", [("HUF",), ("IDR",)])
    assert actual == [Decimal("313.58024409048"), Decimal("7.07530857827772")]


def test_eur_factor_rejects_rate_with_too_many_decimal_places(spark):
    with pytest.raises(ValueError, match="HUF"):
        money.eur_factor(F.col("currency"), [("HUF", Decimal("0.002550001"))], "null")


def test_mean_in_cents_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    cases = [
        (Decimal(rng.randint(-(10**9), 10**9)) / 10_000, rng.randint(1, 50))
        for _ in range(300)
    ]
    cases += [
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("49999.9999"), 10**7),
    ]

    def compute_expected_mean(total, count):
        return (
            Decimal(int(abs(Fraction(total)) * 100 / count + Fraction(1, 2))) / 100
        ).copy_sign(total)

    mean = money.mean_in_cents(F.col("total"), F.col("count"))
    actual = evaluate(
        spark, mean, "total decimal(38,4), count bigint", [*cases, (None, 0)]
    )
    assert actual == [*(compute_expected_mean(*case) for case in cases), None]


def test_month_and_week_helpers_handle_year_boundaries(spark):
    next_month = dates.index_to_month(dates.month_to_index(dates.month_of("day")) + 1)
    date_parts = F.struct(next_month, dates.week_start("day"), dates.iso_year("day"))
    actual = evaluate(
        spark, date_parts, "day date", [(date(2025, 12, 31),), (date(2023, 1, 1),)]
    )
    assert actual == [
        ("2026-01", date(2025, 12, 29), 2026),
        ("2023-02", date(2022, 12, 26), 2022),
    ]
    assert Params(as_of_date=date(2026, 2, 15)).month_start(3) == date(2025, 11, 1)


@pytest.mark.parametrize(
    "setting", [{"years": ()}, {"same_step_seconds": -1}, {"benchmark_grain": "week"}]
)
def test_params_rejects_invalid_values(setting):
    with pytest.raises(ValueError):
        Params(**setting)
