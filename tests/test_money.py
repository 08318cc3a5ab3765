import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from starmart.functions import money
from starmart.plans import facts, model
from starmart.storage.schema import conform
from tests.frames import create_dataframe

AMOUNT_COLUMNS = (
    "unit_price",
    "line_discount",
    "unit_cost",
    "subtotal",
    "order_freight",
    "order_tax",
)
MEASURE_COLUMNS = (
    "gross_revenue",
    "net_revenue",
    "cost",
    "profit",
    "margin",
    "freight",
    "tax",
)


def compute_actual_measures(spark, cases):
    ddl = "quantity int, " + ", ".join(
        f"{name} {money.MONEY_TYPE}" for name in AMOUNT_COLUMNS
    )
    df = facts.with_allocations(
        facts.with_measures(create_dataframe(spark, ddl, cases))
    )
    return [
        tuple(row)
        for row in conform(df, model.FACT_SALES.only(MEASURE_COLUMNS)).collect()
    ]


def stored(value, below=10**15):
    unscaled = math.floor(abs(value) * 10_000 + Fraction(1, 2))
    return (
        Decimal(-unscaled if value < 0 else unscaled).scaleb(-4)
        if unscaled < below * 10_000
        else None
    )


def compute_expected_measures(quantity, *amounts):
    price, discount, unit_cost, subtotal, freight, tax = map(Fraction, amounts)
    net = quantity * price * (1 - discount)
    profit = net - quantity * unit_cost
    allocations = [
        stored(amount * net / subtotal) if subtotal else None
        for amount in (freight, tax)
    ]
    margin = stored(profit / net if net > 0 else 0, below=10**6)
    return (
        stored(quantity * price),
        stored(net),
        stored(quantity * unit_cost),
        stored(profit),
        margin,
        *allocations,
    )


@pytest.mark.parametrize(
    "inputs, expected",
    [
        ("2 100 0 60 290 29 23.2", "200 200 120 80 0.4 20 16"),
        ("1 100 0.1 95 290 29 23.2", "100 90 95 -5 -0.0556 9 7.2"),
        ("3 1.2345 0.0333 1 3.5802 1 0.2864", "3.7035 3.5802 3 0.5802 0.1621 1 0.2864"),
        ("1 0 0 60 0 5 0", "0 0 60 -60 0 null null"),
        ("1 0.0001 0.5001 0 1 0 0", "0.0001 0 0 0 1 0 0"),
        ("-1 0.0001 0.5 0 1 1 -1", "-0.0001 -0.0001 0 -0.0001 0 -0.0001 0.0001"),
        ("1 10 0 null 10 null 1", "10 10 null null null null 1"),
        ("1 0.0001 0 1000 1 0 0", "0.0001 0.0001 1000 -999.9999 null 0 0"),
    ],
)
def test_measures_match_known_values(spark, inputs, expected):
    def parse_decimals(text):
        return tuple(
            None if token == "null" else Decimal(token) for token in text.split()
        )

    quantity, *amounts = parse_decimals(inputs)
    assert compute_actual_measures(spark, [(int(quantity), *amounts)]) == [
        parse_decimals(expected)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_measures_match_exact_arithmetic_across_magnitudes(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(5)

    def random_int(max_digits):
        return rng.choice([1, 1, 1, -1]) * rng.randrange(
            10 ** rng.randint(0, max_digits)
        )

    cases = [
        (random_int(9), *(Decimal(random_int(19)).scaleb(-4) for _ in AMOUNT_COLUMNS))
        for _ in range(5000)
    ]
    mismatches = [
        case
        for case, row in zip(cases, compute_actual_measures(spark, cases))
        if row != compute_expected_measures(*case)
    ]
    assert mismatches == []


@pytest.mark.parametrize(
    "part, whole, expected",
    [
        ("12344999.7", "100000000", "12.34"),
        ("2.01", "200", "1.01"),
        ("-2.01", "200", "-1.01"),
        ("1", "0", None),
    ],
)
def test_percentage_rounds_half_away_from_zero_without_double_rounding(
    spark, part, whole, expected
):
    df = create_dataframe(
        spark,
        f"part {money.TOTAL_TYPE}, whole {money.TOTAL_TYPE}",
        [(Decimal(part), Decimal(whole))],
    )
    assert df.select(money.percentage(col("part"), col("whole"))).first()[0] == (
        expected and Decimal(expected)
    )
