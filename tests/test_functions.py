"""Unit tests for column expressions using hand-picked values."""

import csv
import io
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import ceil, col

from termbook import RunSettings
from termbook.functions import dates
from termbook.functions.bridge import bridge_category
from termbook.functions.csv_text import parse_date, split_fields
from termbook.functions.draws import keyed_hash, null_safe_keys, random_percent
from termbook.functions.money import prorated_amount, yearly_amount
from termbook.functions.renewal_odds import renewal_factor
from tests.support.compare import assert_within_five_sigma
from tests.support.data import create_df


def evaluate(spark, column, rows, schema):
    return [
        value for (value,) in create_df(spark, rows, schema).select(column).collect()
    ]


def test_bridge_categories(spark):
    cases = {
        (0, 5): "New Customer",
        (-1, 5): "New Customer",
        (5, 0): "Lost Customer",
        (5, -1): "Lost Customer",
        (5, 6): "Upsell",
        (6, 5): "Downsell",
        (5, 5): "No Change",
        (-5, -5): "No Change",
        (0, -5): "Undefined",
        (None, 5): "Undefined",
        (5, None): "Undefined",
    }
    assert evaluate(
        spark, bridge_category(col("a"), col("b")), cases, "a int, b int"
    ) == list(cases.values())


def test_renewal_factor_exceeds_max_probability_at_ramp_end(spark):
    factor = renewal_factor(
        col("seats"), RunSettings(base_renewal_prob=0.6, max_renewal_prob=0.9)
    )
    actual = evaluate(
        spark, factor, [(10,), (11,), (24,), (25,), (26,), (None,)], "seats int"
    )
    assert actual == pytest.approx([0.6, 0.64, 0.9, 0.92, 0.9, None])


def test_amounts_round_to_cents_and_are_null_on_overflow(spark):
    price, seats = col("price"), col("seats")
    rows = [
        (Decimal("100"), 1, 100),
        (Decimal("-100"), 2, 1),
        (Decimal("9" * 16), 1000, 365),
        (None, 1, 1),
    ]
    schema = "price decimal(18,2), seats int, days int"
    prorated = evaluate(spark, prorated_amount(price, seats, col("days")), rows, schema)
    assert prorated == [Decimal("27.40"), Decimal("-0.55"), None, None]
    assert evaluate(spark, yearly_amount(price, seats), rows, schema) == [
        100,
        -200,
        None,
        None,
    ]


def test_month_number_converts_to_month_end(spark):
    days = [date(1969, 12, 1), date(2024, 2, 1), date(2100, 2, 28), date(9999, 12, 31)]
    month_ends = evaluate(
        spark, dates.month_end(dates.month_number("day")), zip(days), "day date"
    )
    assert month_ends == [
        date(1969, 12, 31),
        date(2024, 2, 29),
        date(2100, 2, 28),
        date(9999, 12, 31),
    ]


def test_date_arithmetic_handles_leap_days_and_year_boundaries():
    assert dates.one_year_before(date(2024, 2, 29)) == date(2023, 2, 28)
    assert dates.last_closed_month_end(date(2025, 1, 31)) == date(2024, 12, 31)
    assert dates.month_end_before(date(2025, 1, 31), 11) == date(2024, 2, 29)
    assert dates.month_end_before(date(2025, 1, 31), -11) == date(2025, 12, 31)


def test_random_percent_is_uniform_and_independent_across_seeds_and_purposes(spark):
    quartiles = [
        ceil(random_percent(seed, purpose, "id") / 25)
        for seed, purpose in [(1, "a"), (1, "b"), (2, "a")]
    ]
    buckets = spark.range(64_000).groupBy(quartiles).count().collect()
    assert len(buckets) == 64
    for bucket in buckets:
        assert_within_five_sigma(bucket["count"], [1 / 64] * 64_000)


def test_null_safe_keys_distinguish_null_positions(spark):
    hashed = keyed_hash(1, "test", *null_safe_keys(["a", "b"]))
    assert (
        len(set(evaluate(spark, hashed, [(None, 5), (5, None)], "a int, b int"))) == 2
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(1)
    records = [
        [
            "".join(rng.choices('ab ,""\\$1é\u2028', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().split("\r\n")[:-1]
    assert (
        evaluate(spark, split_fields(col("line")), zip(lines), "line string") == records
    )


def test_parse_date_accepts_only_valid_dates_with_four_digit_years(spark):
    date_strings = [
        "7/4/2024",
        "02/29/2024",
        "2/29/2023",
        "7/4/24",
        "2024-07-04",
        "7/4/2024\n",
        None,
    ]
    actual = evaluate(spark, parse_date(col("text")), zip(date_strings), "text string")
    assert actual == [date(2024, 7, 4), date(2024, 2, 29), *[None] * 5]


@pytest.mark.parametrize(
    "setting", [{"base_renewal_prob": 99}, {"addon_daily_prob": -1}]
)
def test_rejects_out_of_range_probabilities(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        RunSettings(**setting)
