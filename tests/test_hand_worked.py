"""Small test cases with hand-computed expected results, independent of the reference SQL."""

from datetime import date
from decimal import Decimal

import pytest

from termbook.catalog import QUERIES
from termbook.plans.booking.purchases import QUANTITY_CURVES
from tests.support.compare import collect_sorted
from tests.support.data import assign_contract_ids, make_order, write_tables

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE, JULY = (
    date(2025, month, day) for month, day in enumerate([31, 28, 31, 30, 31, 30, 31], 1)
)
PRODUCTS = [(1, "Ledger", 1, 7, date(2025, 4, 20))]

# Monthly revenue is 100 in January, 0 in February and 200 in March.
ORDERS_WITH_GAP = [
    make_order("2025-01-01", "2025-02-01"),
    make_order("2025-03-01", "2025-04-01", amount="2400"),
]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, orders, **tables):
        return collect_sorted(
            QUERIES[name](
                spark,
                write_tables(
                    tmp_path, contract_orders=assign_contract_ids(orders), **tables
                ),
            )
        )

    return run_query


def test_order_kinds(result):
    cases = [
        ("new_logo", make_order("2020-01-01", "2021-01-01")),
        ("new_logo", make_order("2020-01-01", "2021-01-01", product=2)),
        ("addon", make_order("2020-06-01", "2021-01-01")),
        ("renewal", make_order("2021-01-01", "2022-01-01")),
        ("overlap", make_order("2021-06-01", "2022-06-01")),
        ("recapture", make_order("2022-06-02", "2023-06-02")),
        ("cross_sell", make_order("2020-01-02", "2021-01-02", product=3)),
        ("unclassified", make_order("2019-01-01", "2019-01-01")),
        ("unclassified", make_order("2020-01-01", "2021-01-01", account=None)),
    ]
    expected_kinds, orders = zip(*cases)
    assert result("order_kinds", orders) == list(enumerate(expected_kinds, 20001))


def test_cohort_retention(result):
    orders = [
        make_order("2025-05-01", "2025-06-01"),
        make_order("2025-07-01", "2025-08-01", amount="600"),
        make_order("2025-05-10", "2025-07-10", account=2, amount="3600"),
    ]
    assert result("cohort_retention", orders) == [
        (MAY, 0, 2, 2, 400, 1, 1),
        (MAY, 1, 2, 1, 300, 0.5, 0.75),
        (MAY, 2, 2, 1, 50, 0.5, 0.125),
    ]


def test_arr_continuity_check(result):
    continuous_order = make_order("2025-01-01", "2025-04-01", account=2, amount="120")
    assert result("arr_continuity_check", [*ORDERS_WITH_GAP, continuous_order]) == [
        (JANUARY, 0, 0, 0, 0, True),
        (FEBRUARY, 10, 110, 100, 0, False),
        (MARCH, 110, 10, 0, 100, False),
    ]


def test_bridge_category_comparison(result):
    assert result("bridge_category_comparison", ORDERS_WITH_GAP) == [
        (JANUARY, "New Customer", "New Customer", 1),
        (FEBRUARY, None, "Lost Customer", 1),
        (MARCH, "Upsell", "New Customer", 1),
        (APRIL, None, "Lost Customer", 1),
    ]


def test_subscription_survival(result):
    orders = [
        make_order("2025-01-01", "2025-01-11"),
        make_order("2025-01-01", "2025-01-11", account=2),
        make_order("2025-01-11", "2025-01-31", account=2),
        make_order("2025-07-19", "2026-07-19", account=3),
        make_order("2025-01-01", "2026-01-01", account=4),
    ]
    assert result("subscription_survival", orders) == [
        (1, 10, 4, 1, 0.75),
        (1, 30, 2, 1, pytest.approx(0.375)),
    ]


def test_renewal_forecast(result):
    orders = [
        make_order("2024-08-08", "2025-08-08"),
        make_order("2024-09-01", "2025-09-01", account=2, seats=30, amount="1000"),
        make_order("2024-08-20", "2025-08-20", account=3),
        make_order("2025-08-20", None, account=3),
    ]
    last_day_prob = 0.99 * 0.5
    either_day_prob = 1 - (1 - 0.9995 * 0.5) * (1 - 0.9995 * 0.2)
    assert result(
        "renewal_forecast",
        orders,
        day_curves=[("renewal", 1, 50.0, 70.0), ("renewal", 2, 20.0, 20.0)],
    ) == [
        (
            1,
            date(2025, 8, 1),
            1,
            1200,
            pytest.approx(last_day_prob),
            pytest.approx(1200 * last_day_prob),
        ),
        (
            1,
            date(2025, 9, 1),
            1,
            1000,
            pytest.approx(either_day_prob),
            pytest.approx(1000 * either_day_prob),
        ),
    ]


def test_fit_renewal_curve(result):
    orders = []
    for account, booking_date in enumerate(
        ["2025-03-01", "2025-02-27", "2025-02-27", "2025-02-27", "2024-12-31"]
    ):
        orders += [
            make_order("2024-03-01", "2025-03-01", account=account),
            make_order(
                "2025-03-01", "2026-03-01", account=account, booked=booking_date
            ),
        ]
    zero_count_rows = [(day, 0, 0, 0) for day in range(4, 61)]
    assert result("fit_renewal_curve", orders) == [
        (1, 1, 25, 100),
        (2, 0, 0, 75),
        (3, 3, 75, 75),
        *zero_count_rows,
    ]


def test_fit_quantity_curves_and_recalibration(result):
    initial_seats = enumerate([1, 3, 3, 3])
    orders = [
        *(
            make_order("2023-01-01", "2024-01-01", account=account, seats=seats)
            for account, seats in initial_seats
        ),
        make_order("2024-01-01", "2025-01-01", account=0, seats=3),
        make_order("2024-01-01", "2025-01-01", account=1, seats=2),
        make_order("2024-01-01", "2025-01-01", account=2, seats=3),
    ]
    assert result("fit_quantity_curves", orders, dim_products=PRODUCTS) == [
        ("new", 7, 1, 1, 25, 25),
        ("new", 7, 3, 3, 75, 100),
        ("renewal_down", 7, 1, 1, 100, 100),
        ("renewal_up", 7, 2, 1, 100, 100),
    ]
    current_curves = [("new", 7, 9, 100.0, 100.0), ("new", 8, 5, None, 3.0)]
    recalibrated = result(
        "curve_recalibration",
        orders,
        dim_products=PRODUCTS,
        quantity_curves=current_curves,
    )
    assert recalibrated == [
        ("new", 7, 1, 25, 25, True),
        ("new", 7, 2, 0, 25, True),
        ("new", 7, 3, 75, 100, True),
        ("new", 8, 5, None, 3, False),
        ("renewal", None, 1, 100, 100, True),
        *(("renewal", None, day, 0, 0, True) for day in range(2, 61)),
        ("renewal_down", 7, 1, 100, 100, True),
        ("renewal_up", 7, 1, 0, 0, True),
        ("renewal_up", 7, 2, 100, 100, True),
    ]


def test_fit_recapture_bands(result):
    orders = [
        make_order("2024-01-01", "2025-01-01"),
        make_order("2025-01-06", "2026-01-06"),
        make_order("2024-07-24", "2025-07-24", account=2),
    ]
    bands = [(1, 5, 1), (5, 20, 1), (21, 30, 1)]
    assert result("fit_recapture_bands", orders, recap_bands=bands) == [
        (1, 5, 10, 1, 1000),
        (5, 20, 12, 1, pytest.approx(10_000 / 12)),
        (21, 30, 0, 0, None),
    ]


def test_fit_new_logos_curve(result):
    start_dates = ["2025-04-25", "2025-05-01", "2025-05-31", "2025-07-31", "2025-08-01"]
    orders = [
        *(
            make_order(day, None, account=account)
            for account, day in enumerate(start_dates)
        ),
        make_order("2025-06-15", None),
    ]
    assert result(
        "fit_new_logos_curve",
        orders,
        dim_products=PRODUCTS,
        new_logos_curve=[(7, 1, 5)],
    ) == [
        (7, 1, 1, 2, 2, 5),
        (7, 2, 1, 0, 0, None),
        (7, 3, 1, 1, 1, None),
    ]


def test_run_readiness_check(result):
    curves = [
        (curve, ptype, 1, 100.0, 100.0) for curve in QUANTITY_CURVES for ptype in (7, 8)
    ]
    curves[curves.index(("addon", 8, 1, 100.0, 100.0))] = ("addon", 8, 1, 90.0, 90.0)
    products = [
        *PRODUCTS,
        (2, "Short curve", 1, 8, JANUARY),
        (3, "Unpriced", 1, 7, JANUARY),
        (4, "Later", 1, 7, None),
    ]
    prices = [
        (1, JUNE, 1, 9, Decimal(5)),
        (2, JULY, 1, 9, Decimal(5)),
        (3, date(2026, 1, 1), 1, 9, Decimal(5)),
    ]
    orders = [
        make_order("2025-01-01", "2026-01-01", account=account, product=2)
        for account in (1, 1, 2)
    ]
    assert result(
        "run_readiness_check",
        orders,
        dim_products=products,
        dim_pricing=prices,
        quantity_curves=curves,
    ) == [
        (1, 0, JUNE, "", True),
        (2, 2, JULY, "addon", False),
        (3, 0, None, "", False),
    ]


def test_renewal_price_volume_split(result):
    orders = [
        make_order("2023-01-01", "2024-01-01", seats=2, amount="200"),
        make_order("2023-10-20", "2024-01-01", seats=1, amount="20"),
        make_order("2024-01-01", "2025-01-01", seats=4, amount="440"),
        make_order("2023-01-01", "2024-01-01", account=2, seats=2, amount="0.05"),
        make_order("2024-01-01", "2025-01-01", account=2, seats=1, amount="0.05"),
        make_order("2025-01-01", "2026-01-01", account=2, seats=1, amount=None),
    ]
    assert result("renewal_price_volume_split", orders) == [
        (1, 1, date(2024, 1, 1), 3, 4, 300, 440, 100, 40),
        (
            2,
            1,
            date(2024, 1, 1),
            2,
            1,
            *map(Decimal, ["0.05", "0.05", "-0.03", "0.03"]),
        ),
        (2, 1, date(2025, 1, 1), 1, 1, Decimal("0.05"), None, None, None),
    ]
