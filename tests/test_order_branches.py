"""Tests for buyer selection and order generation in the renewal, add-on, recapture and new-logo branches."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termbook import Inputs, RunSettings
from termbook.catalog import load_reference_sql
from termbook.plans.booking import (
    addons,
    batch,
    new_logos,
    queries,
    recapture,
    renewals,
)
from termbook.plans.booking.history import OrderHistory, scan_history
from termbook.plans.booking.purchases import PricingLookups
from termbook.plans.calibration.queries import weighted_curve_sampling
from termbook.sources.schemas import INPUT_SCHEMAS
from tests.support.compare import (
    assert_within_five_sigma,
    sort_rows,
    collect_sorted,
    run_sql,
)
from tests.support.data import create_df, make_order, create_orders_df
from tests.support.rules import ReferenceRules, add_one_year

RUN_DATE = date(2025, 8, 8)

# Probabilities high enough that even a small history yields many orders of every type.
HIGH_ACTIVITY_SETTINGS = RunSettings(
    renewal_upsell_prob=35,
    renewal_downsell_prob=35,
    addon_daily_prob=30,
    base_recap_prob=5,
)


def get_new_logo_picks(inputs):
    return new_logos.sample_buyers(
        inputs.orders,
        inputs.customers,
        new_logos.get_launched_products(inputs.products, RUN_DATE),
        HIGH_ACTIVITY_SETTINGS,
    )


def build_batch_from_full_history(orders, inputs, settings):
    """Build an order batch without prefiltering the order history."""
    return batch.build_order_batch(
        OrderHistory(orders, orders), inputs, PricingLookups.of(inputs), settings
    )


BRANCHES = {
    "renewal_orders": lambda inputs: renewals.purchases(
        inputs.orders, inputs.day_curves, HIGH_ACTIVITY_SETTINGS
    ),
    "addon_orders": lambda inputs: addons.generate_purchases(
        inputs.orders, HIGH_ACTIVITY_SETTINGS
    ),
    "recapture_orders": lambda inputs: recapture.purchases(
        inputs.orders, inputs.recap_bands, HIGH_ACTIVITY_SETTINGS
    ),
    "new_logo_orders": lambda inputs: new_logos.with_buyers(
        new_logos.purchases(inputs, HIGH_ACTIVITY_SETTINGS),
        get_new_logo_picks(inputs),
        HIGH_ACTIVITY_SETTINGS,
    ),
}


def build_expected_order(purchase, rules):
    """Compute the expected order row from a purchase and its random draws."""
    active_quantity = purchase.active_quantity
    product = purchase.product_id
    quantity = sampled_quantity = rules.quantity(
        purchase.curve, product, purchase.quantity_draw
    )
    if purchase.curve == "addon":
        start, end = RUN_DATE, purchase.position_end
        total_quantity = (
            None
            if None in (active_quantity, sampled_quantity)
            else active_quantity + sampled_quantity
        )
        price = rules.price(product, RUN_DATE, total_quantity)
        days = (end - start).days
    else:
        if purchase.curve in ("new", "recapture"):
            delay = rules.start_delay(purchase.start_draw)
            start = None if delay is None else RUN_DATE + timedelta(days=delay)
        else:
            start = purchase.position_end
            if purchase.curve is None:
                quantity = active_quantity
            elif sampled_quantity is not None:
                quantity = (
                    active_quantity + sampled_quantity
                    if purchase.curve == "renewal_up"
                    else max(active_quantity - sampled_quantity, 1)
                )
        end = add_one_year(start)
        price = rules.price(product, RUN_DATE, quantity)
        days = 365
    amount = (
        None
        if price is None
        else (price * quantity * days / 365).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )
    return purchase.account_id, RUN_DATE, amount, product, quantity, start, end


@pytest.mark.parametrize("branch", BRANCHES)
def test_orders_are_consistent_with_random_draws(spark, data_dir, branch):
    rules = ReferenceRules(data_dir)
    expected = [
        build_expected_order(purchase, rules)
        for purchase in BRANCHES[branch](Inputs(spark, data_dir)).collect()
    ]
    assert collect_sorted(
        getattr(queries, branch)(spark, data_dir, HIGH_ACTIVITY_SETTINGS)
    ) == sort_rows(expected)


def test_renewal_decisions_are_consistent_with_random_draws(spark, data_dir):
    decisions = queries.renewal_decisions(spark, data_dir)
    shared_columns = decisions.columns[:5]
    assert collect_sorted(decisions, *shared_columns) == collect_sorted(
        queries.renewal_candidates(spark, data_dir), *shared_columns
    )
    rows = decisions.collect()
    for row in rows:
        is_downsell = row.move_draw >= 90 and row.active_quantity != 1
        movement = (
            "upsell" if row.move_draw <= 12.5 else "downsell" if is_downsell else "flat"
        )
        assert row.renewed == (row.renew_draw <= (row.act_renewal_prob or 0))
        assert row.movement == (movement if row.renewed else None)
    bin_counts = Counter((row.renew_draw // 25, row.move_draw // 25) for row in rows)
    for bin_index in range(16):
        assert_within_five_sigma(bin_counts[divmod(bin_index, 4)], [1 / 16] * len(rows))
    renewed = collect_sorted(
        queries.renewal_orders(spark, data_dir),
        "account_id",
        "product_id",
        "start_date",
    )
    assert renewed == sort_rows(row[:3] for row in rows if row.renewed)


def test_downsell_keeps_at_least_one_seat_and_leap_day_term_ends_feb_28(spark, awkward):
    inputs = Inputs(spark, awkward)
    inputs.products = create_df(
        spark, [(1, 1, None)], "product_id bigint, ptype_id bigint, intro_date date"
    )
    inputs.day_curves = inputs.day_curves.withColumn("prob", lit(200.0))
    inputs.quantity_curves = create_df(
        spark, [("renewal_down", 1, 5, 100.0, 100.0)], INPUT_SCHEMAS["quantity_curves"]
    )
    history = create_orders_df(
        spark,
        [make_order("2023-03-01", "2024-02-29", account=n, seats=n) for n in (1, 3, 8)],
    )
    settings = RunSettings(
        date(2024, 2, 1),
        renewal_upsell_prob=0,
        renewal_downsell_prob=100,
        addon_daily_prob=0,
    )
    renewed = collect_sorted(
        build_batch_from_full_history(history, inputs, settings),
        "account_id",
        "quantity",
        "start_date",
        "end_date",
    )
    assert renewed == [
        (*account_quantity, date(2024, 2, 29), date(2025, 2, 28))
        for account_quantity in [(1, 1), (3, 1), (8, 3)]
    ]


@pytest.mark.parametrize(
    "settings", [RunSettings(), HIGH_ACTIVITY_SETTINGS], ids=["default", "busy"]
)
def test_order_counts_are_within_tolerance_of_expected_values(spark, sample, settings):
    expected = queries.expected_daily_orders(spark, sample, settings).groupBy("branch")
    for branch, mean, variance in expected.agg(
        F.sum("expected_orders"), F.sum(col("std_dev") ** 2)
    ).collect():
        count = getattr(queries, f"{branch}_orders")(spark, sample, settings).count()
        assert abs(count - mean) <= 5 * variance**0.5 + 3, branch


def test_every_candidate_buys_at_100_percent_probability(spark, data_dir):
    settings = RunSettings(addon_daily_prob=100, base_recap_prob=100)
    key_columns = "account_id", "product_id", "end_date"
    addon_orders = queries.addon_orders(spark, data_dir, settings)
    assert collect_sorted(addon_orders, *key_columns) == collect_sorted(
        queries.addon_candidates(spark, data_dir), *key_columns
    )
    lapsed = queries.recapture_candidates(spark, data_dir, settings).filter(
        "act_recap_prob > 0"
    )
    assert collect_sorted(
        queries.recapture_orders(spark, data_dir, settings), *key_columns[:2]
    ) == collect_sorted(lapsed, *key_columns[:2])


def test_overlapping_recapture_bands_are_sampled_independently(spark):
    history = create_orders_df(
        spark,
        [
            make_order("2024-01-01", RUN_DATE - timedelta(days=30), account=n)
            for n in range(4000)
        ],
    )
    bands = create_df(
        spark, [(1, 30, 10), (30, 60, 10)], "min_days int, max_days int, recap_prob int"
    )
    recapture_histogram = Counter(
        Counter(
            collect_sorted(
                recapture.purchases(history, bands, HIGH_ACTIVITY_SETTINGS),
                "account_id",
            )
        ).values()
    )
    assert_within_five_sigma(recapture_histogram[1], [0.5] * 4000)
    assert_within_five_sigma(recapture_histogram[2], [0.25] * 4000)


def test_recapture_prefilter_does_not_change_orders(spark, sample, monkeypatch):
    prefiltered_result = collect_sorted(
        queries.recapture_orders(spark, sample, HIGH_ACTIVITY_SETTINGS)
    )
    monkeypatch.setattr(recapture, "is_relevant", lambda bands, runs: lit(True))
    assert prefiltered_result and prefiltered_result == collect_sorted(
        queries.recapture_orders(spark, sample, HIGH_ACTIVITY_SETTINGS)
    )


def test_recapture_prefilter_is_selective_with_many_bands(spark, sample):
    bands = create_df(
        spark,
        [(10 * band, 10 * band + 9, 3) for band in range(80)],
        INPUT_SCHEMAS["recap_bands"],
    )
    orders = Inputs(spark, sample).orders
    assert (
        0
        < orders.filter(recapture.is_relevant(bands, [RunSettings()])).count()
        < orders.count() / 10
    )


def test_sampled_buyers_are_eligible_customers(spark, data_dir):
    unpurchased_pairs = run_sql(
        load_reference_sql(queries.never_bought_pairs), data_dir
    )
    prob_by_product = dict(
        collect_sorted(
            queries.new_logo_probability(spark, data_dir), "product_id", "prob"
        )
    )
    sampled_buyers = queries.new_customer_pick(spark, data_dir).collect()
    assert sorted(row.product_id for row in sampled_buyers) == sorted(prob_by_product)
    for row in sampled_buyers:
        eligible = [
            customer
            for customer, product in unpurchased_pairs
            if product == row.product_id
        ]
        assert row.eligible_customers == len(eligible) and row.customer_id in (
            eligible or [None]
        )
        assert row.new_flag == (row.flag_draw <= (prob_by_product[row.product_id] or 0))
    flagged_pairs = [
        (row.customer_id, row.product_id)
        for row in sampled_buyers
        if row.new_flag and row.eligible_customers
    ]
    assert collect_sorted(
        queries.planned_new_logo_orders(spark, data_dir), "account_id", "product_id"
    ) == sort_rows(flagged_pairs)


def test_eligible_customers_are_sampled_uniformly(spark):
    customers = spark.range(5).toDF("customer_id")
    launched_products = spark.range(2000).toDF("product_id")
    history = create_orders_df(
        spark,
        [make_order("2025-01-01", None, account=4, product=n) for n in range(2000)],
    )
    sample_counts = Counter(
        collect_sorted(
            new_logos.sample_buyers(
                history, customers, launched_products, HIGH_ACTIVITY_SETTINGS
            ),
            "customer_id",
        )
    )
    assert sorted(sample_counts) == [(0,), (1,), (2,), (3,)]
    for count in sample_counts.values():
        assert_within_five_sigma(count, [0.25] * 2000)


def test_prefiltered_sampling_selects_same_buyers_even_for_saturated_products(
    spark, tmp_path
):
    customers = spark.range(5000).toDF("customer_id")
    launched_products = spark.range(1, 6).toDF("product_id")
    owner_counts = {1: 5000, 2: 4999, 3: 4990, 4: 2500}
    orders = [
        make_order("2025-01-01", None, account=n, product=product)
        for product, count in owner_counts.items()
        for n in range(count)
    ]
    history = create_orders_df(spark, orders)
    dim_customers = customers.withColumns(
        dict.fromkeys(["customer_name", "country_id", "cust_type_id"], lit(None))
    )
    inputs = Inputs(spark, tmp_path, dim_customers=dim_customers)
    relevant_orders = history.filter(
        new_logos.is_relevant(inputs, [HIGH_ACTIVITY_SETTINGS])
    )
    buyers = collect_sorted(
        new_logos.winners(
            history, relevant_orders, inputs, launched_products, HIGH_ACTIVITY_SETTINGS
        ),
        "product_id",
        "customer_id",
    )
    assert buyers == collect_sorted(
        new_logos.sample_buyers(
            history, customers, launched_products, HIGH_ACTIVITY_SETTINGS
        ),
        "product_id",
        "customer_id",
    )
    assert buyers[:2] == [(1, None), (2, 4999)]


@pytest.mark.parametrize(
    "settings", [RunSettings(), HIGH_ACTIVITY_SETTINGS], ids=["default", "busy"]
)
def test_prefiltered_and_full_history_produce_same_batch(spark, sample, settings):
    inputs = Inputs(spark, sample)
    full_history_batch = build_batch_from_full_history(inputs.orders, inputs, settings)
    assert collect_sorted(
        queries.order_batch_preview(spark, sample, settings)
    ) == collect_sorted(full_history_batch)


def test_scan_history_filters_out_most_orders(spark, sample):
    inputs = Inputs(spark, sample)
    assert (
        scan_history(inputs.orders, inputs, [RunSettings()]).relevant.count()
        < 0.15 * inputs.orders.count()
    )


def test_batch_depends_on_seed_but_not_row_order(spark, awkward):
    inputs = Inputs(spark, awkward)
    shuffled_inputs = Inputs(spark, awkward)
    for table in (
        "orders",
        "customers",
        "products",
        "pricing",
        "quantity_curves",
        "day_curves",
        "recap_bands",
    ):
        df = getattr(inputs, table)
        setattr(shuffled_inputs, table, df.repartition(3, F.hash(*df.columns)))
    baseline_batch = collect_sorted(
        build_batch_from_full_history(inputs.orders, inputs, HIGH_ACTIVITY_SETTINGS)
    )
    assert baseline_batch == collect_sorted(
        build_batch_from_full_history(
            shuffled_inputs.orders, shuffled_inputs, HIGH_ACTIVITY_SETTINGS
        )
    )
    assert baseline_batch != collect_sorted(
        build_batch_from_full_history(
            inputs.orders, inputs, replace(HIGH_ACTIVITY_SETTINGS, seed=7)
        )
    )


def test_curve_samples_are_consistent_with_random_draws(spark, data_dir):
    rows = collect_sorted(weighted_curve_sampling(spark, data_dir))
    rules = ReferenceRules(data_dir)
    assert [row[:2] for row in rows] == collect_sorted(
        Inputs(spark, data_dir).orders.distinct(), "contract_id", "product_id"
    )
    for _, product, quantity_draw, start_draw, *sampled_values in rows:
        assert sampled_values == [
            rules.quantity("new", product, quantity_draw),
            rules.start_delay(start_draw),
        ]
    bin_counts = Counter((row[2] // 10, row[3] // 10) for row in rows)
    for bin_index in range(100):
        assert_within_five_sigma(bin_counts[divmod(bin_index, 10)], [0.01] * len(rows))
