"""Entry points for the revenue reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termbook.functions.dates import last_closed_month_end
from termbook.functions.terms import SUBSCRIPTION
from termbook.plans.revenue import accounts, bridges, estimates, rollups, snapshots
from termbook.plans.revenue.steps import dense_steps, sparse_steps
from termbook.settings import DEFAULT_RUN_DATE
from termbook.sources.inputs import Inputs


def arr_bridge_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    partition_by_month: bool = False,
) -> DataFrame:
    """Rebuild the snapshot, movement and bridge tables, and return the stored bridge.

    The bridge has one row per account and month end with an active order, containing the opening,
    closing, change and category. This is the sparse form, which omits lapses. Writes
    ``arr_monthly_snapshot``, ``arr_bop_eop`` and ``arr_bridge``.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    return bridges.write_analysis_tables(
        inputs.warehouse, inputs.orders, partition_by_month
    )["arr_bridge"]


def month_end_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date spine of month ends covering all contract terms.

    The spine has no gaps, so reports can be joined to it to show empty months.
    """
    return snapshots.build_month_end_spine(Inputs(spark, data_dir).orders)


def arr_monthly_snapshot(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Return each subscription's recurring revenue at every month end on which it is active.

    Future months are included by default. Set ``through`` to any date in the last month to include.
    """
    return snapshots.build_snapshot(
        sparse_steps(Inputs(spark, data_dir).orders, through)
    )


def arr_bop_eop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's movement relative to its previous active month.

    Months without an active order have no row, so a reactivated subscription opens with its
    pre-lapse value. Values are null where no order has an amount.
    """
    return snapshots.compute_movements(sparse_steps(Inputs(spark, data_dir).orders))


def arr_bop_eop_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's movement relative to the previous calendar month.

    A lapse adds a row that closes at 0, so a subscription's changes sum to 0. Null amounts are
    treated as 0.
    """
    return snapshots.compute_movements(
        dense_steps(Inputs(spark, data_dir).orders, SUBSCRIPTION)
    )


def arr_bridge_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each customer's revenue change relative to the previous calendar month.

    Unlike the sparse bridge, this includes churned customers, and each month's opening equals the
    previous month's closing. Orders without an account are grouped as one customer.
    """
    return bridges.dense_bridge(Inputs(spark, data_dir).orders)


def arr_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company's monthly revenue waterfall from opening to closing balance.

    The five change columns match the dense bridge categories, with losses as negative values.
    Changes between two non-positive amounts, such as credits, are reported as ``other_arr``.
    """
    return bridges.build_waterfall(Inputs(spark, data_dir).orders)


def arr_bridge_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue gains and losses by customer type and region.

    Returns the account count and total change per month, segment and dense bridge category.
    Customers with an unknown type or region are grouped into separate segments.
    """
    inputs = Inputs(spark, data_dir)
    return bridges.bridge_by_segment(inputs.orders, inputs.customers, inputs.countries)


def arr_movement_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's monthly change into new logos, cross-sells, win-backs, upsells, downsells and lapses.

    Returns the subscription count and total change per month, product and ``movement``. A
    subscription is active only while its revenue is positive.
    """
    return bridges.movements_by_product(Inputs(spark, data_dir).orders)


def arr_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's opening balance in the sparse bridge with the previous month's closing.

    The difference is explained by ``dropped_value``, from lapsed subscriptions, and ``stale_value``,
    from reactivated subscriptions that open with their pre-lapse value.
    """
    return bridges.reconcile_sparse_bridge(Inputs(spark, data_dir).orders)


def bridge_category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the sparse and dense bridges categorise customers.

    Returns the account count per month and category pair, showing how much churn the sparse form omits.
    """
    return bridges.compare_categories(Inputs(spark, data_dir).orders)


def deferred_revenue_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate contract amounts by day to compute billed, earned and deferred revenue per month.

    Returns one row per product and month with an active, priced term. ``deferred`` is the
    month-end balance.
    """
    return rollups.deferral_schedule(Inputs(spark, data_dir).orders)


def annualized_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked amounts with their annualized rate, which differs for terms other than one year.

    Returns one row per product and month end. Neither figure is divided by twelve, and orders with
    a null amount are excluded.
    """
    return rollups.annualize_revenue(Inputs(spark, data_dir).orders)


def arr_restatement(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the impact of backdated orders on the revenue of closed months.

    For each product and month end, ``reported_arr`` includes only the orders booked by that date,
    while ``restated_arr`` includes all orders.
    """
    return rollups.compute_restatement(
        Inputs(spark, data_dir).orders, last_closed_month_end(as_of)
    )


def daily_active_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active seats and accounts per product and day.

    Each product has a row for every day from its first start date to its last active day, with gaps
    zero-filled. An account with overlapping terms is counted once.
    """
    return rollups.daily_seats(Inputs(spark, data_dir).orders)


def arr_by_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, seats and accounts by product family and type.

    Rolled-up and unknown ids are both null, so use ``product_level`` to distinguish them. An account
    is counted once per group, regardless of how many products it has in that group.
    """
    inputs = Inputs(spark, data_dir)
    return rollups.rollup_by_product_hierarchy(
        inputs.orders, inputs.products, inputs.names
    )


def arr_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and accounts from country level to the company total.

    Rolled-up and unknown ids are both null, so use ``geo_level`` to distinguish them. Orders from
    unknown customers are included, so every level has the same total.
    """
    inputs = Inputs(spark, data_dir)
    return rollups.rollup_by_geography(
        inputs.orders, inputs.customers, inputs.countries, inputs.names
    )


def revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute twelve-month net, gross and logo retention for every closed month.

    All three are based on the accounts that were paying a year earlier. Net retention is their
    current revenue divided by their prior-year revenue, gross retention excludes expansion, and logo
    retention is the share still paying.
    """
    return accounts.compute_retention(
        Inputs(spark, data_dir).orders, last_closed_month_end(as_of)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute account and revenue retention for each monthly cohort of new customers.

    Returns one row per cohort and closed month, starting from the cohort month. An account that
    churns and reactivates stays in its original cohort.
    """
    return accounts.build_cohorts(
        Inputs(spark, data_dir).orders, last_closed_month_end(as_of)
    )


def top_bridge_movers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE, count: int = 10
) -> DataFrame:
    """Return the customers with the largest gains and losses in each closed month.

    Each month has up to ``count`` rows per ``direction``. Ties are broken by ascending account id.
    """
    inputs = Inputs(spark, data_dir)
    return accounts.top_movers(
        inputs.orders, inputs.customers, last_closed_month_end(as_of), count
    )


def arr_concentration(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank paying customers in the last closed month to measure revenue concentration.

    Returns one row per account with positive revenue, with its revenue share and the cumulative
    share up to and including its rank.
    """
    return accounts.compute_concentration(
        Inputs(spark, data_dir).orders, last_closed_month_end(as_of)
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts at each month end and over the trailing twelve months.

    Returns one row per product and month end, plus a monthly total row with a null product. The
    standard error is below 1%.
    """
    return estimates.estimate_active_accounts(Inputs(spark, data_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per product and year.

    The row count is exact. Each quantile has a relative rank error of at most 0.1%.
    """
    return estimates.order_value_quantiles(Inputs(spark, data_dir).orders)


def approx_account_arr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of revenue per paying customer at each month end.

    The account count is exact. Each quantile has a relative rank error of at most 0.1%.
    """
    return estimates.account_revenue_quantiles(Inputs(spark, data_dir).orders)
