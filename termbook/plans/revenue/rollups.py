"""Revenue and seat rollups by product, product hierarchy and geography."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from termbook.functions.dates import month_end, month_number
from termbook.functions.money import (
    DAYS_PER_YEAR,
    TOTAL,
    monthly_amount,
    ratio,
    sum_or_zero,
    total,
)
from termbook.functions.terms import (
    SUBSCRIPTION,
    has_account,
    has_term,
    is_one_year_term,
    term_days,
)
from termbook.operators import intervals
from termbook.operators.intervals import explode_periods, totals_per_period
from termbook.operators.joins import look_up
from termbook.operators.orders import day_intervals, month_intervals
from termbook.plans.revenue.steps import dense_steps

# Grouping columns for each level of each hierarchy.
PRODUCT_LEVELS = {
    "family_type": ["pfamily_id", "ptype_id"],
    "family": ["pfamily_id"],
    "type": ["ptype_id"],
    "total": [],
}
GEO_LEVELS = {
    "country": ["region_id", "subregion_id", "country_id"],
    "subregion": ["region_id", "subregion_id"],
    "region": ["region_id"],
    "total": [],
}


def annualize_revenue(orders: DataFrame) -> DataFrame:
    """Return booked and annualized amounts per product and month end."""
    amount = col("contract_amount")
    annual_rate = amount.cast("double") * when(is_one_year_term(), 1.0).otherwise(
        DAYS_PER_YEAR / term_days()
    )
    measures = {
        "order_rows": lit(1),
        "booked_amount": amount,
        "annual_rate": annual_rate,
    }
    priced_terms = month_intervals(orders.filter(amount.isNotNull()))
    return totals_per_period(priced_terms, ["product_id"], measures, "month").select(
        "product_id",
        month_end("month").alias("month_end"),
        "order_rows",
        col("booked_amount").cast(TOTAL),
        "annual_rate",
    )


def compute_restatement(orders: DataFrame, last_closed: date) -> DataFrame:
    """Compare each closed month's revenue as reported at month end with its value restated for backdated orders."""
    interval_totals = (
        month_intervals(orders, last_closed)
        .groupBy(
            "product_id",
            "since",
            "until",
            month_number("contract_date").alias("booked"),
        )
        .agg(F.sum("contract_amount").alias("amount"), count("*").alias("order_rows"))
    )
    is_backdated = col("booked") > col("month")
    amount = col("amount")
    return (
        interval_totals.withColumn("month", explode_periods())
        .groupBy("product_id", month_end("month").alias("month_end"))
        .agg(
            monthly_amount(sum_or_zero(when(~is_backdated, amount))).alias(
                "reported_arr"
            ),
            monthly_amount(sum_or_zero(amount)).alias("restated_arr"),
            monthly_amount(sum_or_zero(when(is_backdated, amount))).alias("adjustment"),
            sum_or_zero(when(is_backdated, col("order_rows"))).alias("backdated_rows"),
        )
    )


def deferral_schedule(orders: DataFrame) -> DataFrame:
    """Compute billed, earned and deferred revenue per product and month.

    Each amount is billed on the first day of its term and recognised daily on a straight-line basis.
    """
    term_totals = (
        orders.filter(has_term() & col("contract_amount").isNotNull())
        .groupBy("product_id", "start_date", "end_date")
        .agg(F.sum("contract_amount").alias("amount"))
        .withColumns(
            {
                "since": month_number("start_date"),
                "until": month_number(date_sub("end_date", 1)) + 1,
            }
        )
        .withColumn("per_day", ratio("amount", term_days()))
    )
    month = col("month")
    period_start = greatest("start_date", date_add(month_end(month - 1), 1))
    period_end_exclusive = least("end_date", date_add(month_end(month), 1))
    return (
        term_totals.withColumn("month", explode_periods())
        .groupBy("product_id", month_end(month).alias("month_end"))
        .agg(
            total(when(month == col("since"), col("amount"))).alias("billed"),
            F.sum(col("per_day") * datediff(period_end_exclusive, period_start)).alias(
                "earned"
            ),
            F.sum(col("per_day") * datediff("end_date", period_end_exclusive)).alias(
                "deferred"
            ),
        )
    )


def daily_seats(orders: DataFrame) -> DataFrame:
    """Count active seats, orders and distinct accounts per product and day, from its first to its last active day."""
    terms = day_intervals(orders)
    longest_terms = intervals.longest_interval_per_start(
        terms.filter(has_account()), SUBSCRIPTION
    )
    account_intervals = intervals.trim_overlaps(longest_terms, SUBSCRIPTION).withColumn(
        "accounts", lit(1)
    )
    combined = terms.withColumn("order_rows", lit(1)).unionByName(
        account_intervals, allowMissingColumns=True
    )
    measures = {
        "seats": col("quantity").cast("bigint"),
        "order_rows": col("order_rows"),
        "accounts": col("accounts"),
    }
    changes = intervals.compute_net_changes(combined, ["product_id"], measures)
    daily_totals = intervals.accumulate_changes(
        changes, ["product_id"], list(measures)
    ).withColumn("day", explode_periods())
    return daily_totals.select(
        "product_id", date_from_unix_date("day").alias("active_date"), *measures
    )


def _explode_levels(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Replicate each row once per zero-based ``level``, nulling the id columns rolled up at that level.

    Unlike grouping sets, this preserves the partitioning of ``df``.
    """
    levels_by_col = {
        id_col: [i for i, id_cols in enumerate(levels.values()) if id_col in id_cols]
        for id_col in chain(*levels.values())
    }
    exploded = df.withColumn("level", explode(lit(list(range(len(levels))))))
    return exploded.withColumns(
        {
            id_col: when(col("level").isin(indices), col(id_col))
            for id_col, indices in levels_by_col.items()
        }
    )


def _level_name(levels: dict[str, list[str]]) -> Column:
    return get(lit(list(levels)), "level")


def with_dimension_names(
    df: DataFrame, names: DataFrame, *dimensions: str
) -> DataFrame:
    """Add a ``<dimension>_name`` column for each dimension by looking up its ``<dimension>_id``."""
    for dimension in dimensions:
        entries = names.filter(col("list_name") == dimension).select(
            "entry_id", "entry_name"
        )
        df = look_up(
            df, entries.toDF(f"{dimension}_id", f"{dimension}_name"), f"{dimension}_id"
        )
    return df


def rollup_by_product_hierarchy(
    orders: DataFrame, products: DataFrame, names: DataFrame
) -> DataFrame:
    """Aggregate revenue, seats and distinct accounts per month end at each level in ``PRODUCT_LEVELS``.

    Revenue and seats are additive across levels. Distinct account counts are not, so each account's
    overlapping terms are trimmed within each group before counting.
    """
    id_cols = PRODUCT_LEVELS["family_type"]
    group_cols = ["level", *id_cols]
    terms = look_up(
        month_intervals(orders), products.select("product_id", *id_cols), "product_id"
    )
    interval_totals = terms.groupBy(*id_cols, "since", "until").agg(
        F.sum("contract_amount").alias("amount"), F.sum("quantity").alias("seats")
    )
    longest_terms = intervals.longest_interval_per_start(
        terms.filter(has_account()), ["account_id", *id_cols]
    )
    terms_by_level = _explode_levels(
        longest_terms.repartition("account_id"), PRODUCT_LEVELS
    )
    account_intervals = intervals.trim_overlaps(
        terms_by_level, ["account_id", *group_cols]
    ).withColumn("accounts", lit(1))
    combined = _explode_levels(interval_totals, PRODUCT_LEVELS).unionByName(
        account_intervals, allowMissingColumns=True
    )
    totals = totals_per_period(
        combined,
        group_cols,
        {name: col(name) for name in ("amount", "seats", "accounts")},
        "month",
    )
    return with_dimension_names(totals, names, "pfamily", "ptype").select(
        month_end("month").alias("month_end"),
        _level_name(PRODUCT_LEVELS).alias("product_level"),
        *id_cols,
        "pfamily_name",
        "ptype_name",
        monthly_amount(zeroifnull("amount")).alias("monthly_arr"),
        zeroifnull("seats").alias("seats"),
        zeroifnull("accounts").alias("accounts"),
    )


def rollup_by_geography(
    orders: DataFrame, customers: DataFrame, countries: DataFrame, names: DataFrame
) -> DataFrame:
    """Aggregate revenue and accounts per month end at each level in ``GEO_LEVELS``.

    Each account belongs to one country, so account counts are additive across these levels.
    """
    id_cols = GEO_LEVELS["country"]
    account_countries = customers.select(
        col("customer_id").alias("account_id"), col("country_id").alias("home")
    )
    active_steps = (
        dense_steps(orders, ["account_id"])
        .filter(col("order_rows") > 0)
        .join(account_countries, "account_id", "left")
    )
    measures = {"amount": col("amount"), "accounts": has_account().cast("int")}
    country_totals = totals_per_period(active_steps, ["home"], measures, "month")
    with_geography = look_up(
        country_totals, countries.select(id_cols), col("home") == col("country_id")
    )
    totals = (
        _explode_levels(with_geography, GEO_LEVELS)
        .groupBy("month", _level_name(GEO_LEVELS).alias("geo_level"), *id_cols)
        .agg(
            monthly_amount(F.sum("amount")).alias("monthly_arr"),
            F.sum("accounts").alias("accounts"),
        )
    )
    with_names = look_up(
        with_dimension_names(totals, names, "region", "subregion"),
        countries.select("country_id", "country_name"),
        "country_id",
    )
    geo_name_exprs = [
        when(col("geo_level") == level, col(f"{level}_name"))
        for level in GEO_LEVELS
        if level != "total"
    ]
    return with_names.select(
        month_end("month").alias("month_end"),
        "geo_level",
        *id_cols,
        coalesce(*geo_name_exprs).alias("geo_name"),
        "monthly_arr",
        "accounts",
    )
