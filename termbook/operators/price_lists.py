"""Price lookups by effective date and quantity tier.

A price list is the set of a product's tiers that share an effective date, and is valid until the
product's next list. When several tiers cover a quantity, the one with the highest minimum sets the
price. Lists and tiers are split into non-overlapping ranges on the lookup side, so pricing any
number of orders takes a single hash join with no row fan-out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from termbook.operators.joins import look_up

# Sentinel bounds. Tier bounds are 32-bit integers, so no tier reaches either value.
_MIN_TIER_BOUND = -(2**63)
_MAX_TIER_BOUND = 2**63 - 1


def active_price_dates(pricing: DataFrame, as_of: date) -> DataFrame:
    """Return the effective date of each product's active price list. Products without one are omitted."""
    effective_pricing = pricing.filter(col("eff_date") <= as_of)
    return effective_pricing.groupBy(col("prod_id").alias("product_id")).agg(
        F.max("eff_date").alias("price_date")
    )


def build_price_lists(pricing: DataFrame) -> DataFrame:
    """Return one row per price list, with its ``tiers`` and ``valid_until`` (null for the latest list)."""
    tiers = collect_list(struct("min_qty", "max_qty", "unit_price"))
    price_lists = pricing.groupBy("prod_id", "eff_date").agg(tiers.alias("tiers"))
    return price_lists.withColumn(
        "valid_until",
        lead("eff_date").over(Window.partitionBy("prod_id").orderBy("eff_date")),
    )


def quantity_ranges(price_lists: DataFrame) -> DataFrame:
    """For each price list, split all possible quantities into ranges within which the same tiers apply.

    Adds ``from_qty`` and ``to_qty`` (both inclusive), and the applicable tiers as ``covering``.
    """
    exclusive_ends = transform(
        "tiers.max_qty", lambda max_qty: max_qty.cast("bigint") + 1
    )
    boundaries = concat(
        array(lit(_MIN_TIER_BOUND)),
        col("tiers.min_qty").cast("array<bigint>"),
        exclusive_ends,
    )
    from_qty = col("from_qty")
    return (
        price_lists.withColumn(
            "cuts", sort_array(array_distinct(array_compact(boundaries)))
        )
        .select("*", posexplode("cuts").alias("cut_no", "from_qty"))
        .select(
            *price_lists.columns,
            from_qty,
            coalesce(get("cuts", col("cut_no") + 1) - 1, lit(_MAX_TIER_BOUND)).alias(
                "to_qty"
            ),
            F.filter(
                "tiers", lambda tier: from_qty.between(tier["min_qty"], tier["max_qty"])
            ).alias("covering"),
        )
    )


def is_effective_on(as_of: Column) -> Column:
    """Return the join condition matching a row's ``product_id`` to its price list effective on ``as_of``."""
    not_superseded = col("valid_until").isNull() | (as_of < col("valid_until"))
    return (
        (col("product_id") == col("prod_id"))
        & (col("eff_date") <= as_of)
        & not_superseded
    )


def price_ranges(pricing: DataFrame) -> DataFrame:
    """Return the tier that sets the price, if any, for each product, date range and quantity range."""
    tier = array_max("covering")
    return quantity_ranges(build_price_lists(pricing)).select(
        "prod_id",
        "eff_date",
        "valid_until",
        "from_qty",
        "to_qty",
        tier["min_qty"].alias("min_qty"),
        tier["unit_price"].alias("unit_price"),
    )


def with_tier_price(
    df: DataFrame, ranges: DataFrame, as_of: Column, quantity: Column
) -> DataFrame:
    """Add the ``price_date`` of the list effective on ``as_of``, and its tier's ``min_qty`` and ``unit_price``.

    ``ranges`` is the output of ``price_ranges``. A gap in the current list never falls back to an older list.
    """
    in_range = coalesce(quantity, lit(_MIN_TIER_BOUND)).between(
        col("from_qty"), col("to_qty")
    )
    return look_up(df, ranges, is_effective_on(as_of) & in_range).select(
        *df.columns, col("eff_date").alias("price_date"), "min_qty", "unit_price"
    )
