"""Data quality checks for curves, price lists and referential integrity."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    first,
    get,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    size,
    stack,
    when,
    zeroifnull,
)

from termbook.functions.money import sum_or_zero
from termbook.operators.curves import CURVE_KEY, union_curve_outcomes, curve_window
from termbook.operators.joins import look_up
from termbook.operators.price_lists import (
    is_effective_on,
    build_price_lists,
    quantity_ranges,
)
from termbook.sources.inputs import Inputs

PERCENT_TOLERANCE = 0.000001

# Every price list should cover quantities from 1 up to this value.
MAX_TIER_QUANTITY = 9999


def check_curves(quantity_curves: DataFrame, day_curves: DataFrame) -> DataFrame:
    """Check that each curve sums to 100, has no missing outcomes, and matches its stored running totals."""
    prob = col("prob")
    stored = col("running_total")
    cumulative_window = curve_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    violations = {
        "bad_probs": count_if(prob.isNull() | (prob < 0)),
        "bad_running_totals": count_if(
            stored.isNull() | (F.abs(stored - col("summed")) > PERCENT_TOLERANCE)
        ),
        "missing_outcomes": greatest(F.max("outcome"), lit(0))
        - count_if(col("outcome") >= 1),
    }
    sums_to_100 = F.abs(col("prob_total") - 100) <= PERCENT_TOLERANCE
    return (
        union_curve_outcomes(quantity_curves, day_curves)
        .withColumn("summed", F.sum(zeroifnull(prob)).over(cumulative_window))
        .groupBy(CURVE_KEY)
        .agg(
            F.count("*").alias("outcomes"),
            max_by("summed", "place").alias("prob_total"),
            *(count.alias(name) for name, count in violations.items()),
        )
        .withColumn("valid", sums_to_100 & (greatest(*violations) == 0))
    )


def require_valid_curves(quantity_curves: DataFrame, day_curves: DataFrame) -> None:
    """Raise ``ValueError`` on invalid probabilities or totals. Missing outcomes pass, as sampling still works."""
    has_invalid_total = F.abs(col("prob_total") - 100) > PERCENT_TOLERANCE
    results = check_curves(quantity_curves, day_curves)
    if invalid_row := results.filter(
        has_invalid_total | (col("bad_probs") + col("bad_running_totals") > 0)
    ).first():
        raise ValueError(
            f"nothing was installed, as a curve doesn't add up: {invalid_row.asDict()}"
        )


def check_price_lists(pricing: DataFrame, orders: DataFrame) -> DataFrame:
    """Report each price list's tier gaps, overlaps and missing prices, and count the contracts booked under it."""
    keys = ["prod_id", "eff_date"]
    price_lists = build_price_lists(pricing)
    range_size = (
        least("to_qty", lit(MAX_TIER_QUANTITY)) - greatest("from_qty", lit(1)) + 1
    )
    covering_tier_count = size("covering")
    violations = {
        "unpriced_tiers": first(size(F.filter("tiers.unit_price", isnull))).cast(
            "bigint"
        ),
        "uncovered": sum_or_zero(when(covering_tier_count == 0, range_size)),
        "overlapping": sum_or_zero(when(covering_tier_count > 1, range_size)),
    }
    results = (
        quantity_ranges(price_lists)
        .filter((col("to_qty") >= 1) & (col("from_qty") <= MAX_TIER_QUANTITY))
        .groupBy(*keys, "valid_until")
        .agg(
            first(size("tiers")).cast("bigint").alias("tiers"),
            *(v.alias(name) for name, v in violations.items()),
        )
        .withColumn("valid", greatest(*violations) == 0)
    )
    order_counts = (
        look_up(
            orders,
            price_lists.drop("tiers"),
            is_effective_on(col("contract_date")),
            "inner",
        )
        .groupBy(keys)
        .agg(count_distinct("contract_id").alias("order_count"))
    )
    return results.join(order_counts, keys, "left").fillna(0, ["order_count"])


def _foreign_keys(inputs: Inputs) -> list[tuple[str, DataFrame, dict[str, DataFrame]]]:
    """Return each table's name, DataFrame, and a mapping from its foreign key columns to their valid ids."""

    def get_entry_ids(list_name: str) -> DataFrame:
        return inputs.names.filter(col("list_name") == list_name).select("entry_id")

    customers = inputs.customers.select("customer_id")
    products = inputs.products.select("product_id")
    countries = inputs.countries.select("country_id")
    return [
        (
            "contract_orders",
            inputs.orders,
            {"account_id": customers, "product_id": products},
        ),
        ("dim_pricing", inputs.pricing, {"prod_id": products}),
        (
            "dim_customers",
            inputs.customers,
            {"country_id": countries, "cust_type_id": get_entry_ids("cust_type")},
        ),
        (
            "dim_products",
            inputs.products,
            {
                "ptype_id": get_entry_ids("ptype"),
                "pfamily_id": get_entry_ids("pfamily"),
            },
        ),
        (
            "dim_country",
            inputs.countries,
            {
                "region_id": get_entry_ids("region"),
                "subregion_id": get_entry_ids("subregion"),
            },
        ),
    ]


def check_foreign_keys(inputs: Inputs) -> DataFrame:
    """Count the null and orphaned ids in every foreign key column.

    The referenced and valid ids of all columns are unioned and counted per id, so each table is scanned
    once, and hot keys are partially aggregated before the shuffle.
    """
    id_dfs, fk_names = [], []
    for table, df, references in _foreign_keys(inputs):
        fk_indexes = {
            column: lit(index) for index, column in enumerate(references, len(fk_names))
        }
        stack_args = chain(*((index, column) for column, index in fk_indexes.items()))
        id_dfs.append(df.select(stack(lit(len(fk_indexes)), *stack_args), lit(1)))
        id_dfs += [
            valid_ids.select(fk_indexes[column], "*", lit(0))
            for column, valid_ids in references.items()
        ]
        fk_names += [f"{table}.{column}" for column in references]
    # Add placeholder rows so a column is reported even if its table and the referenced table are both empty.
    id_dfs.append(
        inputs.spark.range(0, len(fk_names), numPartitions=1).select(
            "id", lit(None), lit(0)
        )
    )

    ref_count = col("uses")
    is_null = col("id").isNull()
    is_orphan = ~is_null & ~col("is_allowed")
    return (
        reduce(DataFrame.union, id_dfs)
        .toDF("number", "id", "uses")
        .groupBy("number", "id")
        .agg(
            bool_or(ref_count == 0).alias("is_allowed"), F.sum(ref_count).alias("uses")
        )
        .groupBy(get(lit(fk_names), col("number").cast("int")).alias("source_column"))
        .agg(
            F.sum(ref_count).alias("total_rows"),
            sum_or_zero(when(is_null, ref_count)).alias("null_rows"),
            sum_or_zero(when(is_orphan, ref_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )
