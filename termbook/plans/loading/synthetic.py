"""Generate synthetic customers to seed a new order history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod, split, xxhash64

from termbook.functions.draws import keyed_hash, uniform_choice
from termbook.operators.joins import look_up
from termbook.operators.ranking import number_by_hash

MIN_CUSTOMERS = 10_000

# Components of a synthetic company name: place name prefix and suffix, industry and legal form.
NAME_PARTS = {
    "stem": "Alder Birch Cinder Dun Elm Fern Glen Hazel Iron Juniper Kestrel Larch Moss Nettle Oak Pine",
    "ending": "bank brook by combe croft dale field ford gate haven holt mere ridge stead vale wick",
    "trade": "Analytics Brewing Cargo Clinics Energy Farms Finance Hotels Media Optics Robotics Textiles",
    "form": "Co. Group Holdings Inc. Ltd Partners",
}


def _with_uniform_pick(
    customers: DataFrame, options: DataFrame, seed: int
) -> DataFrame:
    """Add a column sampled uniformly from the single-column ``options``, or null if ``options`` is empty."""
    [column_name] = options.columns
    indexed_options = number_by_hash(options, xxhash64(column_name), "place")
    option_index = (
        pmod(
            keyed_hash(seed, f"customer {column_name}", "customer_id"),
            lit(max(options.count(), 1)),
        )
        + 1
    )
    return look_up(
        customers.withColumn("place", option_index), indexed_options, "place"
    ).drop("place")


def generate_customers(
    countries: DataFrame, names: DataFrame, count: int, seed: int
) -> DataFrame:
    """Generate customers with IDs 1 to ``count``, each with a uniformly sampled name, country and type."""
    name_parts = [
        uniform_choice(split(lit(words), " "), seed, f"customer {part}", "customer_id")
        for part, words in NAME_PARTS.items()
    ]
    name = concat_ws(" ", concat(*name_parts[:2]), *name_parts[2:])
    customers = (
        countries.sparkSession.range(1, count + 1)
        .toDF("customer_id")
        .withColumn("customer_name", name)
    )
    customer_types = names.filter(col("list_name") == "cust_type").select(
        col("entry_id").alias("cust_type_id")
    )
    return _with_uniform_pick(
        _with_uniform_pick(customers, countries.select("country_id"), seed),
        customer_types,
        seed,
    )
