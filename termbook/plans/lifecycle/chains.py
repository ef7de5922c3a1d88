"""Resolve renewal chains.

A position's parent is the position of the same subscription that ends on its start date.
Traversing parents with self-joins would shuffle all positions once per level. However, a chain
is confined to one subscription, and a subscription has at most one position per calendar day,
regardless of its order count. Each subscription's positions are therefore collected into an array,
where the chains are resolved by pointer doubling, in about ``n log n`` steps for any depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    collect_list,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from termbook.functions.money import TOTAL, total
from termbook.functions.terms import POSITION, SUBSCRIPTION, is_traceable


def _descending_powers_of_two(length: Column) -> Column:
    """Return the powers of two up to ``length``, in descending order."""
    exponents = sequence(F.length(F.bin(length)) - 1, lit(0))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def _find_position_index(end_date: Column) -> Column:
    """Binary search ``positions`` for ``end_date`` and return its index, or null if not found."""

    def get_end_date(index: Column) -> Column:
        return get("positions", index)["end_date"]

    def advance(index: Column, stride: Column) -> Column:
        return when(get_end_date(index + stride) <= end_date, index + stride).otherwise(
            index
        )

    return aggregate(
        "strides",
        lit(0),
        advance,
        lambda index: when(get_end_date(index) == end_date, index),
    )


def _chain_segment(
    parent_index: Column, renewals: Column, start: Column, amount: Column
) -> Column:
    """Build a struct with the resolved segment of a position's chain and the index of the position preceding it."""
    fields = {
        "before": parent_index,
        "renewals": renewals,
        "chain_start": start,
        "chain_amount": amount.cast(TOTAL),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _initial_segment(position: Column) -> Column:
    return _chain_segment(
        _find_position_index(position["term_start"]),
        lit(0),
        position["term_start"],
        position["amount"],
    )


def _extend_segments(stretches: Column, _stride: Column) -> Column:
    """Run one pointer-doubling step: merge each segment that hasn't reached its root with its parent segment."""

    def merge_with_parent(segment: Column) -> Column:
        parent = get(stretches, segment["before"])
        renewals = segment["renewals"] + parent["renewals"] + 1
        amount = segment["chain_amount"] + parent["chain_amount"]
        merged = _chain_segment(
            parent["before"], renewals, parent["chain_start"], amount
        )
        return when(segment["before"].isNull(), segment).otherwise(merged)

    return transform(stretches, merge_with_parent)


def trace_renewal_chains(orders: DataFrame) -> DataFrame:
    """Return each position with its renewal count since the original sale, chain start date and cumulative amount."""
    subscriptions = (
        orders.filter(is_traceable())
        .groupBy(POSITION)
        .agg(
            F.min("start_date").alias("term_start"),
            total("contract_amount").alias("amount"),
        )
        .groupBy(SUBSCRIPTION)
        .agg(
            sort_array(collect_list(struct("end_date", "term_start", "amount"))).alias(
                "positions"
            )
        )
        .withColumn("strides", _descending_powers_of_two(size("positions")))
    )
    chains = aggregate(
        "strides", transform("positions", _initial_segment), _extend_segments
    )
    exploded = subscriptions.select(
        *SUBSCRIPTION, inline(arrays_zip("positions", chains.alias("chain")))
    )
    return exploded.select(*SUBSCRIPTION, "positions.*", "chain.*").drop(
        "amount", "before"
    )
