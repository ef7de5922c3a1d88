"""Backfill of missing contract amounts from the price lists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from termbook.functions.money import prorated_amount, yearly_amount
from termbook.functions.terms import has_term, is_one_year_term, term_days
from termbook.operators.orders import deduplicate_contracts
from termbook.plans.pricing.list_prices import with_list_price_at_booking
from termbook.sources.order_book import OrderBook

logger = logging.getLogger(__name__)


def _with_filled_amount(orders: DataFrame, pricing: DataFrame) -> DataFrame:
    price = col("unit_price")
    seats = col("quantity")
    yearly = yearly_amount(price, seats)
    prorated = prorated_amount(price, seats, term_days())
    amount = when(is_one_year_term(), yearly).when(has_term(), prorated)
    return with_list_price_at_booking(orders, pricing).withColumn(
        "filled_amount", amount
    )


def fill_amounts(orders: DataFrame, pricing: DataFrame) -> DataFrame:
    """Fill null contract amounts with the list amount at booking, prorated unless the term is one year.

    ``amount_filled`` flags the rows that were filled.
    """
    amount = col("contract_amount")
    filled = col("filled_amount")
    updates = {
        "amount_filled": amount.isNull() & filled.isNotNull(),
        "contract_amount": coalesce(amount, filled),
    }
    return (
        _with_filled_amount(orders, pricing)
        .withColumns(updates)
        .select(*orders.columns, "amount_filled")
    )


def backfill_amounts(
    orders: DataFrame, pricing: DataFrame, target: OrderBook
) -> DataFrame:
    """Write the output of ``fill_amounts``, and return each contract that had a null amount with its filled value.

    ``target`` is either a new table or the one that ``orders`` was read from. In the latter case only the
    month partitions with fillable amounts are overwritten, so the backfill is idempotent.
    """
    missing = _with_filled_amount(
        orders.filter(col("contract_amount").isNull()), pricing
    )
    if not target.exists():
        target.append(fill_amounts(orders, pricing))
    elif months := target.partitions_of(
        missing.filter(col("filled_amount").isNotNull())
    ):
        target.replace_partitions(
            months,
            target.read(()),
            unchanged=fill_amounts(target.read(months), pricing),
        )
    else:
        logger.info("no missing amount can be filled")
    return deduplicate_contracts(missing).select(
        "contract_id", "unit_price", "filled_amount"
    )
