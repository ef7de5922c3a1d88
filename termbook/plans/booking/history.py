"""Order history used as input to a booking run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize
from termbook.plans.booking import addons, new_logos, recapture, renewals
from termbook.settings import RunSettings
from termbook.sources.inputs import Inputs
from termbook.sources.schemas import ORDER_CONTENT_COLUMNS


@dataclass(frozen=True)
class OrderHistory:
    """The orders before a run date, and the small ``relevant`` subset that can affect its batch."""

    orders: DataFrame
    relevant: DataFrame

    def extended_by(self, batch: DataFrame) -> OrderHistory:
        new_orders = batch.select(ORDER_CONTENT_COLUMNS)
        return OrderHistory(
            self.orders.union(new_orders), self.relevant.union(new_orders)
        )


def scan_history(
    orders: DataFrame, inputs: Inputs, runs: Sequence[RunSettings]
) -> OrderHistory:
    """Materialize all orders that any branch of ``runs`` may need, in one scan and without a shuffle.

    A random draw depends only on its key, so it can be evaluated before any aggregation. The filter
    keeps orders in the renewal window, orders that haven't started, and orders with a sampled key.
    """
    predicates = run_concurrently(
        inputs.spark,
        partial(renewals.is_relevant, runs),
        partial(addons.is_relevant, runs),
        partial(recapture.is_relevant, inputs.recap_bands, runs),
        partial(new_logos.is_relevant, inputs, runs),
    )
    order_content = orders.select(ORDER_CONTENT_COLUMNS)
    return OrderHistory(
        order_content,
        materialize(order_content.filter(reduce(or_, predicates)), "history"),
    )
