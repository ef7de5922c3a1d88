"""Match renewals to their previous positions, regardless of arrival order.

A stream-stream join would keep all orders in state indefinitely, and would fan out each renewal to
every order in its position. Instead, term start and end events are stored in a table partitioned by
event month. Each micro-batch re-aggregates the positions on the affected dates and joins them to
their renewals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, count, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from termbook.cluster.parallel import run_concurrently
from termbook.cluster.scratch import materialize_partitioned
from termbook.cluster.sizes import broadcast_if_few_rows, repartition_if_large
from termbook.functions.terms import SUBSCRIPTION, is_traceable
from termbook.operators.joins import is_hot_key, join_salted
from termbook.sources.partitioned import KeyedTable, month_partition
from termbook.sources.warehouse import Warehouse
from termbook.streaming import runtime

MATCHES_SCHEMA = (
    "day date, contract_id bigint, previous_contract_id bigint, previous_orders bigint, "
    "previous_quantity bigint, quantity_change bigint"
)

_TERM_EVENTS_SCHEMA = "account_id bigint, product_id bigint, day date, is_end boolean, contract_id bigint, quantity int"
_MATCH_KEY = [*SUBSCRIPTION, "day"]


def match_table(warehouse: Warehouse) -> KeyedTable:
    """Return the renewal matches table, partitioned by the month of ``day``, the renewal's start date."""
    return warehouse.keyed_table(
        "renewal_matches",
        MATCHES_SCHEMA,
        ["day", "contract_id"],
        month_partition("day"),
    )


def to_term_events(orders_df: DataFrame) -> DataFrame:
    """Explode each valid order into a start event and an end event, with the event date in ``day``."""
    exploded_dates = posexplode(array("start_date", "end_date")).alias("is_end", "day")
    events_df = orders_df.filter(is_traceable()).select(
        *SUBSCRIPTION, "contract_id", "quantity", exploded_dates
    )
    return events_df.withColumn("is_end", col("is_end").cast("boolean"))


def match_renewals(events_df: DataFrame) -> DataFrame:
    """Join renewals to their aggregated predecessor orders.

    ``events_df`` must be deduplicated and contain all events for each subscription and date it covers.
    """
    end_events_df = events_df.filter("is_end")
    start_events_df = events_df.filter(~col("is_end"))
    positions_df = (
        repartition_if_large(end_events_df, *_MATCH_KEY)
        .groupBy(_MATCH_KEY)
        .agg(
            F.min("contract_id").alias("previous_contract_id"),
            count("*").alias("previous_orders"),
            F.sum("quantity").alias("previous_quantity"),
        )
    )
    matched_df = join_salted(
        start_events_df,
        positions_df,
        _MATCH_KEY,
        is_hot_key(start_events_df, _MATCH_KEY),
        "contract_id",
    )
    return matched_df.withColumn(
        "quantity_change", col("quantity") - col("previous_quantity")
    )


def start_matching(
    orders_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that matches renewals to their predecessors and upserts the results."""
    events_table = warehouse.partitioned_table(
        "renewal_match_terms", _TERM_EVENTS_SCHEMA, month_partition("day")
    )
    matches_table = match_table(warehouse)

    # Idempotent without a label: a replayed batch appends no duplicate events and computes the same matches.
    def write_batch(batch_df: DataFrame, _label: str) -> None:
        incoming_df = to_term_events(batch_df)
        # Skip the partition lookup on the first batch, often a full backfill, since nothing is stored yet.
        month_counts = (
            events_table.partitions_of(incoming_df) if events_table.exists() else {}
        )
        batch_keys_df = repartition_if_large(
            incoming_df.select(_MATCH_KEY), *_MATCH_KEY
        ).distinct()
        lookup_keys_df = (
            broadcast_if_few_rows(batch_keys_df, sum(month_counts.values()))
            if month_counts
            else batch_keys_df
        )
        existing_df = events_table.read(month_counts).join(
            lookup_keys_df, _MATCH_KEY, "left_semi"
        )
        combined_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
        grouped_events = repartition_if_large(
            combined_df, *incoming_df.columns
        ).groupBy(incoming_df.columns)
        events_df = materialize_partitioned(
            grouped_events.agg(bool_and("is_new").alias("is_new")), "edges", by="is_end"
        )
        new_events_df = events_df.filter("is_new")
        run_concurrently(
            batch_df.sparkSession,
            lambda: events_table.append(new_events_df),
            lambda: matches_table.upsert(match_renewals(events_df)),
        )

    return runtime.start(orders_df, matches_table, write_batch, trigger_interval)
