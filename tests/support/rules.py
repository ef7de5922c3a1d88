"""Plain Python reference implementation of a dataset's curve and price lookups."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

from tests.support.compare import connect_duckdb


def add_one_year(day: date | None) -> date | None:
    return day and day.replace(
        year=day.year + 1, day=min(day.day, 28) if day.month == 2 else day.day
    )


class ReferenceRules:
    def __init__(self, data_dir: str) -> None:
        conn = connect_duckdb(data_dir)
        self.tiers = conn.sql(
            "SELECT prod_id, eff_date, min_qty, max_qty, unit_price FROM dim_pricing"
        ).fetchall()
        self.delays = conn.sql(
            "SELECT day_count, running_total FROM day_curves WHERE curve = 'start' AND running_total IS NOT NULL"
        ).fetchall()
        self.quantities = defaultdict(list)
        for curve, product, seats, total in conn.sql(
            "SELECT curve, product_id, quantity, running_total "
            "FROM quantity_curves JOIN dim_products USING (ptype_id) WHERE running_total IS NOT NULL"
        ).fetchall():
            self.quantities[curve, product].append((seats, total))

    def quantity(self, curve: str, product: int, draw: float) -> int | None:
        return min(
            (
                seats
                for seats, total in self.quantities[curve, product]
                if total >= draw
            ),
            default=None,
        )

    def start_delay(self, draw: float) -> int | None:
        return max((days for days, total in self.delays if total >= draw), default=None)

    def price(self, product: int, as_of: date, seats: int | None) -> Decimal | None:
        candidate_tiers = [
            tier[1:] for tier in self.tiers if tier[0] == product and tier[1] <= as_of
        ]
        latest_eff_date = max(
            (eff_date for eff_date, *_ in candidate_tiers), default=None
        )
        matching_prices = {
            min_qty: price
            for eff_date, min_qty, max_qty, price in candidate_tiers
            if eff_date == latest_eff_date
            and None not in (seats, max_qty)
            and min_qty <= seats <= max_qty
        }
        return matching_prices[max(matching_prices)] if matching_prices else None
