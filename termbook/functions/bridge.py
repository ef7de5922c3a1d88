"""Revenue bridge categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

NEW = "New Customer"
LOST = "Lost Customer"
UPSELL = "Upsell"
DOWNSELL = "Downsell"
NO_CHANGE = "No Change"
UNDEFINED = "Undefined"


def bridge_category(opening: Column, closing: Column) -> Column:
    """Classify a customer's revenue movement between exact opening and closing amounts.

    The movement is undefined if either amount is null, or if they differ and neither is positive.
    """
    return (
        when(opening == closing, NO_CHANGE)
        .when((opening <= 0) & (closing > 0), NEW)
        .when((opening > 0) & (closing <= 0), LOST)
        .when((opening > 0) & (closing > opening), UPSELL)
        .when((closing > 0) & (closing < opening), DOWNSELL)
        .otherwise(UNDEFINED)
    )
