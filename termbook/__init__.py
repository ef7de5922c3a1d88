"""Order booking and recurring-revenue analytics for subscription contracts, on Spark."""

from termbook.settings import RunSettings
from termbook.sources.inputs import Inputs
from termbook.sources.warehouse import Warehouse

__all__ = ["Inputs", "RunSettings", "Warehouse"]
