"""Freight cost benchmarking on Spark: estimate what in-house fleet orders would have cost with outside carriers."""

from lanemark.params import Params
from lanemark.plans.model import FreightModel
from lanemark.sources.extracts import Extracts
from lanemark.sources.warehouse import Warehouse

__all__ = ["Extracts", "FreightModel", "Params", "Warehouse"]
