"""Weights for log events.

Weights are fixed-point integers in hundredths. Sums are therefore exact regardless of the order in
which partitions are aggregated, and ties between clusters are unaffected by rounding.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT_SCALE = 100

# Place affinity: every event contributes 0.15, and a booking adds another 0.85.
BOOKING_WEIGHT = 0.85
EVENT_WEIGHT = 0.15


def hundredths(value: float) -> Column:
    """Convert `value` to a bigint literal in hundredths."""
    scaled = Decimal(str(value)) * WEIGHT_SCALE
    if scaled != int(scaled):
        raise ValueError(f"a weight can have at most two decimals, not {value}")
    return F.lit(int(scaled)).cast("long")


@dataclass(frozen=True)
class Weighting:
    """Parameters of the event weight `month ** power * (base + boost * is_booking)`."""

    base: float
    boost: float
    power: int


# Weighting schemes for history matching: month only, recency and booking, and booking only.
BY_MONTH = Weighting(base=1, boost=0, power=1)
RECENCY = Weighting(base=3, boost=17.6, power=2)
FLAT = Weighting(base=3, boost=5.56, power=0)


def event_weight(
    month: Column, is_booking: Column, weighting: Weighting = RECENCY
) -> Column:
    """Compute an event's weight in hundredths from its month index and booking flag."""
    weight = hundredths(weighting.base)
    if weighting.boost:
        weight = weight + hundredths(weighting.boost) * is_booking
    for _ in range(weighting.power):
        weight = weight * month
    return weight


def affinity_score(
    n_bookings: Column,
    n_events: Column,
    per_booking: float = BOOKING_WEIGHT,
    per_event: float = EVENT_WEIGHT,
) -> Column:
    """Compute the affinity score in hundredths. `n_events` includes the bookings."""
    return hundredths(per_booking) * n_bookings + hundredths(per_event) * n_events
