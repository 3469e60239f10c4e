"""The lead-time formula: handling days by ship mode, plus transit days, plus noise."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ranges of handling days, [low, high), by ship mode. Unknown and null modes default to Standard Class.
HANDLING_DAYS = {
    "Same Day": (0, 1),
    "First Class": (1, 3),
    "Second Class": (3, 5),
    "Standard Class": (5, 9),
}
DEFAULT_MODE = "Standard Class"
EXPEDITED_MODES = ("Same Day", "First Class")
NOISE_DAYS = (-1, 2)
MILES_PER_DAY = 500


def _map_ship_mode(ship_mode: Column, range_fn: Callable[[int, int], float]) -> Column:
    value = F.lit(float(range_fn(*HANDLING_DAYS[DEFAULT_MODE])))
    for mode, day_range in HANDLING_DAYS.items():
        value = F.when(ship_mode == mode, float(range_fn(*day_range))).otherwise(value)
    return value


def handling_days(ship_mode: Column, draw: Column) -> Column:
    """Scale a uniform draw from [0, 1) to the ship mode's range of handling days."""
    return _map_ship_mode(ship_mode, lambda low, _: low) + draw * _map_ship_mode(
        ship_mode, lambda low, high: high - low
    )


def modelled_lead_days(base_days: Column, distance: Column, draw: Column) -> Column:
    """Return the lead time in whole days, rounded half to even and clamped at 0; null if the distance is null."""
    low, high = NOISE_DAYS
    days = F.rint(base_days + distance / MILES_PER_DAY + (low + draw * (high - low)))
    return F.when(distance.isNotNull(), F.greatest(days, F.lit(0.0)).cast("int"))


def planned_lead_days(ship_mode: Column, distance: Column) -> Column:
    """Return the planned lead time: the expected value of the formula before rounding."""
    mean_noise = sum(NOISE_DAYS) / 2
    return distance / MILES_PER_DAY + _map_ship_mode(
        ship_mode, lambda low, high: (low + high) / 2 + mean_noise
    )
