"""Per-message classifications used by the fleet questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.functions.numbers import fixed_point_text

ALERT_CODE = 4.0
COLD_BELOW = 10.0
HOT_ABOVE = 20.0


def failing(battery: Column) -> Column:
    """A message reports a failing drone when its battery reads exactly 0 (-0 included)."""
    return battery == F.lit(0.0)


def failing_as_written(battery: Column) -> Column:
    """Failing after the battery is written with one decimal, as the older archive does.

    ``|b| < 0.05`` is exactly the set of doubles that round to 0.0 at one
    decimal: the double nearest 0.05 lies just above it and rounds to 0.1.
    """
    return F.abs(battery) < F.lit(0.05)


def hemisphere(latitude: Column) -> Column:
    """'north' above the equator, 'south' below it, NULL on it."""
    return F.when(latitude > 0, F.lit("north")).when(latitude < 0, F.lit("south"))


def temperature_band(temperature: Column, cold_below: float = COLD_BELOW, hot_above: float = HOT_ABOVE) -> Column:
    """'cold' below ``cold_below``, 'hot' above ``hot_above``, NULL in between (bounds included)."""
    return (F.when(temperature < F.lit(float(cold_below)), F.lit("cold"))
            .when(temperature > F.lit(float(hot_above)), F.lit("hot")))


def drone_label(drone_id: Column) -> Column:
    """Display label of a drone: 'id:' and the id with six decimals, e.g. 'id:1.000000'."""
    return F.concat(F.lit("id:"), fixed_point_text(drone_id, 6))
