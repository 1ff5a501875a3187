"""Numeric derivations used by the flight analysis table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, 1 = Monday to 7 = Sunday.
WEEKDAY_NAMES = {1: "Monday", 2: "Tuesday", 3: "Wednesday", 4: "Thursday", 5: "Friday",
                 6: "Saturday", 7: "Sunday"}


def weekday_name(c: Column) -> Column:
    pairs = []
    for k, v in WEEKDAY_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c.cast("int"))


def clip_log1p(c: Column) -> tuple[Column, Column]:
    """(max(0, x) with null as 0, ln(1 + that))."""
    pos = F.greatest(F.lit(0.0), F.coalesce(c.cast("double"), F.lit(0.0)))
    return pos, F.log1p(pos)


def hhmm_to_hours(c: Column) -> Column:
    """1330 -> 13.5; no validation, so 2400 gives 24.0."""
    return F.floor(c / 100).cast("double") + F.pmod(c, F.lit(100)).cast("double") / 60.0


def rate_per_hour(distance: Column, minutes: Column) -> Column:
    """distance / minutes * 60; +/-Infinity for x / 0, null for 0 / 0 or a null input."""
    d = distance.cast("double")
    m = minutes.cast("double")
    inf = F.lit(float("inf"))
    return (F.when(d.isNull() | m.isNull(), F.lit(None).cast("double"))
            .when((m == 0) & (d == 0), F.lit(None).cast("double"))
            .when((m == 0) & (d > 0), inf)
            .when(m == 0, -inf)
            .otherwise(d / m * 60.0))
