"""Readable labels for codes and numbers, as map lookups inside the JVM."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.presets import DAY_NAMES, SERVICE_NAMES


def _lookup(mapping: dict, key: Column) -> Column:
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(table, key)


def service_name(code: Column, names: dict[str, str] | None = None) -> Column:
    """'Uber' for HV0003, 'Lyft' for HV0005, NULL for any other code."""
    return _lookup(names or SERVICE_NAMES, code)


def day_name(day_of_week: Column) -> Column:
    """Sunday..Saturday for day numbers 1..7 (Sunday = 1), NULL otherwise."""
    return _lookup({i + 1: n for i, n in enumerate(DAY_NAMES)}, day_of_week)


def marker_label(zone: Column, value: Column) -> Column:
    """'{zone} -> {value}' with the value printed to exactly two decimals, half up."""
    return F.concat(zone, F.lit(" -> "), F.format_string("%.2f", value))
