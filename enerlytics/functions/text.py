"""Rules over certificate free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall description fragments and the wall class each gives; case-sensitive
# substrings, checked in this order, first match wins.
WALL_RULES: tuple[tuple[str, str], ...] = (
    ("Cavity wall, as built, insulated", "Insulated Cavity Wall"),
    ("Cavity wall, filled cavity", "Insulated Cavity Wall"),
    ("Cavity wall, as built, no insulation", "Uninsulated Cavity Wall"),
    ("Solid brick, with external insulation", "Externally Insul. Solid Wall"),
    ("Solid brick, with internal insulation", "Internally Insul. Solid Wall"),
    ("Solid brick, as built, no insulation", "Uninsulated Solid Wall"),
)

# The seven main heating systems compared; case-sensitive substrings of the
# main heating description.
HEATING_SYSTEMS: tuple[str, ...] = (
    "Boiler and radiators, mains gas",
    "Boiler and radiators, oil",
    "Room heaters, electricity",
    "Air source heat pump, radiators, electric",
    "Electric underfloor heating",
    "Portable electric heaters assumed for most rooms",
    "Portable electric heating assumed for most rooms",
)


def classify_text(col: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Label of the first rule whose fragment ``col`` contains; null when none does."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("string")
    for fragment, label in reversed(list(rules)):
        expr = F.when(c.contains(fragment), F.lit(label)).otherwise(expr)
    return expr


def contains_any(col: str | Column, fragments: Sequence[str]) -> Column:
    """True when ``col`` contains any fragment (case-sensitive); null text gives false."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(False)
    for fragment in fragments:
        cond = cond | F.coalesce(c.contains(fragment), F.lit(False))
    return cond
