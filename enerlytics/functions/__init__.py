"""Column builders: calendar parts, text rules, codebooks, tariffs, RC parameters."""
from .text import HEATING_SYSTEMS, WALL_RULES, classify_text, contains_any
from .thermal import rc_parameters

__all__ = [
    "HEATING_SYSTEMS", "WALL_RULES", "classify_text",
    "contains_any", "rc_parameters",
]
