"""First-order (resistance-capacitance) thermal parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rc_parameters(a1: Column, a2: Column, a3: Column, dt_h: float) -> dict[str, Column]:
    """Time constant, capacitance, resistance and solar gain from fitted coefficients.

    ``tau_h = dt/a1``, ``c = dt/a2``, ``r = tau_h/c``, ``g = a3/a2``; a zero
    divisor gives null.
    """
    dt = F.lit(float(dt_h))
    tau = F.try_divide(dt, a1)
    cap = F.try_divide(dt, a2)
    return {"tau_h": tau, "c": cap, "r": F.try_divide(tau, cap), "g": F.try_divide(a3, a2)}
