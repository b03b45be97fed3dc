"""Column expressions shared by the operators (all JVM-side)."""

from loadgauge.functions.numeric import (
    exact_pct_value, half_even, snapped_trunc, trunc_long,
)
from loadgauge.functions.text import (
    fixed_decimals, py_float_text, strip_fences, strip_ws, thousands,
)

__all__ = [
    "exact_pct_value", "half_even", "snapped_trunc", "trunc_long",
    "fixed_decimals", "py_float_text", "strip_fences", "strip_ws", "thousands",
]
