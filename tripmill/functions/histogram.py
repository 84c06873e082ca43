"""Adaptive histograms, refined only where needed for an exact result.

A *range* is a row that represents all values of the ``_value`` column from ``_low`` to ``_high``, inclusive.
"""

BOUND_AGGREGATES = {"_low": "min(_value)", "_high": "max(_value)"}
IN_RANGE = "_value >= _low AND _value <= _high"
HAS_MULTIPLE_VALUES = "_low < _high"
# Bin index when a range is split into 1,024 equal-width bins. The minimum and maximum never share a bin.
LINEAR_BIN = "floor((_value - _low) / (_high - _low) * 1024)"

_EXPONENT_BOUND = 1100


def log_scale_bin(value: str, bins_per_doubling: int) -> str:
    """Return a log-scale bin index, non-decreasing in ``value``, with constant relative bin width."""
    magnitude = (
        f"least(coalesce(log2(abs({value})), 0), {_EXPONENT_BOUND}) + {_EXPONENT_BOUND}"
    )
    return f"CAST(sign({value}) * ({magnitude}) * {bins_per_doubling} AS INT)"
