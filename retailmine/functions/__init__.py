"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from retailmine.functions.parsing import (
    country_key,
    customer_key,
    parse_number,
    parse_sale_time,
)
from retailmine.functions.numeric import round_half_even, scaled_minmax, scaled_zscore

__all__ = [
    "country_key",
    "customer_key",
    "parse_number",
    "parse_sale_time",
    "round_half_even",
    "scaled_minmax",
    "scaled_zscore",
]
