"""Column expressions built only from ``pyspark.sql.functions`` so they stay in codegen."""

from adpulse.functions.numbers import whole_number
from adpulse.functions.rates import click_rate, position_normalize, null_safe_match, \
    sort_key_asc, sort_key_desc

__all__ = ["whole_number", "click_rate", "position_normalize", "null_safe_match",
           "sort_key_asc", "sort_key_desc"]
