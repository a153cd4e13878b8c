"""Column expressions shared by the operators."""

from simguard.functions.columns import (
    exact_ratio_2dp,
    hour_bucket,
    is_mo,
    is_mt,
    location,
    round_half_away,
)
