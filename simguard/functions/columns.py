"""Exact arithmetic and call-record column expressions.

Ratios are rounded to two decimals half away from zero on exact integer
arithmetic: doubles would round 100 * 23 / 160 = 14.375 down to 14.37. For a
numerator ``a`` and a positive denominator ``b`` the rounded hundredths are
``(200|a| + b) div 2b`` with the sign of ``a``; dividing that integer by 100.0
gives the double nearest the exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from simguard.schemas import MO, MT


def one_row(df: DataFrame) -> Row:
    """The single row of a global aggregate as driver-side values.

    Scalars such as class totals, score ranges or scaler statistics are attached to
    other rows as literals instead of through a join; the row has a fixed size.
    """
    row = df.first()
    if row is None:
        raise ValueError("expected a one-row aggregate, got no rows")
    return row


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative longs (the quotient of a multiple is exact in a double)."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def scaled_half_away(num, den, decimals: int = 2) -> Column:
    """num / den * 10**decimals rounded half away from zero, as a long; NULL when den is 0 or NULL."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    safe_den = F.when(den != 0, F.abs(den))
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1)).cast("long")
    magnitude = int_div(F.abs(num) * (2 * 10 ** decimals) + safe_den, safe_den * 2)
    return sign * magnitude


def hundredths_half_away(num, den) -> Column:
    """Integer hundredths of num / den rounded half away from zero; NULL when den is 0 or NULL."""
    return scaled_half_away(num, den, 2)


def exact_ratio(num, den, decimals: int = 2, scale: int = 1) -> Column:
    """scale * num / den as a double exact to ``decimals`` places, half away from zero; NULL if den is 0."""
    n = _col(num).cast("long") * scale if scale != 1 else _col(num)
    return (scaled_half_away(n, den, decimals) / F.lit(float(10 ** decimals))).cast("double")


def exact_ratio_2dp(num, den, scale: int = 1) -> Column:
    """scale * num / den as a double exact to 2 decimals, half away from zero; NULL if den is 0."""
    return exact_ratio(num, den, 2, scale)


def round_half_away(value, decimals: int) -> Column:
    """Round a double or decimal half away from zero through an exact decimal."""
    return F.round(_col(value).cast("decimal(38,12)"), decimals).cast("double")


def is_mo(call_type: str = "call_type") -> Column:
    """Outgoing call: the call type is exactly the MO value."""
    return F.col(call_type) == F.lit(MO)


def is_mt(call_type: str = "call_type") -> Column:
    """Incoming call: the call type is exactly the MT value."""
    return F.col(call_type) == F.lit(MT)


def location(lac: str = "lac", cell: str = "cell_id") -> Column:
    """Antenna key ``lac-cell``; NULL when either part is NULL (``concat``, never ``concat_ws``)."""
    return F.concat(F.col(lac), F.lit("-"), F.col(cell))


def hour_bucket(ts: str = "timestamp") -> Column:
    """Calendar hour of a zone-less timestamp as hours since the epoch, independent of the session zone."""
    return F.unix_date(F.to_date(F.col(ts))).cast("long") * 24 + F.hour(F.col(ts))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive ``datetime`` or ISO text, independent of any time zone."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: str, end: str) -> Column:
    """Microseconds from start to end of zone-less timestamp columns, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")
