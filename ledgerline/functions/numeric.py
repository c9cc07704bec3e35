"""Column helpers for money, ratios and clamps.

ANSI mode is on, so every division goes through ``try_divide``; a ratio's behaviour on a
zero base (0 or null) is chosen explicitly by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c, precision: int = 22) -> Column:
    """Cast to a 2-place decimal of the given precision."""
    return col_(c).cast(f"decimal({precision},2)")


def zero_if_null(c) -> Column:
    return F.coalesce(col_(c), F.lit(0))


def ratio(num, den, scale: int = 4, when_no_base=None, positive_base: bool = True) -> Column:
    """``round(num / den, scale)`` as a double, rounding half up on the exact decimal quotient.

    When the base is not usable (null, zero, or not positive if ``positive_base``) the result
    is ``when_no_base`` (``None`` gives null).  Operands are narrowed to decimal(28,8) so the
    quotient keeps enough places to round once, not twice.
    """
    n = col_(num).cast("decimal(28,8)")
    d = col_(den).cast("decimal(28,8)")
    usable = (d > 0) if positive_base else (d != 0)
    q = F.round(F.try_divide(n, d), scale).cast("double")
    fallback = F.lit(when_no_base).cast("double")
    return F.when(usable, q).otherwise(fallback)


def clamp(c, low, high) -> Column:
    """Clamp between two bounds; a null input stays null (least/greatest would skip it)."""
    x = col_(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(low)), F.lit(high)))


def round_half_up(c, scale: int) -> Column:
    return F.round(col_(c), scale)
