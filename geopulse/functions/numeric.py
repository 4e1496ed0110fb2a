"""Exact decimal rounding of ratios.

Rounding a double with ``round`` is not portable: the double nearest to
23/40 = 0.575 is slightly below it, so some engines give 0.57 and others 0.58.
Reports here round the exact rational value instead, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_round_half_away(numerator: Column, denominator: Column, scale: int) -> Column:
    """Round ``numerator / denominator`` to ``scale`` decimals, half away from zero.

    Both inputs are integers (any integral type). With ``k = 10**scale`` the
    rounded value is ``q / k`` where ``q = (2·k·|n| + d) div (2·d)`` carries the
    sign of ``n`` (for positive ``d``). Computed in DECIMAL(38, 0), so no
    intermediate overflows for any BIGINT inputs. NULL when the denominator is
    NULL or 0, or the numerator is NULL.
    """
    k = 10**scale
    n = numerator.cast("decimal(38,0)")
    d = F.nullif(denominator.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    top = F.lit(2 * k).cast("decimal(38,0)") * F.abs(n) + F.abs(d)
    bottom = F.lit(2).cast("decimal(38,0)") * F.abs(d)
    # Exact integer division: subtract the remainder first, so the decimal
    # quotient has no fraction to round.
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    return (sign * q).cast("double") / F.lit(float(k))
