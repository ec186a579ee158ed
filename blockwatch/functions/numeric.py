"""Rounding and ratio helpers shared by every summary.

Two rounding rules are in use:

* ``r2`` scales a double by 100, rounds half to even on the double and divides by 100, which is what
  a NumPy ``round(2)`` does.  ``rint`` is exact on doubles, so this is a plain expression.
* ``round1`` rounds the *exact* binary value of a double to one decimal, ties to even, as Python's
  ``round(v, 1)`` does.  ``v * 10`` can round onto a tie, so the rounding error of that product is
  recovered with Dekker's error-free product and used to break the tie correctly.

Ratios come in two flavours: the published tables leave ``n / 0`` infinite (``unguarded``), some
fill ``0 / 0`` with 0 and others leave it null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
_SPLITTER = 134217729.0  # 2**27 + 1, Dekker's splitting constant for doubles


def _c(v) -> Column:
    return F.col(v) if isinstance(v, str) else v


def r2(v) -> Column:
    """Round to two places by ``rint(v * 100) / 100`` on doubles (null and infinities pass)."""
    v = _c(v).cast("double")
    return F.rint(v * F.lit(100.0)) / F.lit(100.0)


def round_places_exact(v, places: int) -> Column:
    """Round the exact value of double ``v`` to ``places`` decimals, ties to even."""
    v = _c(v).cast("double")
    scale = float(10**places)
    p = v * F.lit(scale)
    # Dekker split of v; ``scale`` is a small integer, so it splits exactly into (scale, 0).
    c = F.lit(_SPLITTER) * v
    v_hi = c - (c - v)
    v_lo = v - v_hi
    err = (v_hi * F.lit(scale) - p) + v_lo * F.lit(scale)
    r = F.rint(p)
    is_tie = F.abs(p - F.floor(p)) == F.lit(0.5)
    lower = F.floor(p)
    upper = F.ceil(p)
    tie_fixed = F.when(err > 0, upper).when(err < 0, lower).otherwise(r)
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(INF))
    rounded = F.when(finite & is_tie, tie_fixed).otherwise(r)
    return F.when(finite, rounded / F.lit(scale)).otherwise(v)


def round1(v) -> Column:
    """One-decimal rounding of the exact double value, ties to even (Python ``round(v, 1)``)."""
    return round_places_exact(v, 1)


def ratio_unguarded(num, den) -> Column:
    """``num / den`` as doubles: ``n / 0`` is +/-Infinity and ``0 / 0`` is null."""
    num = _c(num).cast("double")
    den = _c(den).cast("double")
    return (
        F.when(den != 0, num / den)
        .when(num > 0, F.lit(INF))
        .when(num < 0, F.lit(-INF))
    )


def ratio_zero_fill(num, den) -> Column:
    """``num / den`` where ``0 / 0`` is 0 and ``n / 0`` is infinite."""
    return F.coalesce(ratio_unguarded(num, den), F.when(_c(den).isNotNull() & _c(num).isNotNull(), F.lit(0.0)))


def ratio_guarded(num, den) -> Column:
    """``num / den`` where any zero denominator gives 0."""
    num = _c(num).cast("double")
    den = _c(den).cast("double")
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def percent_rate(num, den) -> Column:
    """Published percent rate ``r2((num / den) * 100)``; ``0/0`` null, ``n/0`` infinite."""
    return r2(ratio_unguarded(num, den) * F.lit(100.0))


def fraction_rate(num, den) -> Column:
    """Street-level fraction ``r2(num / den)``; ``0/0`` is 0 and ``n/0`` infinite."""
    return r2(ratio_zero_fill(num, den))


def change_pct(cur, prev) -> Column:
    """``(cur / prev - 1) * 100`` unrounded; ``prev = 0`` gives +Infinity when ``cur > 0``, else null."""
    cur = _c(cur).cast("double")
    prev = _c(prev).cast("double")
    return (
        F.when(prev != 0, (cur / prev - F.lit(1.0)) * F.lit(100.0))
        .when(cur > 0, F.lit(INF))
    )
