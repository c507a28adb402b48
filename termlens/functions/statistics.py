"""Chi-square statistics, p-values and deterministic arithmetic."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    log10,
    md5,
    reflect,
    rint,
    substring,
    when,
)

_LIMB = float(2**30)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)


@cache
def association(*cell_cols: str) -> Column:
    """Compute ``ad - bc`` for a 2x2 table: positive if cell ``a`` exceeds its expected count."""
    a, b, c, d = map(col, cell_cols)
    return a.cast("double") * d - b.cast("double") * c


@cache
def chi_square_2x2(*cell_cols: str) -> Column:
    """Compute Pearson's chi-square for a 2x2 contingency table, without continuity correction.

    Returns 0 if any marginal total is 0. The numerator overflows 64-bit integers at about 11,000
    documents, so it is computed in doubles. Factors are grouped so that mirrored tables get
    exactly the same score.
    """
    a, b, c, d = map(col, cell_cols)
    total = (a + b + c + d).cast("double")
    determinant = association(*cell_cols)
    marginal_product = ((a + b).cast("double") * (c + d)) * (
        (a + c).cast("double") * (b + d)
    )
    return least(ratio(total * (determinant * determinant), marginal_product), total)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square ``statistic``, or 1 if ``dof`` is 0.

    The tail is computed directly by Commons Math, which ships with Spark. Unlike ``1 - CDF``,
    this stays accurate for very small probabilities.
    """
    gamma_class = lit("org.apache.commons.math3.special.Gamma")
    p_value = reflect(gamma_class, lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0)
    return when((dof > 0) & (statistic > 0), p_value.cast("double")).otherwise(1.0)


@cache
def repeatable_sum(value_col: str) -> Column:
    """Sum up to billions of doubles to 18 decimal places, independently of row order.

    Each value is split into four integer limbs. Integer sums are exact, unlike sums of doubles,
    and faster than sums of high-precision decimals.
    """
    remainder, limb_sums = col(value_col), []
    for scale in (_LIMB, 1.0, 1 / _LIMB, 1 / _LIMB**2):
        limb = (remainder / scale).cast("bigint")
        limb_sums.append(F.sum(limb) * scale)
        remainder = remainder - limb * scale
    return limb_sums[0] + (limb_sums[1] + (limb_sums[2] + limb_sums[3]))


def round_significant(
    value: Column, digits: int, min_magnitude: float = 1e-6
) -> Column:
    """Round a non-negative value to ``digits`` significant digits.

    Values below ``min_magnitude`` are rounded to the same decimal place as ``min_magnitude``.
    """
    scale = F.pow(10.0, digits - ceil(log10(greatest(value, lit(min_magnitude)))))
    return rint(value * scale) / scale


def unit_hash(key: Column, seed: int) -> Column:
    """Hash a key to a uniform value in [0, 1), reproducibly across engines and clusters."""
    digest = md5(concat_ws(":", lit(str(seed)), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)
