"""Statistical column expressions: the Student t quantile used by confidence bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% critical values of Student's t, the 0.975 quantile, for 1 to 30
# degrees of freedom (standard statistical table values).
T_975_TABLE = (
    12.706204736, 4.302652730, 3.182446305, 2.776445105, 2.570581836,
    2.446911851, 2.364624252, 2.306004135, 2.262157163, 2.228138852,
    2.200985160, 2.178812830, 2.160368656, 2.144786688, 2.131449546,
    2.119905299, 2.109815578, 2.100922040, 2.093024054, 2.085963447,
    2.079613845, 2.073873068, 2.068657610, 2.063898562, 2.059538553,
    2.055529439, 2.051830516, 2.048407142, 2.045229642, 2.042272456,
)

# The 0.975 quantile of the standard normal distribution.
Z_975 = 1.959963984540054


def t_quantile_975_value(dof: float) -> float | None:
    """Python form of :func:`t_quantile_975`, for checks and small scalars."""
    if dof is None or dof < 1:
        return None
    if dof <= len(T_975_TABLE) and float(dof).is_integer():
        return T_975_TABLE[int(dof) - 1]
    x = Z_975
    g1 = (x**3 + x) / 4
    g2 = (5 * x**5 + 16 * x**3 + 3 * x) / 96
    g3 = (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384
    g4 = (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160
    v = float(dof)
    return x + g1 / v + g2 / v**2 + g3 / v**3 + g4 / v**4


def t_quantile_975(dof: Column) -> Column:
    """0.975 quantile of Student's t with ``dof`` degrees of freedom.

    Exact table values up to 30 degrees of freedom; above that the Cornish-Fisher
    expansion (Abramowitz and Stegun 26.7.5), whose error is below 3e-8 there and
    shrinks as the degrees grow. Null below one degree of freedom.
    """
    x = Z_975
    g1 = (x**3 + x) / 4
    g2 = (5 * x**5 + 16 * x**3 + 3 * x) / 96
    g3 = (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384
    g4 = (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160
    v = dof.cast("double")
    expansion = F.lit(x) + F.lit(g1) / v + F.lit(g2) / F.pow(v, 2) + F.lit(g3) / F.pow(v, 3) + F.lit(g4) / F.pow(v, 4)
    table = F.array(*[F.lit(t) for t in T_975_TABLE])
    return (
        F.when(dof < 1, F.lit(None).cast("double"))
        .when(dof <= len(T_975_TABLE), F.element_at(table, dof.cast("int")))
        .otherwise(expansion)
    )
