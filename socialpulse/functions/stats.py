"""Distribution tails for the two-sample tests.

Spark has no Student or normal distribution functions, but it ships Apache
Commons Math.  ``java_method`` calls it on the executors; each call sits on a
one-row-per-test result, never on event rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail P(|T| >= |t|) of Student's t with ``df`` degrees of freedom.

    Equals the regularized incomplete beta I_x(df/2, 1/2) at x = df / (df + t^2).
    Null when t or df is null or df is not positive.
    """
    t = t.cast("double")
    df = df.cast("double")
    x = df / (df + t * t)
    call = F.call_function("java_method", F.lit(_BETA), F.lit("regularizedBeta"),
                           x, df / 2.0, F.lit(0.5)).cast("double")
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), call)


def normal_two_sided_p(z: Column) -> Column:
    """min(1, 2 * P(Z >= z)) for a standard normal Z; null when z is null."""
    z = z.cast("double")
    call = F.call_function("java_method", F.lit(_ERF), F.lit("erfc"),
                           z / math.sqrt(2.0)).cast("double")
    return F.when(z.isNotNull(), F.least(F.lit(1.0), call))
