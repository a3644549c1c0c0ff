"""Column expressions used across the jobs.

All of them are built-in Spark functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from socialpulse import params

BUCKET_MINUTES = 15


def ntz(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal; comparisons with it reach the Parquet scan."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def floor_15min(value: dt.datetime) -> dt.datetime:
    """Start of the 15-minute bucket holding ``value``."""
    return value.replace(minute=value.minute - value.minute % BUCKET_MINUTES,
                         second=0, microsecond=0)


def on_days(ts: Column, first: dt.date | None, last: dt.date | None) -> Column:
    """``ts`` falls on a calendar day in [first, last], as a raw range; a null end is open."""
    inside = F.lit(True)
    if first is not None:
        inside = inside & (ts >= ntz(first))
    if last is not None:
        inside = inside & (ts < ntz(last + dt.timedelta(days=1)))
    return inside


def bucket_15min(ts: Column) -> Column:
    """Start of the 15-minute bucket (minutes 00, 15, 30, 45) of ``ts``."""
    return F.window(ts, f"{BUCKET_MINUTES} minutes").start


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, fractions included, as a double."""
    span = end - start
    return (F.extract(F.lit("DAY"), span) * 86_400 + F.extract(F.lit("HOUR"), span) * 3_600
            + F.extract(F.lit("MINUTE"), span) * 60 + F.extract(F.lit("SECOND"), span)).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(F.col(numerator).cast("double") if isinstance(numerator, str)
                        else numerator.cast("double"),
                        F.col(denominator).cast("double") if isinstance(denominator, str)
                        else denominator.cast("double"))


def count_action(action: str, column: str = "action") -> Column:
    """Rows whose action is exactly ``action``."""
    return F.count_if(F.col(column) == F.lit(action))


def relative_drop(current: Column, previous: Column) -> Column:
    """``1 - current / previous``: positive means a fall; null if previous is 0 or null."""
    return F.lit(1.0) - ratio(current, previous)


def change_label(change: Column) -> Column:
    """Render a drop as '- p%' when positive, else '+ p%', p = |change*100| to 2 places."""
    # As a decimal, so that a very large change is not written with an exponent.
    places = F.round(F.abs(change * 100.0), 2).cast("decimal(38,2)").cast("string")
    pct = F.concat(F.regexp_replace(places, "0$", ""), F.lit("%"))
    return (F.when(change.isNull(), F.lit(None).cast("string"))
            .when(change > 0, F.concat(F.lit("- "), pct))
            .otherwise(F.concat(F.lit("+ "), pct)))


def age_band(age: Column, edges: Sequence[int] = params.AGE_EDGES,
             labels: Sequence[str] = params.AGE_LABELS) -> Column:
    """Age band: the first label whose edge exceeds the age; null age gets the last."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = F.when(age < edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(age < edge, label)
    return expr.otherwise(labels[-1])


# A long whose seed-42 xxHash64 is 0.  Spark's xxhash64 hashes each argument
# with the previous hash as seed, starting from 42, so putting this value first
# makes the next argument hashed with seed 0.
_SEED_ZERO_PREFIX = -365884300664092260


def xxhash64_seed0(column: Column) -> Column:
    """Signed seed-0 xxHash64 of ``column`` (4 bytes for an int, 8 for a long)."""
    return F.xxhash64(F.lit(_SEED_ZERO_PREFIX), column)


def as_uint32_int(column: Column) -> Column:
    """The low 32 bits of an integral column, as an int with the same bytes."""
    low = column.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.when(low >= F.lit(2 ** 31), low - F.lit(2 ** 32)).otherwise(low).cast("int")


def unsigned_mod(signed_hash: Column, modulus: int) -> Column:
    """A signed 64-bit hash read as unsigned, modulo ``modulus``."""
    wrap = (2 ** 64) % modulus
    return ((F.pmod(signed_hash, F.lit(modulus))
             + F.when(signed_hash < 0, F.lit(wrap)).otherwise(F.lit(0))) % modulus).cast("int")


def user_bucket(user_id: Column, buckets: int = 50) -> Column:
    """Stable bucket 0..buckets-1: unsigned seed-0 xxHash64 of the id as 4 LE bytes."""
    return unsigned_mod(xxhash64_seed0(as_uint32_int(user_id)), buckets)


def uniform32(seed: int, *columns: Column) -> Column:
    """A repeatable uniform integer in [0, 2^32) derived from (seed, columns)."""
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit(0xFFFFFFFF))


def _poisson_thresholds(mean: float = 1.0) -> list[int]:
    """floor(CDF(k) * 2^32) for k = 0, 1, ... until the CDF reaches 1 in 32 bits."""
    out, cdf, pmf, k = [], 0.0, math.exp(-mean), 0
    while True:
        cdf += pmf
        threshold = math.floor(cdf * 2 ** 32)
        if threshold >= 2 ** 32 - 1:
            break
        out.append(threshold)
        k += 1
        pmf *= mean / k
    return out


_POISSON1_THRESHOLDS = _poisson_thresholds(1.0)


def poisson1_weight(uniform: Column) -> Column:
    """A Poisson(1) draw from a uniform 32-bit integer, by inverting the CDF.

    The weight is the number of thresholds floor(CDF(k) * 2^32) the uniform
    reaches, so P(weight = j) = CDF(j) - CDF(j - 1).
    """
    total = F.lit(0)
    for threshold in _POISSON1_THRESHOLDS:
        total = total + (uniform >= F.lit(threshold)).cast("int")
    return total
