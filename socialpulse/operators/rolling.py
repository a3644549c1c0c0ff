"""Rolling baselines and anomaly bands over metric series.

Series are long rows ``(metric, ts, value)``.  Windows are partitioned by the
series key and count rows, not time: empty buckets are absent, so a frame
spans gaps.  A trailing statistic exists only when all ``n`` previous rows
exist and are non-null.  Bands are then smoothed by a mean over a row frame
that skips nulls and accepts partial frames: centered (for display) or
trailing only (for replaying history and streams, where no later row exists).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("metric",)


def _window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def trailing_stats(series: DataFrame, n: int, value: str = "value", order: str = "ts",
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """Add mean, std (n-1 divisor), q25 and q75 of the previous ``n`` rows of each series."""
    frame = _window(keys, order).rowsBetween(-n, -1)
    full = F.count(value).over(frame) == n
    return series.withColumns({
        "mean": F.when(full, F.avg(value).over(frame)),
        "std": F.when(full, F.stddev_samp(value).over(frame)),
        "q25": F.when(full, F.percentile(value, 0.25).over(frame)),
        "q75": F.when(full, F.percentile(value, 0.75).over(frame)),
    })


def smoothing_frame(n: int, centered: bool) -> tuple[int, int]:
    """Row offsets of the smoothing mean: (-(n//2), ceil(n/2)-1) centered, else (-(n//2), 0)."""
    return -(n // 2), (math.ceil(n / 2) - 1) if centered else 0


def smooth(column: str, n: int, centered: bool, order: str = "ts",
           keys: Sequence[str] = KEYS) -> Column:
    lo, hi = smoothing_frame(n, centered)
    return F.avg(column).over(_window(keys, order).rowsBetween(lo, hi))


def outside(value: Column, low: Column, up: Column, places: int = 6) -> Column:
    """Strictly outside [low, up] after rounding all three; false when any is null."""
    v, lo, hi = (F.round(c, places) for c in (value, low, up))
    return (F.when(value.isNull() | low.isNull() | up.isNull(), F.lit(False))
            .otherwise((v < lo) | (v > hi)))


def _bands(with_raw: DataFrame, n: int, centered: bool, value: str, order: str,
           keys: Sequence[str]) -> DataFrame:
    return (with_raw.withColumns({"up": smooth("raw_up", n, centered, order, keys),
                                  "low": smooth("raw_low", n, centered, order, keys)})
            .withColumn("is_outside", outside(F.col(value), F.col("low"), F.col("up"))))


def sigma_bands(series: DataFrame, a: float = 3.0, n: int = 9, centered: bool = True,
                value: str = "value", order: str = "ts", keys: Sequence[str] = KEYS) -> DataFrame:
    """Band mean +/- a*std of the previous n rows, each edge smoothed."""
    frame = _window(keys, order).rowsBetween(-n, -1)
    full = F.count(value).over(frame) == n
    mean, std = F.avg(value).over(frame), F.stddev_samp(value).over(frame)
    raw = series.withColumns({"raw_up": F.when(full, mean + a * std),
                              "raw_low": F.when(full, mean - a * std)})
    return _bands(raw, n, centered, value, order, keys).drop("raw_up", "raw_low")


def iqr_bands(series: DataFrame, a: float = 4.0, n: int = 6, centered: bool = True,
              value: str = "value", order: str = "ts", keys: Sequence[str] = KEYS) -> DataFrame:
    """Band [q25 - a*iqr, q75 + a*iqr] of the previous n rows, each edge smoothed."""
    frame = _window(keys, order).rowsBetween(-n, -1)
    full = F.count(value).over(frame) == n
    q25, q75 = F.percentile(value, 0.25).over(frame), F.percentile(value, 0.75).over(frame)
    raw = (series.withColumns({"_q25": F.when(full, q25), "_q75": F.when(full, q75)})
           .withColumns({"raw_up": F.col("_q75") + a * (F.col("_q75") - F.col("_q25")),
                         "raw_low": F.col("_q25") - a * (F.col("_q75") - F.col("_q25"))}))
    return _bands(raw, n, centered, value, order, keys).drop("raw_up", "raw_low", "_q25", "_q75")


def with_previous(series: DataFrame, value: str = "value", order: str = "ts",
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Add prev_ts and prev_value: the row before in each series (gaps skipped)."""
    w = _window(keys, order)
    return series.withColumns({"prev_ts": F.lag(order).over(w),
                               "prev_value": F.lag(value).over(w)})


def latest(series: DataFrame, order: str = "ts", keys: Sequence[str] = KEYS) -> DataFrame:
    """The latest row of each series."""
    w = Window.partitionBy(*keys).orderBy(F.desc(order))
    return series.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
