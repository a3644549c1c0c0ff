"""As-of join: each left row takes the latest right row at or before it.

Spark has no public as-of join, so it is composed from built-ins: both sides
are unioned with a side tag, ordered by (time, side) with right rows first at
equal times, and ``last(..., ignorenulls=True)`` carries the latest right row
forward.  The right row travels as a struct, so its own nulls survive and the
matched time is exposed.  There is no tolerance: a stale right row is carried
as far as the next one.  Right rows with a null time match nothing; left rows
with a null time get no match.

Rows are ordered within ``by`` keys.  Without keys and without ``span`` the
ordering runs in one task, which suits time-bucketed series (bounded by the
time span, not by the event volume).  For large inputs pass ``by`` keys, or a
``span``: a ``date_trunc`` unit such as ``"day"`` for time columns, or a
width for numeric ones.  Rows are then ordered within each span in parallel, and a left row whose span holds no earlier right row takes the last
right row of the nearest earlier span, looked up in a table of one row per
(key, span).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, on: str = "ts", by: Sequence[str] = (),
              matched: str = "matched_ts", span: str | float | None = None) -> DataFrame:
    """Left rows with the right columns of the latest right row whose ``on`` <= theirs.

    ``matched`` holds that right row's ``on`` value; all right columns are
    null when no right row precedes.  ``span`` (``"hour"``, ``"day"``, ... or
    a numeric width) partitions the ordering by span; the result is the same.
    """
    by = list(by)
    carried = [c for c in right.columns if c != on and c not in by]
    payload = F.struct(F.col(on).alias(matched), *[F.col(c) for c in carried])
    tagged_right = (right.where(F.col(on).isNotNull())
                    .select(*by, on, F.lit(0).alias("_side"), payload.alias("_right")))
    tagged_left = left.withColumn("_side", F.lit(1))
    union = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    keys = by
    if span is not None:
        union = union.withColumn("_span", _span_of(F.col(on), span))
        keys = [*by, "_span"]
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(F.col(on), F.col("_side")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = (union.withColumn("_right", F.last("_right", ignorenulls=True).over(w))
              .where(F.col("_side") == 1))
    if span is not None:
        carry = _carry_across_spans(union, by, matched).select(
            *[F.col(k).alias(f"_c{i}") for i, k in enumerate(keys)], "_carry")
        # Null-safe, as a null key is its own group in the window above.
        cond = [joined[k].eqNullSafe(carry[f"_c{i}"]) for i, k in enumerate(keys)]
        joined = joined.join(carry, cond, "left") \
            .withColumn("_right", F.coalesce(F.col("_right"), F.col("_carry")))
    return joined.select(*left.columns, f"_right.{matched}",
                         *[F.col(f"_right.{c}").alias(c) for c in carried])


def _span_of(on: Column, span: str | float) -> Column:
    """The span holding ``on``: monotone in ``on``, null for a null ``on``.

    ``window()`` is not used, as it drops rows with a null time.
    """
    if isinstance(span, str):
        return F.date_trunc(span, on)
    return F.floor(on / F.lit(span))


def _carry_across_spans(union: DataFrame, by: list[str], matched: str) -> DataFrame:
    """Per (key, span) present on either side: the last right row of any earlier span.

    One aggregate row per (key, span), so the window over spans sees the time
    range divided by the span width, not the rows.  Grouping keeps a null key
    as its own group, as the window over rows does.
    """
    right_row = F.when(F.col("_side") == 0, F.col("_right"))
    per_span = union.where(F.col("_span").isNotNull()).groupBy(*by, "_span").agg(
        F.max_by(right_row, right_row.getField(matched)).alias("_last"))
    prior = (Window.partitionBy(*by) if by else Window).orderBy("_span") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return per_span.select(*by, "_span", F.last("_last", ignorenulls=True).over(prior).alias("_carry"))
