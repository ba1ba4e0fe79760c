"""Joins by distance in time, and unbroken periods, without listing pairs of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sums_within(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    at: str,
    low: int,
    high: int,
    values: Sequence[str],
    block: int = 1440,
    narrower: Sequence[str] = (),
) -> DataFrame:
    """Adds to each row of ``probes`` the sums of ``values`` over the points ``low`` to ``high`` after it, both included.

    Points count if they agree with the probe in all ``keys``; ``at`` is a whole
    number in both tables. Sums are 0 where there is no such point. Probes must
    be distinct rows, so group repeated ones first. With ``narrower``, further columns
    of both tables, ``same_<value>`` sums only the points that agree in these too.

    Time is cut into blocks of ``block`` units, so a busy key is spread over many
    tasks. A running sum over each block's points then gives every probe the
    difference between its range's two ends. Each row is read once, however many
    pairs lie within the range.
    """
    length = max(block, high - low)  # so the probes that see a point lie in two blocks at most

    def number(time: Column) -> Column:
        return F.floor(time / length).alias("_block")

    ends = F.array(
        F.struct((F.col(at) + high).alias("time"), F.lit(1).alias("sign")),
        F.struct((F.col(at) + (low - 1)).alias("time"), F.lit(-1).alias("sign")),
    )
    nothing = [F.lit(0).cast(points.schema[v].dataType).alias(f"_{v}") for v in values]
    edges = probes.select(
        *keys, *narrower, number(F.col(at)), F.struct("*").alias("_probe"), F.explode(ends).alias("_end"), *nothing
    ).select(*keys, *narrower, "_block", "_probe", F.col("_end.time").alias("_at"), F.col("_end.sign").alias("_sign"), *(f"_{v}" for v in values))
    seen_in = F.explode(F.array_distinct(F.array(number(F.col(at) - high), number(F.col(at) - low)))).alias("_block")
    counted = points.select(*keys, *narrower, seen_in, F.col(at).alias("_at"), *(F.col(v).alias(f"_{v}") for v in values))

    group = [*keys, "_block"]

    def running(value: str, *more: str) -> Column:
        own = Window.partitionBy(*group, *more).orderBy("_at")
        return F.sum(f"_{value}").over(own.rangeBetween(Window.unboundedPreceding, Window.currentRow))

    totals = {v: running(v) for v in values} | {f"same_{v}": running(v, *narrower) for v in values if narrower}
    rows = edges.unionByName(counted, allowMissingColumns=True)
    rows = rows.select(*group, "_probe", "_sign", *(total.alias(f"_{v}") for v, total in totals.items()))
    sums = [F.sum(F.col("_sign") * F.col(f"_{v}")).alias(v) for v in totals]
    return rows.filter("_sign is not null").groupBy(*group, "_probe").agg(*sums).select("_probe.*", *totals)


def unbroken_periods(days: DataFrame, keys: Sequence[str], date: str, most_days: int) -> DataFrame:
    """``days`` with ``period``, counting from 0 the periods of each key whose dates lie at most ``most_days`` apart.

    ``days`` holds one row for each key and date, so a key has as many rows as
    there are dates, however busy it is.
    """
    own = Window.partitionBy(*keys).orderBy(date)
    starts = F.coalesce((F.date_diff(date, F.lag(date).over(own)) > most_days).cast("int"), F.lit(0))
    return days.withColumn("_starts", starts).withColumn("period", F.sum("_starts").over(own)).drop("_starts")
