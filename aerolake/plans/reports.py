"""Reporting queries over clean flights.

Every function takes the clean flights (the nine typed columns plus
``source_year``) and returns a small result. Grouped counts rely on partial
(map-side) aggregation, so a carrier or airport holding a large share of rows
is combined inside each task before the shuffle. Window functions only ever
run over pre-aggregated rows (days, routes, years), never over raw flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.parsing import hour_of_clock
from aerolake.operators import transforms
from aerolake.specs import FLIGHT_NAMES

DELAYED_MINUTES = 15


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def count_by_year(flights: DataFrame) -> DataFrame:
    """Clean flights per extract year."""
    return flights.groupBy("source_year").agg(F.count(F.lit(1)).alias("flights"))


def year_over_year_growth(flights: DataFrame) -> DataFrame:
    """Each carrier's flights per year against the year before."""
    counts = flights.groupBy("carrier_code", "source_year").agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("carrier_code").orderBy("source_year")
    prev = F.when(
        F.lag("source_year").over(w) == F.col("source_year") - 1, F.lag("flights").over(w)
    )
    return (
        counts.withColumn("prev_flights", prev)
        .withColumn(
            "growth",
            (F.col("flights") - F.col("prev_flights")).cast("double") / F.col("prev_flights"),
        )
        .select("carrier_code", "source_year", "flights", "prev_flights", "growth")
    )


def rolling_7day_delay(flights: DataFrame) -> DataFrame:
    """Per origin and date: flights and mean delay over the seven days ending that date."""
    daily = (
        flights.groupBy("origin", "flight_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("delay_sum"))
        .withColumn("day", F.unix_date("flight_date"))
    )
    w = Window.partitionBy("origin").orderBy("day").rangeBetween(-6, 0)
    n7 = F.sum("n").over(w)
    return daily.select(
        "origin",
        "flight_date",
        n7.alias("flights_7d"),
        (F.sum("delay_sum").over(w) / n7).alias("avg_delay_7d"),
    )


def median_air_time_by_route(flights: DataFrame) -> DataFrame:
    """Exact median air time per directed route.

    The route's values are first reduced to (air_time, count) pairs, so a busy
    route costs as many rows as it has distinct air times, not flights.
    """
    hist = flights.groupBy("origin", "dest", "air_time").agg(F.count(F.lit(1)).alias("c"))
    route = Window.partitionBy("origin", "dest")
    upto = route.orderBy("air_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("cum", F.sum("c").over(upto)).withColumn("n", F.sum("c").over(route))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    return ranked.groupBy("origin", "dest").agg(
        F.first("n").alias("flights"),
        (
            (F.min(F.when(F.col("cum") >= lo, F.col("air_time")))
             + F.min(F.when(F.col("cum") >= hi, F.col("air_time"))))
            / 2.0
        ).alias("median_air_time"),
    )


def carrier_share_by_airport(flights: DataFrame) -> DataFrame:
    """Each carrier's share of an origin's departures per extract year."""
    counts = flights.groupBy("source_year", "origin", "carrier_code").agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy("source_year", "origin"))
    return counts.withColumn("share", F.col("flights") / total)


def daily_first_and_last(flights: DataFrame) -> DataFrame:
    """Per origin and date: departures, earliest and latest departure time."""
    return flights.groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("dep_time").alias("first_dep_time"),
        F.max("dep_time").alias("last_dep_time"),
    )


def monthly_pivot(flights: DataFrame) -> DataFrame:
    """One row per carrier and calendar year with counts of months 1 to 12 side by side."""
    month = F.month("flight_date")
    return flights.groupBy("carrier_code", F.year("flight_date").alias("flight_year")).agg(
        *[F.count_if(month == m).alias(f"m{m:02d}") for m in range(1, 13)],
        F.count(F.lit(1)).alias("total"),
    )


def delay_histogram(flights: DataFrame, width: int = 15) -> DataFrame:
    """Departure delays in ``width``-minute buckets (floor) per extract year."""
    bucket = (F.col("dep_delay") - F.pmod("dep_delay", F.lit(width))).cast("int")
    return flights.groupBy("source_year", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("flights"))


def carrier_year_rollup(flights: DataFrame) -> DataFrame:
    """Counts per year and carrier, with per-year subtotals and a grand total (nulls)."""
    return flights.rollup("source_year", "carrier_code").agg(F.count(F.lit(1)).alias("flights"))


def carrier_monthly_delays(flights: DataFrame) -> DataFrame:
    """Per carrier and calendar month: flights, mean delay and share delayed 15+ minutes."""
    return flights.groupBy(
        "carrier_code",
        F.year("flight_date").alias("flight_year"),
        F.month("flight_date").alias("flight_month"),
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        _share(F.col("dep_delay") >= DELAYED_MINUTES).alias("delayed_share"),
    )


def airport_monthly_departures(flights: DataFrame) -> DataFrame:
    """Per origin and calendar month: departures, distinct destinations and mean delay."""
    return flights.groupBy(
        "origin",
        F.year("flight_date").alias("flight_year"),
        F.month("flight_date").alias("flight_month"),
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        F.countDistinct("dest").alias("destinations"),
        F.avg("dep_delay").alias("avg_dep_delay"),
    )


def route_summary(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, distinct carriers, mean air time, distance range."""
    return flights.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct("carrier_code").alias("carriers"),
        F.avg("air_time").alias("avg_air_time"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
    )


def route_changes_by_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier and extract year: routes served, routes new since the year before, routes dropped.

    A route is a directed (origin, dest) pair with at least one clean flight.
    Every carrier-year-route is reduced to one row first, so a carrier holding
    a large share of flights costs as many rows as it has routes. Last year's
    routes are shifted one year forward and matched by a full outer join.
    Rows exist for the years in which a carrier flies; a carrier's first year
    counts all its routes as new.
    """
    keys = ["carrier_code", "source_year", "origin", "dest"]
    served = flights.select(*keys).distinct()
    now = served.withColumn("served_now", F.lit(True))
    before = served.select(
        "carrier_code", (F.col("source_year") + 1).alias("source_year"), "origin", "dest", F.lit(True).alias("served_before")
    )
    both = now.join(before, keys, "full_outer")
    is_now, was_before = F.col("served_now").isNotNull(), F.col("served_before").isNotNull()
    return (
        both.groupBy("carrier_code", "source_year")
        .agg(
            F.count_if(is_now).alias("routes"),
            F.count_if(is_now & ~was_before).alias("new_routes"),
            F.count_if(was_before & ~is_now).alias("dropped_routes"),
        )
        .filter(F.col("routes") > 0)
    )


def top_routes_per_year(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes of each extract year, ranked 1 to k."""
    counts = flights.groupBy("source_year", "origin", "dest").agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("source_year").orderBy(F.desc("flights"), "origin", "dest")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("source_year", "rank", "origin", "dest", "flights")
    )


def carrier_ontime_ranking(flights: DataFrame) -> DataFrame:
    """Carriers ranked within each year by their share of departures under 15 minutes late."""
    shares = flights.groupBy("source_year", "carrier_code").agg(
        F.count(F.lit(1)).alias("flights"),
        _share(F.col("dep_delay") < DELAYED_MINUTES).alias("on_time_share"),
    )
    w = Window.partitionBy("source_year").orderBy(F.desc("on_time_share"))
    return shares.withColumn("rank", F.rank().over(w))


def departures_by_hour(flights: DataFrame) -> DataFrame:
    """Departures and mean delay per hour of day within each extract year."""
    return flights.groupBy("source_year", hour_of_clock("dep_time").alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("avg_dep_delay")
    )


def busiest_days(flights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` flight dates with the most flights in each extract year."""
    counts = flights.groupBy("source_year", "flight_date").agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("source_year").orderBy(F.desc("flights"), "flight_date")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("source_year", "rank", "flight_date", "flights")
    )


def weekday_delay_profile(flights: DataFrame) -> DataFrame:
    """Volume, mean delay and share delayed per weekday (1 = Monday) within each year."""
    return flights.groupBy("source_year", (F.weekday("flight_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        _share(F.col("dep_delay") >= DELAYED_MINUTES).alias("delayed_share"),
    )


def flight_number_routes(flights: DataFrame) -> DataFrame:
    """Distinct directed routes served by each carrier flight number per year."""
    return flights.groupBy("source_year", "carrier_code", "flight_number").agg(
        F.count(F.lit(1)).alias("flights"), F.countDistinct("origin", "dest").alias("routes")
    )


def delay_by_distance_band(flights: DataFrame, width: int = 500) -> DataFrame:
    """Mean departure delay and air time per ``width``-mile distance band."""
    band = (F.col("distance") - F.pmod("distance", F.lit(width))).cast("int")
    return flights.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("air_time").alias("avg_air_time"),
    )


def last_departures(
    flights: DataFrame, after_date: str = "2019-12-30", after_time: str = "23:00", k: int = 10
) -> DataFrame:
    """Latest departures after a date and a clock time, latest first, top ``k``.

    Ties on time break on date (latest first) and then on every other column,
    so the answer is deterministic. The plan is a single top-k
    (``TakeOrderedAndProject``): each task keeps only its best ``k`` rows.
    """
    qualifying = transforms.filter_date_and_time(
        flights, "flight_date", after_date, "dep_time", after_time
    )
    rest = [c for c in FLIGHT_NAMES if c not in ("dep_time", "flight_date")]
    return (
        qualifying.orderBy(F.desc("dep_time"), F.desc("flight_date"), *[F.asc(c) for c in rest])
        .limit(k)
        .select(*FLIGHT_NAMES)
    )


def preview_after_date(flights: DataFrame, after_date: str = "2009-01-05", n: int = 5) -> DataFrame:
    """A quick look: any ``n`` flights dated strictly after ``after_date``."""
    return transforms.preview_rows(
        transforms.filter_after_date(flights, "flight_date", after_date), n
    ).select(*FLIGHT_NAMES)


def route_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile departure delay of every directed route.

    The q-quantile is the delay at position ceil(q * n) of the route's sorted
    delays. Delays are first reduced to (delay, count) pairs per route, so a
    busy route costs as many rows as it has distinct delays, not flights.
    """
    hist = flights.groupBy("origin", "dest", "dep_delay").agg(F.count(F.lit(1)).alias("c"))
    route = Window.partitionBy("origin", "dest")
    upto = route.orderBy("dep_delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("cum", F.sum("c").over(upto)).withColumn("n", F.sum("c").over(route))

    def at(q: float) -> F.Column:
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * q), F.col("dep_delay")))

    return ranked.groupBy("origin", "dest").agg(
        F.first("n").alias("flights"), at(0.5).alias("p50_delay"), at(0.9).alias("p90_delay")
    )
