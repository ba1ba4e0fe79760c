"""Airport movements: flights as departures and arrivals in time, and what follows from their order.

Moments are minutes since 1970-01-01, time zones ignored. A flight leaves its
origin on its date at its departure time, and reaches its destination at its
arrival time, on the next day if that clock time is the earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import parsing
from aerolake.operators.intervals import sums_within, unbroken_periods

#: Raw columns that ``movements`` reads besides those of clean flights.
ARRIVAL_COLUMNS = ("ARR_TIME", "ARR_DELAY")


def _minutes(clock: Column) -> Column:
    return parsing.hour_of_clock(clock) * 60 + F.substring(clock, 4, 2).cast("int")


def movements(flights: DataFrame) -> DataFrame:
    """Clean flights with raw ``ARRIVAL_COLUMNS``, given the moments ``departed`` and ``arrived`` and ``arr_delay``.

    ``arrived`` is null without a valid arrival time, ``arr_delay`` without a number.
    """
    departed, arrived = _minutes(F.col("dep_time")), _minutes(parsing.clock_time("ARR_TIME"))
    day = F.unix_date("flight_date").cast("bigint") * 1440
    next_day = F.when(arrived < departed, 1440).otherwise(0)
    return flights.select(
        "origin",
        "dest",
        "dep_delay",
        (day + departed).alias("departed"),
        (day + arrived + next_day).alias("arrived"),
        parsing.whole_number("ARR_DELAY").alias("arr_delay"),
    )


def connections(moves: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Per airport with an arrival: arrivals, those with a connection, and the number of connections.

    A connection is a departure ``shortest`` to ``longest`` minutes after an
    arrival, not back to where that came from. All departures in that time are
    counted, less those that go back.
    """
    ends = F.array(
        F.struct(F.col("dest").alias("airport"), F.col("origin").alias("other"), F.col("arrived").alias("at"), F.lit(1).alias("lands")),
        F.struct(F.col("origin").alias("airport"), F.col("dest").alias("other"), F.col("departed").alias("at"), F.lit(0).alias("lands")),
    )
    # Stored, so that the flights are read and parsed once for both sides of the search.
    events = (
        moves.select(F.inline(ends))
        .filter("at is not null")
        .groupBy("airport", "other", "at")
        .agg(F.sum("lands").alias("arrivals"), F.sum(1 - F.col("lands")).alias("leaving"))
        .checkpoint()
    )
    arrivals, departures = events.filter("arrivals > 0").drop("leaving"), events.filter("leaving > 0")
    seen = sums_within(arrivals, departures, ["airport"], "at", shortest, longest, ["leaving"], narrower=["other"])
    each = F.col("leaving") - F.col("same_leaving")
    return seen.groupBy(F.col("airport").alias("airport_code")).agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum(F.when(each > 0, F.col("arrivals")).otherwise(0)).alias("connected_arrivals"),
        F.sum(F.col("arrivals") * each).alias("connections"),
    )


def peak_aloft(flights: DataFrame) -> DataFrame:
    """Per carrier and year of departure, the most of its flights in the air at once, and when that first was.

    Flights alike in everything but their extract are one flight, and those
    without air time are left out. A flight is in the air from its departure up
    to, but not including, ``air_time`` minutes later; only moments of departure
    are looked at, each after all departures of that minute.
    """
    own = flights.filter("air_time > 0").drop("source_year").distinct()
    left = F.unix_date("flight_date").cast("bigint") * 1440 + _minutes(F.col("dep_time"))
    ends = F.array(
        F.struct(left.alias("at"), F.lit(1).alias("change"), F.lit(True).alias("leaves")),
        F.struct((left + F.col("air_time")).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("leaves")),
    )
    keys = ["carrier_code", "day"]
    changes = (
        own.select("carrier_code", F.explode(ends).alias("end"))
        .groupBy("carrier_code", F.floor(F.col("end.at") / 1440).alias("day"), F.col("end.at").alias("at"))
        .agg(F.sum("end.change").alias("change"), F.max("end.leaves").alias("leaves"))
        .checkpoint()
    )
    # A running sum over each day, on top of what the days before left in the air, spreads a busy carrier over tasks.
    before = Window.partitionBy("carrier_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy(*keys).agg(F.sum("change").alias("change"))
    carried = days.select(*keys, F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = F.sum("change").over(Window.partitionBy(*keys).orderBy("at"))
    aloft = changes.withColumn("within", within).filter("leaves").join(carried, keys)
    moment = F.expr("timestamp_ntz'1970-01-01' + make_dt_interval(day, 0, at - day * 1440)")
    counted = aloft.select("carrier_code", moment.alias("moment"), (F.col("carried") + F.col("within")).alias("aloft"), "at")
    top = F.max(F.struct("aloft", -F.col("at"), "moment"))
    return (
        counted.groupBy("carrier_code", F.year("moment").alias("flight_year"))
        .agg(top.alias("top"))
        .select("carrier_code", "flight_year", F.col("top.aloft").alias("peak"), F.col("top.moment").alias("peak_at"))
    )


def inbound_delay_effect(moves: DataFrame, minutes: int = 120) -> DataFrame:
    """Per airport: how the mean delay of the arrivals in the ``minutes`` before a departure goes with its own delay.

    Departures without such an arrival are left out. The correlation is null if
    either delay has only one value.
    """
    arrivals = moves.filter("arrived is not null and arr_delay is not null").groupBy(
        F.col("dest").alias("airport"), F.col("arrived").alias("at")
    ).agg(F.count(F.lit(1)).alias("landed"), F.sum("arr_delay").alias("late"))
    departures = moves.groupBy(F.col("origin").alias("airport"), F.col("departed").alias("at"), "dep_delay").agg(
        F.count(F.lit(1)).alias("departures")
    )
    seen = sums_within(departures, arrivals, ["airport"], "at", -minutes, 0, ["landed", "late"]).filter("landed > 0")
    # Alike departures are told apart again, so that means and correlation weigh each of them.
    each = seen.select(
        F.col("airport").alias("airport_code"),
        (F.col("late") / F.col("landed")).alias("inbound"),
        F.col("dep_delay").cast("double").alias("delay"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), "departures")),
    )
    varied = (F.min("inbound") < F.max("inbound")) & (F.min("delay") < F.max("delay"))
    spread = F.stddev_pop("inbound") * F.stddev_pop("delay")
    return each.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("inbound").alias("avg_inbound_delay"),
        F.avg("delay").alias("avg_dep_delay"),
        F.when(varied, F.covar_pop("inbound", "delay") / spread).alias("correlation"),
    )


def station_periods(flights: DataFrame, most_days: int = 30) -> DataFrame:
    """When each carrier served each airport: periods whose service dates lie at most ``most_days`` apart.

    A period is still open if it ends at most ``most_days`` before the latest
    flight of all. A flight from an airport to itself counts once.
    """
    keys = ["carrier_code", "airport_code"]
    airports = F.explode(F.array_distinct(F.array("origin", "dest"))).alias("airport_code")
    served = flights.select("carrier_code", airports, "flight_date").groupBy(*keys, "flight_date")
    days = served.agg(F.count(F.lit(1)).alias("flights")).checkpoint()
    latest = days.agg(F.max("flight_date")).first()[0]
    return (
        unbroken_periods(days, keys, "flight_date", most_days)
        .groupBy(*keys, "period")
        .agg(
            F.min("flight_date").alias("period_start"),
            F.max("flight_date").alias("period_end"),
            F.count(F.lit(1)).alias("service_days"),
            F.sum("flights").alias("flights"),
        )
        .withColumn("still_open", F.date_diff(F.lit(latest).cast("date"), "period_end") <= most_days)
        .drop("period")
    )
