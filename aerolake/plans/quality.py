"""Data-quality checks over clean flights and the silver lookups.

Each check returns the offending keys or rows as a table instead of printing,
so it can be stored, alerted on or joined. Checks against lookups aggregate the
fact side first and then anti-join the (size-checked, broadcast) lookup keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.lookups import sized_broadcast
from aerolake.specs import CLEAN_NAMES, MISSING_MARKER



def unknown_carrier_codes(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier codes of clean flights with no clean carrier row (exact match)."""
    per_code = flights.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    known = sized_broadcast(carriers.select("carrier_code").distinct())
    return per_code.join(known, "carrier_code", "left_anti")


def unknown_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin or destination codes of clean flights that no clean airport carries."""
    # Flights are read and counted once, by route; each route then counts for both of its ends.
    routes = flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    ends = F.array(
        F.struct(F.col("origin").alias("airport_code"), F.col("n").alias("as_origin"), F.lit(0).cast("bigint").alias("as_dest")),
        F.struct(F.col("dest").alias("airport_code"), F.lit(0).cast("bigint").alias("as_origin"), F.col("n").alias("as_dest")),
    )
    used = (
        routes.select(F.inline(ends))
        .groupBy("airport_code")
        .agg(F.sum("as_origin").alias("as_origin"), F.sum("as_dest").alias("as_dest"))
    )
    known = sized_broadcast(airports.select("airport_code").distinct())
    return used.join(known, "airport_code", "left_anti")


def carrier_codes_with_many_names(carriers: DataFrame) -> DataFrame:
    """Codes that keep two or more names after cleaning, names in binary order."""
    return (
        carriers.groupBy("carrier_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("carrier_name").alias("names"),
            F.array_sort(F.collect_set("carrier_name")).alias("all_names"),
        )
        .filter(F.col("rows") >= 2)
        .select("carrier_code", "names", "all_names")
    )


def duplicate_airport_codes(airports: DataFrame) -> DataFrame:
    """Airport codes carried by two or more clean airport rows, with their names."""
    return (
        airports.groupBy("airport_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("airport_name")).alias("names"))
        .filter(F.col("rows") >= 2)
    )


def airports_by_country(airports: DataFrame) -> DataFrame:
    """Clean airports per country, and how many carry a real code (not ``\\N``)."""
    return airports.groupBy("country").agg(
        F.count(F.lit(1)).alias("airports"),
        F.count_if(F.col("airport_code") != F.lit(MISSING_MARKER)).alias("with_code"),
    )


def late_filed_flights(flights: DataFrame) -> DataFrame:
    """Clean flights whose date lies outside their extract's year."""
    flight_year = F.year("flight_date")
    return (
        flights.filter(flight_year != F.col("source_year"))
        .groupBy("source_year", flight_year.alias("flight_year"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
    )


def repeated_flight_rows(flights: DataFrame) -> DataFrame:
    """Clean rows that occur more than once, with their number of copies."""
    return (
        flights.groupBy(*CLEAN_NAMES).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    )


def implausible_speeds(flights: DataFrame, min_mph: float = 60.0, max_mph: float = 700.0) -> DataFrame:
    """Clean flights whose distance over air time is unknown, too slow or too fast."""
    mph = F.when(F.col("air_time") > 0, F.col("distance") * 60.0 / F.col("air_time"))
    return (
        flights.withColumn("mph", mph)
        .filter(F.col("mph").isNull() | (F.col("mph") < min_mph) | (F.col("mph") > max_mph))
        .select(*CLEAN_NAMES, "mph")
    )


def distance_conflicts(flights: DataFrame) -> DataFrame:
    """Directed routes whose clean flights disagree on distance.

    Distances are reduced to distinct values per route before they are gathered,
    so the gathered list holds distinct values only.
    """
    per_value = flights.groupBy("origin", "dest", "distance").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy("origin", "dest")
        .agg(
            F.array_sort(F.collect_list("distance")).alias("distances"),
            F.sum("n").alias("flights"),
        )
        .filter(F.size("distances") >= 2)
    )
