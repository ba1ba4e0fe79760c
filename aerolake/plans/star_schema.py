"""A star schema for reports: flights as facts, with one row for each carrier and airport code.

The silver lookups may list a code more than once or not at all, which would
double or lose flights in a join. Here every code has exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.lookups import sized_broadcast
from aerolake.sources import storage
from aerolake.specs import CLEAN_NAMES


def carrier_dimension(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every code of either table with its smallest name, or null if it has none."""
    unnamed = flights.select("carrier_code", F.lit(None).cast("string").alias("carrier_name"))
    both = carriers.select("carrier_code", "carrier_name").unionByName(unnamed)
    return both.groupBy("carrier_code").agg(F.min("carrier_name").alias("carrier_name"))


def airport_dimension(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every code of either table with the name, city and country of its smallest row, or nulls if it has none."""
    fields = ["airport_name", "city", "country"]
    used = flights.select(F.explode(F.array_distinct(F.array("origin", "dest"))).alias("airport_code"))
    known = airports.select("airport_code", F.struct(*fields).alias("place"))
    both = known.unionByName(used, allowMissingColumns=True)
    return both.groupBy("airport_code").agg(F.min("place").alias("place")).select("airport_code", "place.*")


def build(flights: DataFrame, carriers: DataFrame, airports: DataFrame, root: str) -> dict[str, str]:
    """Write the dimensions ``carriers`` and ``airports`` and the fact table ``flights`` to the gold layer; returns their paths."""
    return {
        "carriers": storage.write_layer(carrier_dimension(flights, carriers), root, "gold", "carriers"),
        "airports": storage.write_layer(airport_dimension(flights, airports), root, "gold", "airports"),
        "flights": storage.write_layer(flights.select(*CLEAN_NAMES), root, "gold", "flights", ["source_year"]),
    }


def read_wide(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The stored facts with the names of their carriers and of both airports, one row for each flight."""
    facts, carriers, airports = (storage.read_parquet(spark, paths[t]) for t in ("flights", "carriers", "airports"))
    wide = facts.join(sized_broadcast(carriers), "carrier_code", "left")
    places = sized_broadcast(airports)
    added = []
    for end in ("origin", "dest"):
        names = {"airport_code": end, "airport_name": f"{end}_name", "city": f"{end}_city", "country": f"{end}_country"}
        wide = wide.join(places.select(*(F.col(old).alias(new) for old, new in names.items())), end, "left")
        added += list(names.values())[1:]
    return wide.select(*CLEAN_NAMES, "carrier_name", *added)
