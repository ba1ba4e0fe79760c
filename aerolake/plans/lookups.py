"""Silver lookup tables: airports and carriers.

Both are small, fixed-size reference lists. Cleaning keeps values byte for byte
(no trimming or case folding) so joins on them stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import parsing
from aerolake.operators import transforms
from aerolake.sources import storage
from aerolake.specs import BAD_AIRPORT_CODES, BAD_AIRPORT_NAMES

AIRPORT_TABLE = "airport_records"
CARRIER_TABLE = "carrier_codes"

# Positions of the headerless airport file kept in silver.
AIRPORT_POSITIONS = {1: "airport_name", 2: "city", 3: "country", 4: "airport_code"}
AIRPORT_NAMES = tuple(AIRPORT_POSITIONS.values())
CARRIER_RENAMES = {"Code": "carrier_code", "Description": "carrier_name"}


def clean_airports(
    records: DataFrame,
    bad_names: Sequence[str] = BAD_AIRPORT_NAMES,
    bad_codes: Sequence[str] = BAD_AIRPORT_CODES,
) -> DataFrame:
    """Positional airport records to (airport_name, city, country, airport_code).

    Drops rows with a null in any of the four and rows with a known-bad name or
    code. Repeated rows and codes shared by several airports are kept; the text
    ``\\N`` is an ordinary value.
    """
    named = transforms.name_positional(records, AIRPORT_POSITIONS)
    complete = transforms.drop_null_rows(named, AIRPORT_NAMES)
    return transforms.exclude_values(
        complete, {"airport_name": list(bad_names), "airport_code": list(bad_codes)}
    )


def repaired_airports(records: DataFrame) -> DataFrame:
    """Positional airport records with their id, mis-encoded texts repaired, and whether any was.

    Drops rows with a null in any of the four texts and no others: names that
    ``clean_airports`` excludes for their spelling are kept and repaired.
    """
    named = transforms.name_positional(records, {0: "airport_id"} | AIRPORT_POSITIONS)
    complete = transforms.drop_null_rows(named, AIRPORT_NAMES)
    repaired = [parsing.repaired_text(name).alias(name) for name in AIRPORT_NAMES]
    both = complete.select("airport_id", F.struct(*AIRPORT_NAMES).alias("old"), F.struct(*repaired).alias("new"))
    return both.select("airport_id", "new.*", (F.col("old") != F.col("new")).alias("was_repaired"))


def clean_carriers(carriers: DataFrame) -> DataFrame:
    """Carrier list to distinct (carrier_code, carrier_name) pairs without nulls."""
    renamed = transforms.rename_columns(carriers, CARRIER_RENAMES).select(*CARRIER_RENAMES.values())
    return transforms.distinct_rows(transforms.drop_null_rows(renamed))


def airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean airports computed from the landed airport records."""
    return clean_airports(storage.read_table(spark, source_dir, AIRPORT_TABLE))


def carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean carriers computed from the landed carrier list."""
    return clean_carriers(storage.read_table(spark, source_dir, CARRIER_TABLE))


def write_lookup(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the silver lookup at ``path`` and return it as stored."""
    storage.write_table(df, path)
    return spark.read.parquet(path)
