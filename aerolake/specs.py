"""Table specifications: each silver table declared once, as data.

A target column names the raw aliases it may come from (the first one present
in an extract wins) and the parser that types it. Layout specs list the raw
columns each known extract layout carries, so header drift can be reported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import types as T

from aerolake.functions import parsing


@dataclass(frozen=True)
class TargetColumn:
    name: str
    aliases: tuple[str, ...]
    parser: Callable[[Column], Column] | None
    dtype: T.DataType


# The nine flight columns kept in silver, with the raw header names they come from.
FLIGHT_COLUMNS: tuple[TargetColumn, ...] = (
    TargetColumn("flight_date", ("FL_DATE",), parsing.flight_date, T.DateType()),
    TargetColumn("carrier_code", ("OP_CARRIER", "OP_UNIQUE_CARRIER"), None, T.StringType()),
    TargetColumn("flight_number", ("OP_CARRIER_FL_NUM",), parsing.whole_number, T.IntegerType()),
    TargetColumn("origin", ("ORIGIN",), None, T.StringType()),
    TargetColumn("dest", ("DEST",), None, T.StringType()),
    TargetColumn("dep_time", ("DEP_TIME",), parsing.clock_time, T.StringType()),
    TargetColumn("dep_delay", ("DEP_DELAY",), parsing.whole_number, T.IntegerType()),
    TargetColumn("air_time", ("AIR_TIME",), parsing.whole_number, T.IntegerType()),
    TargetColumn("distance", ("DISTANCE",), parsing.whole_number, T.IntegerType()),
)

FLIGHT_NAMES: tuple[str, ...] = tuple(c.name for c in FLIGHT_COLUMNS)
CLEAN_NAMES: tuple[str, ...] = FLIGHT_NAMES + ("source_year",)

FLIGHTS_SCHEMA = T.StructType(
    [T.StructField(c.name, c.dtype, True) for c in FLIGHT_COLUMNS]
    + [T.StructField("source_year", T.IntegerType(), True)]
)

# Raw header of the long layout, used by the extracts of 2009 to 2018.
LONG_LAYOUT: tuple[str, ...] = (
    "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME",
    "DEP_TIME", "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN",
    "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY", "CANCELLED", "CANCELLATION_CODE",
    "DIVERTED", "CRS_ELAPSED_TIME", "ACTUAL_ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY", "Unnamed: 27",
)

# Raw header of the short layout, used from 2019 on; the last header is blank.
SHORT_LAYOUT: tuple[str, ...] = (
    "FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "DEP_TIME",
    "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "ARR_TIME",
    "ARR_DELAY", "AIR_TIME", "DISTANCE", "CARRIER_DELAY", "WEATHER_DELAY",
    "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY", "_c20",
)

# Arrival-delay cause columns and the names of their minute totals.
DELAY_CAUSES: tuple[tuple[str, str], ...] = (
    ("CARRIER_DELAY", "carrier_minutes"),
    ("WEATHER_DELAY", "weather_minutes"),
    ("NAS_DELAY", "nas_minutes"),
    ("SECURITY_DELAY", "security_minutes"),
    ("LATE_AIRCRAFT_DELAY", "late_aircraft_minutes"),
)

# Known-bad airport rows removed by the airports cleaning: a mis-encoded name and a code.
BAD_AIRPORT_NAMES: tuple[str, ...] = ("PlÃ¡cido de Castro",)
BAD_AIRPORT_CODES: tuple[str, ...] = ("SIA",)

# Text the airport file uses for a missing value.
MISSING_MARKER = "\\N"

DEFAULT_YEARS: tuple[int, ...] = tuple(range(2009, 2020))
OVERRIDE_YEARS: tuple[int, ...] = tuple(range(2009, 2021))
DEFAULT_OVERRIDE: dict[str, int] = {"20.csv": 2020}
