"""All silver tables from one folder of landed text files, with an account of every line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import transforms
from aerolake.plans import flights as flight_plan, flights_store, lookups
from aerolake.sources import landing, storage
from aerolake.specs import DEFAULT_OVERRIDE, OVERRIDE_YEARS

CARRIER_FILE = "carrier_list.csv"
AIRPORT_FILE = "airports.dat"
AIRPORT_FIELDS = 12


def build_from_landing(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    years: Sequence[int] = OVERRIDE_YEARS,
    override: Mapping[str, int] | None = DEFAULT_OVERRIDE,
) -> DataFrame:
    """Write the silver tables flights, carriers and airports from landed files; returns the lines of each file.

    ``landing_dir`` holds the yearly extracts in ``flights`` and both lookup
    files in ``lookups``. The headers of all extracts are checked before any
    line is read. One row per file: its ``lines`` without the header, how many
    were ``written`` to ``table_name``, as read back, and how many ``dropped``.
    """
    extracts = landing.read_extracts(spark, f"{landing_dir}/flights", **storage.EXACT)
    selected = [flight_plan.select_years(frame, years, override) for frame in extracts]
    flights_path = f"{root}/silver/flights"
    clean = flight_plan.clean_lines(selected, keep=["source_file"])
    flights_store.write_flights(clean, flights_path, years, written_by=F.col("source_file"))

    files = landing.file_headers(spark, f"{landing_dir}/flights").select("file_name")
    counts = [frame.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("lines")) for frame in extracts]
    stored = flights_store.read_stored(spark, flights_path)
    written = stored.groupBy(F.col("written_by").alias("file_name")).agg(F.count(F.lit(1)).alias("written"))
    account = files.join(transforms.union_all(counts), "file_name", "left").join(written, "file_name", "left")
    account = account.select("file_name", F.lit("flights").alias("table_name"), "lines", "written")

    carriers = storage.read_csv_header(spark, f"{landing_dir}/lookups/{CARRIER_FILE}", multiLine=True, **storage.EXACT)
    airports = storage.read_csv_text(spark, f"{landing_dir}/lookups/{AIRPORT_FILE}", AIRPORT_FIELDS)
    rows = []
    for name, table, raw, cleaned in (
        (CARRIER_FILE, "carriers", carriers, lookups.clean_carriers(carriers)),
        (AIRPORT_FILE, "airports", airports, lookups.clean_airports(airports)),
    ):
        path = storage.write_layer(cleaned, root, "silver", table)
        rows.append((name, table, raw.count(), storage.read_parquet(spark, path).count()))
    both = account.unionByName(spark.createDataFrame(rows, "file_name string, table_name string, lines bigint, written bigint"))
    return both.fillna(0, ["lines", "written"]).withColumn("dropped", F.col("lines") - F.col("written"))
