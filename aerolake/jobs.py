"""Runnable jobs: each takes a session and the folder of landed tables.

A job reads the landed tables it needs from ``source_dir`` (one Parquet table
per landed file set), runs its plan and returns a DataFrame. Jobs that store a
table write it under ``out_dir``, or under a new folder beneath the shared
``spark.checkpoint.dir`` when no ``out_dir`` is given, and return the table as
read back from storage.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import parsing
from aerolake.operators import audits, graph, lookups as lookup_ops, transforms
from aerolake.plans import (
    extracts,
    flights as flight_plan,
    flights_store,
    lookups,
    models,
    monthly_report,
    movements,
    quality,
    reports,
    silver,
    sketches,
    star_schema,
)
from aerolake.session import fresh_folder
from aerolake.sources import storage
from aerolake.specs import (
    BAD_AIRPORT_CODES,
    BAD_AIRPORT_NAMES,
    CLEAN_NAMES,
    DEFAULT_OVERRIDE,
    DEFAULT_YEARS,
    FLIGHT_COLUMNS,
    FLIGHT_NAMES,
    OVERRIDE_YEARS,
)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_folder(spark, name)


_stored_flights: ContextVar[str | None] = ContextVar("stored_flights", default=None)


@contextmanager
def stored_flights(path: str) -> Iterator[None]:
    """Within this context, jobs read clean flights from the table stored at ``path``.

    They then scan typed columns of the years they need instead of parsing the
    landed extracts again. Lookups still come from the job's source folder.
    """
    token = _stored_flights.set(path)
    try:
        yield
    finally:
        _stored_flights.reset(token)


def clean(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = DEFAULT_YEARS,
    override: Mapping[str, int] | None = None,
) -> DataFrame:
    """Clean flights of ``years``: from the stored table if one is named, else from the landed extracts."""
    path = _stored_flights.get()
    if path:
        return flight_plan.read_flights(spark, path).filter(F.col("source_year").isin(list(years)))
    return flight_plan.clean_flights(spark, source_dir, years, override)


# Flights silver table -------------------------------------------------------


def build_flights(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Build the typed, null-free flights table partitioned by extract year.

    Headers of both layouts are checked first, each layout is aligned to the
    nine columns by name, and the years written replace only their partitions.
    """
    root = _out(spark, out_dir, "silver")
    return flight_plan.build_flights(spark, source_dir, f"{root}/flights", years)


def build_flights_with_year_override(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = OVERRIDE_YEARS,
    override: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build over 2009 to 2020, taking the year of ``20.csv`` from a name-to-year override."""
    root = _out(spark, out_dir, "silver")
    return flight_plan.build_flights_with_override(
        spark, source_dir, f"{root}/flights", years, override or DEFAULT_OVERRIDE
    )


def rebuild_flight_year(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    year: int = 2014,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Repair one year of the flights table, leaving every other year's files untouched.

    When ``out_dir`` holds no table yet, the full build runs first; then the
    year's partition is rebuilt. Re-running after a stop gives the same table.
    """
    root = _out(spark, out_dir, "silver")
    path = f"{root}/flights"
    try:
        storage.read_parquet(spark, path).limit(1).count()
        exists = True
    except AnalysisException:
        exists = False
    if not exists:
        flight_plan.build_flights(spark, source_dir, path, years)
    return flight_plan.rebuild_year(spark, source_dir, path, year)


def conform_flights(spark: SparkSession, source_dir: str, source_file: str = "2019.csv") -> DataFrame:
    """Every line of one extract as the nine typed columns; failed parses become null."""
    return flight_plan.conform_extract(spark, source_dir, source_file)


def reconcile_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Write the flights table while counting rows per year, then compare with the stored table.

    The expected counts are gathered by an observation on the write itself, so
    the raw extracts are read once.
    """
    root = _out(spark, out_dir, "silver")
    path = f"{root}/flights"
    obs, metrics = flight_plan.year_counts_observation(years)
    clean_rows = flight_plan.clean_flights(spark, source_dir, years).observe(obs, *metrics)
    flight_plan.write_flights(clean_rows, path, years)
    observed = obs.get
    expected = audits.counts_frame(spark, {y: observed[f"y{y}"] for y in years})
    stored = flight_plan.read_flights(spark, path)
    actual = stored.groupBy("source_year").agg(F.count(F.lit(1)).alias("n"))
    return audits.reconcile_counts(expected, actual)


def flights_by_year_month(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store clean flights partitioned by the flight date's calendar year and month."""
    root = _out(spark, out_dir, "reporting")
    path = f"{root}/flights_by_month"
    rows = clean(spark, source_dir).withColumns(
        {"flight_year": F.year("flight_date"), "flight_month": F.month("flight_date")}
    )
    # Extracts are filed by year, not by month: without regrouping, every task
    # would write a file into every month it touches. Rebalancing by month lets
    # adaptive execution cut each month into evenly sized tasks, so every month
    # gets few, large files and a busy month is still split across tasks.
    balanced = rows.hint("rebalance", "flight_year", "flight_month")
    storage.write_partitions(balanced, path, ["flight_year", "flight_month"])
    return spark.read.parquet(path).select(*CLEAN_NAMES, "flight_year", "flight_month")


def rejected_flight_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the lines the clean build drops, with the fields that failed.

    Written as ``rejected_flights`` next to the ``flights`` table.
    """
    root = _out(spark, out_dir, "silver")
    path = f"{root}/rejected_flights"
    storage.write_table(extracts.rejected_lines(spark, source_dir, DEFAULT_YEARS), path)
    return storage.read_parquet(spark, path, extracts.REJECTED_SCHEMA)


def build_flights_from_landing(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
    override: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the flights table from landed ``YYYY.csv`` files of any header layouts."""
    root = _out(spark, out_dir, "silver")
    return flight_plan.build_flights_from_csv(spark, landing_dir, f"{root}/flights", years, override)


def build_silver_from_landing(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all silver tables from a folder of landed text files; returns the lines read, written and dropped per file."""
    return silver.build_from_landing(spark, landing_dir, _out(spark, out_dir, "lake"))


def compact_flights_table(
    spark: SparkSession, table_path: str, target_bytes: int = flights_store.TARGET_BYTES
) -> DataFrame:
    """Merge the small files that repeated loads left in the flights table stored at ``table_path``."""
    return flights_store.merge_files(spark, table_path, target_bytes)


def refresh_monthly_report(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, source_file: str = "20.csv", year: int = 2020
) -> DataFrame:
    """Load a newly landed extract into the flights table and redo the report's months that it touches.

    When ``out_dir`` holds no table and report yet, both are first built from the
    extracts of 2009 to 2019.
    """
    root = _out(spark, out_dir, "lake")
    flights_path, report_path = f"{root}/silver/flights", f"{root}/gold/monthly_delays"
    if not storage.folder_entries(spark, report_path):
        flight_plan.build_flights(spark, source_dir, flights_path)
        monthly_report.write_months(flight_plan.read_flights(spark, flights_path), report_path)
    new = flight_plan.clean_flights(spark, source_dir, [year], {source_file: year})
    return monthly_report.load_and_refresh(new, source_file, flights_path, report_path)


def build_star_schema(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the silver tables and, from these, flights with one row per carrier and airport code; returns them joined."""
    root = _out(spark, out_dir, "lake")
    flights = build_flights(spark, source_dir, f"{root}/silver")
    carriers = clean_carriers(spark, source_dir, f"{root}/silver")
    airports = clean_airports(spark, source_dir, f"{root}/silver")
    return star_schema.read_wide(spark, star_schema.build(flights, carriers, airports, root))


# Lookups -----------------------------------------------------------------------


def clean_airports_file(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Clean a landed headerless airport file (positional columns) into the silver lookup."""
    root = _out(spark, out_dir, "silver")
    records = storage.read_csv_headerless(spark, path, infer=True)
    return lookups.write_lookup(spark, lookups.clean_airports(records), f"{root}/airports")


def clean_carriers_file(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Clean a landed carrier list (headered CSV, fields as text) into the silver lookup."""
    root = _out(spark, out_dir, "silver")
    raw = storage.read_csv_header(spark, path)
    return lookups.write_lookup(spark, lookups.clean_carriers(raw), f"{root}/carriers")


def clean_airports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four-column silver airports lookup."""
    root = _out(spark, out_dir, "silver")
    return lookups.write_lookup(spark, lookups.airports(spark, source_dir), f"{root}/airports")


def repair_airport_text(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the silver table of all complete airport records, with mis-encoded names, cities and countries repaired."""
    root = _out(spark, out_dir, "silver")
    records = storage.read_table(spark, source_dir, lookups.AIRPORT_TABLE)
    return lookups.write_lookup(spark, lookups.repaired_airports(records), f"{root}/repaired_airports")


def clean_carriers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the two-column, deduplicated silver carriers lookup."""
    root = _out(spark, out_dir, "silver")
    return lookups.write_lookup(spark, lookups.carriers(spark, source_dir), f"{root}/carriers")


def write_carrier_layer(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean carrier list as a named table of the silver layer."""
    path = storage.write_layer(lookups.carriers(spark, source_dir), _out(spark, out_dir, "lake"), "silver", "carriers")
    return storage.read_parquet(spark, path)


def convert_airports_to_csv(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the airport records as headerless CSV; refuse to overwrite ``target``."""
    path = target or f"{fresh_folder(spark, 'bronze')}/airports_csv"
    records = storage.read_table(spark, source_dir, lookups.AIRPORT_TABLE)
    storage.write_csv_new(records, path)
    return storage.read_csv_text(spark, path, len(records.columns))


# Enrichment --------------------------------------------------------------------


def flights_with_carrier_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean flights with the carrier's name, by exact inner join on the code."""
    flights = clean(spark, source_dir)
    return lookup_ops.join_using(flights, lookups.carriers(spark, source_dir), "carrier_code").select(
        "carrier_code", *[c for c in CLEAN_NAMES if c != "carrier_code"], "carrier_name"
    )


def decode_carrier_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean flights with the carrier code replaced in place by the carrier's name."""
    return lookup_ops.decode_lookup(
        clean(spark, source_dir), lookups.carriers(spark, source_dir), "carrier_code", "carrier_name"
    )


def enrich_flights_gold(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wide reporting table: flights with carrier names and both airports' city and country."""
    named = flights_with_carrier_names(spark, source_dir)
    airports = lookups.airports(spark, source_dir).select("airport_code", "city", "country")
    side = lookup_ops.sized_broadcast(airports)
    o = side.select(
        F.col("airport_code").alias("o_code"),
        F.col("city").alias("origin_city"),
        F.col("country").alias("origin_country"),
    )
    d = side.select(
        F.col("airport_code").alias("d_code"),
        F.col("city").alias("dest_city"),
        F.col("country").alias("dest_country"),
    )
    wide = named.join(o, F.col("origin") == F.col("o_code"), "left").join(
        d, F.col("dest") == F.col("d_code"), "left"
    )
    cols = [
        "carrier_code", "carrier_name", *[c for c in CLEAN_NAMES if c != "carrier_code"],
        "origin_city", "origin_country", "dest_city", "dest_country",
    ]
    root = _out(spark, out_dir, "gold")
    path = f"{root}/flights_enriched"
    storage.write_table(wide.select(*cols), path)
    return spark.read.parquet(path).select(*cols)


# Reports -------------------------------------------------------------------------


def count_flights_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean flights per extract year."""
    return reports.count_by_year(clean(spark, source_dir))


def last_departures(
    spark: SparkSession,
    source_dir: str,
    year: int = 2019,
    after_date: str = "2019-12-30",
    after_time: str = "23:00",
    k: int = 10,
) -> DataFrame:
    """Latest departures of one extract year after a date and a clock time."""
    return reports.last_departures(clean(spark, source_dir, [year]), after_date, after_time, k)


def flights_after_date_preview(
    spark: SparkSession, source_dir: str, year: int = 2019, after_date: str = "2009-01-05", n: int = 5
) -> DataFrame:
    """A quick look: a few clean flights of one year dated after a given date."""
    return reports.preview_after_date(clean(spark, source_dir, [year]), after_date, n)


def year_over_year_carrier_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's clean flights per year against its count the year before."""
    return reports.year_over_year_growth(clean(spark, source_dir))


def rolling_7day_delay_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per origin and date, flights and mean departure delay over the seven days ending that date."""
    return reports.rolling_7day_delay(clean(spark, source_dir))


def median_air_time_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median air time of every directed route."""
    return reports.median_air_time_by_route(clean(spark, source_dir))


def carrier_share_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's share of departures at each origin per extract year."""
    return reports.carrier_share_by_airport(clean(spark, source_dir))


def daily_first_and_last_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per origin and date, the earliest and latest departure and the number of departures."""
    return reports.daily_first_and_last(clean(spark, source_dir))


def monthly_flights_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per carrier and calendar year with the flights of each month side by side."""
    return reports.monthly_pivot(clean(spark, source_dir))


def delay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure delays in 15-minute buckets per extract year."""
    return reports.delay_histogram(clean(spark, source_dir))


def carrier_year_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights per year and carrier with yearly subtotals and a grand total."""
    return reports.carrier_year_rollup(clean(spark, source_dir))


def carrier_monthly_delays(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per carrier and month delay figures, stored as a reporting table."""
    root = _out(spark, out_dir, "gold")
    path = f"{root}/carrier_monthly_delays"
    storage.write_table(reports.carrier_monthly_delays(clean(spark, source_dir)), path)
    return spark.read.parquet(path)


def airport_monthly_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per origin and calendar month, departures, distinct destinations and mean delay."""
    return reports.airport_monthly_departures(clean(spark, source_dir))


def route_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per directed route, flights, carriers, mean air time and distance range."""
    return reports.route_summary(clean(spark, source_dir))


def route_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th-percentile departure delay of every directed route."""
    return reports.route_delay_percentiles(clean(spark, source_dir))


def top_routes_per_year(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k busiest directed routes of each extract year."""
    return reports.top_routes_per_year(clean(spark, source_dir), k)


def carrier_ontime_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers ranked within each year by their share of flights under 15 minutes late."""
    return reports.carrier_ontime_ranking(clean(spark, source_dir))


def departures_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures and mean delay per hour of day within each extract year."""
    return reports.departures_by_hour(clean(spark, source_dir))


def busiest_days(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k flight dates with the most flights in each extract year."""
    return reports.busiest_days(clean(spark, source_dir), k)


def weekday_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, mean delay and share delayed per weekday within each extract year."""
    return reports.weekday_delay_profile(clean(spark, source_dir))


def route_changes_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's routes per year, with how many are new and how many were dropped."""
    return reports.route_changes_by_carrier(clean(spark, source_dir))


def flight_number_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct directed routes served by each carrier flight number per year."""
    return reports.flight_number_routes(clean(spark, source_dir))


def delay_by_distance_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean departure delay and air time per 500-mile distance band."""
    return reports.delay_by_distance_band(clean(spark, source_dir))


# Airport movements ---------------------------------------------------------------


def _movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.movements(flight_plan.clean_flights(spark, source_dir, keep=movements.ARRIVAL_COLUMNS))


def airport_connections(spark: SparkSession, source_dir: str, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Per airport, the pairs of an arrival and a departure onwards that a passenger can catch."""
    return movements.connections(_movements(spark, source_dir), shortest, longest)


def inbound_delay_effect(spark: SparkSession, source_dir: str, minutes: int = 120) -> DataFrame:
    """Per airport, how strongly the delays of recent arrivals go with those of the departures after them."""
    return movements.inbound_delay_effect(_movements(spark, source_dir), minutes)


def carrier_station_periods(spark: SparkSession, source_dir: str, most_days: int = 30) -> DataFrame:
    """The unbroken periods in which each carrier served each airport."""
    return movements.station_periods(clean(spark, source_dir), most_days)


def peak_flights_aloft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and year, the most of its flights in the air at once: how many aircraft it needs at least."""
    return movements.peak_aloft(clean(spark, source_dir))


# Quality checks ------------------------------------------------------------------


def airports_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean airports per country, and how many carry a usable code."""
    return quality.airports_by_country(lookups.airports(spark, source_dir))


def unknown_carrier_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier codes of clean flights missing from the clean carrier list."""
    return quality.unknown_carrier_codes(clean(spark, source_dir), lookups.carriers(spark, source_dir))


def unknown_airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin and destination codes of clean flights that no clean airport carries."""
    return quality.unknown_airport_codes(clean(spark, source_dir), lookups.airports(spark, source_dir))


def carrier_codes_with_many_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier codes that keep two or more names after cleaning."""
    return quality.carrier_codes_with_many_names(lookups.carriers(spark, source_dir))


def duplicate_airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport codes carried by two or more clean airport rows."""
    return quality.duplicate_airport_codes(lookups.airports(spark, source_dir))


def late_filed_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean flights dated outside the year of the extract they were filed in."""
    return quality.late_filed_flights(clean(spark, source_dir))


def repeated_flight_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows that occur more than once, with their number of copies."""
    return quality.repeated_flight_rows(clean(spark, source_dir))


def implausible_speeds(
    spark: SparkSession, source_dir: str, min_mph: float = 60.0, max_mph: float = 700.0
) -> DataFrame:
    """Clean flights whose distance over air time is unknown, too slow or too fast."""
    return quality.implausible_speeds(clean(spark, source_dir), min_mph, max_mph)


def distance_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directed routes whose clean flights disagree on the distance."""
    return quality.distance_conflicts(clean(spark, source_dir))


# Raw-line analyses -----------------------------------------------------------------


def delay_cause_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes of arrival delay by cause per year and carrier, from the raw cause columns."""
    cols = {"carrier_code": extracts.CARRIER_ALIASES, **{raw: (raw,) for raw, _ in extracts.DELAY_CAUSES}}
    return extracts.delay_cause_totals(extracts.raw_lines(spark, source_dir, cols))


def cancellations_and_diversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled and diverted lines per year and carrier, from the long-layout raw lines."""
    cols = {"carrier_code": ("OP_CARRIER",), "CANCELLED": ("CANCELLED",), "DIVERTED": ("DIVERTED",)}
    lines = extracts.raw_lines(spark, source_dir, cols, tables=[flight_plan.LONG_TABLE])
    return extracts.cancellations_and_diversions(lines)


def taxi_out_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taxi-out minutes per origin and year, from the raw column."""
    lines = extracts.raw_lines(spark, source_dir, {"ORIGIN": ("ORIGIN",), "TAXI_OUT": ("TAXI_OUT",)})
    return extracts.taxi_out_by_airport(lines)


def arrival_delay_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival delay per directed route, from the raw column."""
    cols = {"ORIGIN": ("ORIGIN",), "DEST": ("DEST",), "ARR_DELAY": ("ARR_DELAY",)}
    return extracts.arrival_delay_by_route(extracts.raw_lines(spark, source_dir, cols))


def delay_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-layout lines whose departure delay disagrees with scheduled and actual times."""
    cols = {c: (c,) for c in (
        "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY",
    )}
    lines = extracts.raw_lines(spark, source_dir, cols, tables=[flight_plan.LONG_TABLE])
    return extracts.delay_consistency_check(lines)


def null_profile_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in every raw column of every landed extract file."""
    frames = [extracts.null_profile_by_file(raw) for raw in flight_plan.raw_extracts(spark, source_dir)]
    return frames[0].unionByName(frames[1])


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The narrowest type every non-null value of each raw column parses as."""
    frames = [
        extracts.infer_column_types(storage.read_table(spark, source_dir, name), name)
        for name in (flight_plan.LONG_TABLE, flight_plan.SHORT_TABLE, lookups.CARRIER_TABLE)
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def audit_headers(spark: SparkSession, source_dir: str, folder: str = "flights") -> DataFrame:
    """Whether each landed file's header has the same set of names as the baseline file."""
    return audits.audit_headers(storage.read_table(spark, source_dir, "file_headers"), folder)



# Parsers over the distinct raw values ---------------------------------------------


def _distinct_raw(spark: SparkSession, source_dir: str, columns: Sequence[str]) -> DataFrame:
    values = [
        raw.select(F.col(f"`{c}`").alias("raw"))
        for raw in flight_plan.raw_extracts(spark, source_dir)
        for c in columns
        if c in raw.columns
    ]
    union = values[0]
    for v in values[1:]:
        union = union.unionByName(v)
    return union.filter(F.col("raw").isNotNull()).distinct()


def normalize_dep_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw departure time with its ``'HH:MM'`` form (null when invalid)."""
    return _distinct_raw(spark, source_dir, ["DEP_TIME"]).select("raw", parsing.clock_time("raw").alias("dep_time"))


def parse_flight_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw flight date with its parsed date (null unless year-month-day)."""
    return _distinct_raw(spark, source_dir, ["FL_DATE"]).select("raw", parsing.flight_date("raw").alias("flight_date"))


def parse_whole_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw numeric text of the four measure columns with its integer value."""
    cols = ["OP_CARRIER_FL_NUM", "DEP_DELAY", "AIR_TIME", "DISTANCE"]
    return _distinct_raw(spark, source_dir, cols).select("raw", parsing.whole_number("raw").alias("value"))


# Route network -------------------------------------------------------------------


def busiest_origin(edges: DataFrame) -> str:
    """The origin with the most clean rows (summed edge weights); ties go to the smallest code."""
    top = (
        edges.groupBy("src")
        .agg(F.sum("weight").alias("n"))
        .orderBy(F.desc("n"), F.asc("src"))
        .first()
    )
    return top["src"]


def min_hops_from_airport(spark: SparkSession, source_dir: str, start: str | None = None) -> DataFrame:
    """Fewest flight legs from ``start`` (default: the busiest origin) to every reachable airport."""
    edges = graph.weighted_edges(clean(spark, source_dir)).checkpoint()
    return graph.min_hops(edges, start or busiest_origin(edges))


def route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of airports connected by clean flights in either direction."""
    edges = graph.weighted_edges(clean(spark, source_dir)).checkpoint()
    return graph.connected_components(edges)


def airport_rank(spark: SparkSession, source_dir: str, damping: float = 0.85) -> DataFrame:
    """Airports ranked by a damped random-walk score weighted by flight counts."""
    edges = graph.weighted_edges(clean(spark, source_dir)).checkpoint()
    scores = graph.random_walk_scores(edges, damping=damping)
    return graph.rank_desc(scores, "score").select(
        F.col("node").alias("airport_code"), "score", "rank"
    )


# Estimates, samples and models -----------------------------------------------------


def approx_distinct_routes_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct directed routes per carrier and year, in small memory."""
    return sketches.approx_distinct_routes(clean(spark, source_dir))


def approx_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile departure delay per carrier."""
    return sketches.approx_delay_percentiles(clean(spark, source_dir))


def approx_top_routes(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Routes carrying at least a given share of all clean flights, with their counts."""
    return sketches.heavy_routes(clean(spark, source_dir), share)


def sample_flights_by_year(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible sample keeping every clean row with the same probability."""
    rows = flight_plan.clean_flights(spark, source_dir, keep=["source_file", "line_index"])
    return sketches.sample_by_line(rows, fraction, seed)


def predict_delay_probability(
    spark: SparkSession,
    source_dir: str,
    train_years: Sequence[int] = tuple(range(2009, 2018)),
    score_year: int = 2018,
    out_dir: str | None = None,
) -> DataFrame:
    """Probability of a 15+ minute departure delay for every clean flight of ``score_year``.

    The fitted model is stored under ``out_dir`` (or a new folder of the shared root).
    """
    root = _out(spark, out_dir, "models")
    return models.predict_delay(
        clean(spark, source_dir, train_years), clean(spark, source_dir, [score_year]), f"{root}/delay_model"
    )


def forecast_monthly_flights(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    """Each carrier's forecast monthly flights for ``horizon`` months after the data ends."""
    return models.forecast_monthly(clean(spark, source_dir, OVERRIDE_YEARS, DEFAULT_OVERRIDE), horizon)


# Single operators over whole tables ---------------------------------------------


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The carrier list with its columns renamed to carrier_code and carrier_name."""
    return transforms.rename_columns(
        storage.read_table(spark, source_dir, lookups.CARRIER_TABLE), lookups.CARRIER_RENAMES
    )


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-layout lines without the nineteen columns the flights table discards."""
    raw = storage.read_table(spark, source_dir, flight_plan.LONG_TABLE)
    kept = {"source_file", *transforms.resolve_aliases(raw.columns, FLIGHT_COLUMNS).values()}
    return transforms.drop_columns(raw, [c for c in raw.columns if c not in kept])


def name_positional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport records reduced to positions 1 to 4, named."""
    return transforms.name_positional(
        storage.read_table(spark, source_dir, lookups.AIRPORT_TABLE), lookups.AIRPORT_POSITIONS
    )


def _aligned_lines(spark: SparkSession, source_dir: str, parse: bool) -> DataFrame:
    frames = [
        transforms.align_layout(raw, FLIGHT_COLUMNS, parse=parse, keep=["source_file"])
        for raw in flight_plan.raw_extracts(spark, source_dir)
    ]
    return transforms.union_all(frames)


def align_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of both layouts as the nine target columns, still raw text, by name."""
    return _aligned_lines(spark, source_dir, parse=False)


def replace_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every aligned line with its nine columns replaced in place by their typed values."""
    aligned = _aligned_lines(spark, source_dir, parse=False)
    typed = {t.name: t.parser(F.col(t.name)) for t in FLIGHT_COLUMNS if t.parser is not None}
    return transforms.replace_columns(aligned, typed)


def drop_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every typed line of every file that has no null among the nine columns."""
    typed = replace_columns(spark, source_dir)
    return transforms.drop_null_rows(flight_plan.evaluate_once(typed), FLIGHT_NAMES)


def exclude_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named airport records without the known-bad name and code (nulls fall out too)."""
    named = name_positional(spark, source_dir)
    return transforms.exclude_values(
        named, {"airport_name": list(BAD_AIRPORT_NAMES), "airport_code": list(BAD_AIRPORT_CODES)}
    )


def filter_after_date(
    spark: SparkSession, source_dir: str, year: int = 2019, after_date: str = "2019-06-30"
) -> DataFrame:
    """All clean flights of one extract year dated strictly after ``after_date``."""
    return transforms.filter_after_date(clean(spark, source_dir, [year]), "flight_date", after_date)


def filter_date_and_time(
    spark: SparkSession,
    source_dir: str,
    year: int = 2019,
    after_date: str = "2019-11-30",
    after_time: str = "23:00",
) -> DataFrame:
    """All clean flights of one year after a date and, independently, after a clock time."""
    return transforms.filter_date_and_time(
        clean(spark, source_dir, [year]), "flight_date", after_date, "dep_time", after_time
    )


def join_on_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean flights joined to the clean carrier list on differently named keys, keeping both."""
    carriers = lookups.carriers(spark, source_dir).toDF("code", "name")
    return lookup_ops.join_on_condition(clean(spark, source_dir), carriers, "carrier_code", "code")


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw carrier list without whole-row duplicates (nulls compare equal here)."""
    return transforms.distinct_rows(storage.read_table(spark, source_dir, lookups.CARRIER_TABLE))


def sort_desc(spark: SparkSession, source_dir: str, year: int = 2019) -> DataFrame:
    """All clean flights of one year, latest departure time first, ties on the other columns."""
    rest = [c for c in FLIGHT_NAMES if c != "dep_time"]
    return transforms.sort_desc(clean(spark, source_dir, [year]), "dep_time", *rest)


def union_periods(spark: SparkSession, source_dir: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """The clean rows of all years in one table, one scan for each header layout."""
    return clean(spark, source_dir, years)


def _raw_clock_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_raw(spark, source_dir, ["DEP_TIME"])


def strip_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw departure time with every ``.0`` deleted."""
    return _raw_clock_values(spark, source_dir).select(
        "raw", parsing.strip_pattern("raw", r"\.0").alias("value")
    )


def pad_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct stripped departure time left-padded with zeros to four characters."""
    stripped = parsing.strip_pattern("raw", r"\.0")
    return _raw_clock_values(spark, source_dir).select("raw", parsing.pad_left(stripped, 4).alias("value"))


def parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct padded departure time parsed as ``HHmm`` (null when it is no clock time)."""
    padded = parsing.pad_left(parsing.strip_pattern("raw", r"\.0"), 4)
    return _raw_clock_values(spark, source_dir).select(
        "raw", parsing.parse_timestamp(padded, "HHmm").alias("value")
    )


def format_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct departure time parsed as ``HHmm`` and formatted back as ``HH:mm``."""
    padded = parsing.pad_left(parsing.strip_pattern("raw", r"\.0"), 4)
    parsed = parsing.parse_timestamp(padded, "HHmm")
    return _raw_clock_values(spark, source_dir).select(
        "raw", parsing.format_timestamp(parsed, "HH:mm").alias("value")
    )


def cast_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw carrier code as text (already text: the cast changes nothing)."""
    return _distinct_raw(spark, source_dir, ["OP_CARRIER", "OP_UNIQUE_CARRIER"]).select(
        "raw", parsing.cast_string("raw").alias("value")
    )
