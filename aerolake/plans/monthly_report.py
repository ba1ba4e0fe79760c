"""The stored monthly carrier report, kept up to date month by month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.plans import flights_store, reports
from aerolake.sources import storage

MONTH = ("flight_year", "flight_month")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report as stored, in the column order of ``reports.carrier_monthly_delays``."""
    columns = ["carrier_code", *MONTH, "flights", "avg_dep_delay", "delayed_share"]
    return storage.read_parquet(spark, path).select(*columns)


def write_months(flights: DataFrame, path: str, months: Sequence[date] | None = None) -> None:
    """Compute the report over ``flights`` and store it, one folder for each month.

    With ``months``, given by their first days, only these are computed and
    replaced. Their flights are found by date, wherever they were filed.
    """
    if months is not None:
        if not months:
            return
        day = F.col("flight_date")
        # The plain range reaches the scan, which then skips files of other dates.
        between = (day >= F.lit(min(months))) & (day <= F.last_day(F.lit(max(months))))
        flights = flights.filter(between & F.trunc(day, "month").isin(list(months)))
    rows = reports.carrier_monthly_delays(flights)
    storage.write_partitions(rows.hint("rebalance", *MONTH), path, MONTH)


def load_and_refresh(new: DataFrame, load: str, flights_path: str, report_path: str) -> DataFrame:
    """Add the clean flights of a new extract to the stored table, and redo the months they are dated in.

    Both steps replace what an earlier try under the same ``load`` left, so the
    refresh can be repeated, also after a stop at any point.
    """
    spark = new.sparkSession
    flights_store.add_flights(new, flights_path, load)
    stored = flights_store.read_stored(spark, flights_path)
    touched = stored.filter(F.col("written_by") == load).select(F.trunc("flight_date", "month").alias("month")).distinct()
    write_months(stored, report_path, [row["month"] for row in touched.collect()])
    return read_report(spark, report_path)
