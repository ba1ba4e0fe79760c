"""Structured Streaming jobs over flight extracts as they land.

Landed extracts arrive as Parquet files of either header layout in a landing
folder, or in several that one pattern names. An extract may take many files, and
a file may hold lines of many extracts. Every job keeps its progress in a checkpoint
folder, so a stopped job resumes where it stopped and no file is read twice:

* ``ingest`` appends clean rows to the flights table through the file sink,
  whose commit log makes each batch visible exactly once;
* ``hourly_departures`` counts departures per origin in event-time hours with a
  watermark, emitting a window once it can no longer change;
* ``running_carrier_delays`` keeps running totals per carrier in state;
* ``long_delay_alerts`` appends one alert per very late flight, joined to the
  carrier names.

Every job runs with ``availableNow``: it processes what has landed and stops. One
micro-batch takes all of that, so the number of batches doesn't grow with the
files, and an extract of many files is taken whole: rows of its later files can't
be late because of its earlier ones. ``files_per_batch`` may limit a batch to that
many files, oldest first, where each extract is a single file. ``extracts`` may name
the extracts to take, where others lie in the same files.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.parsing import hour_of_clock
from aerolake.operators.lookups import sized_broadcast
from aerolake.plans import flights as flight_plan
from aerolake.sources import storage
from aerolake.specs import (
    CLEAN_NAMES,
    DEFAULT_OVERRIDE,
    FLIGHTS_SCHEMA,
    LONG_LAYOUT,
    OVERRIDE_YEARS,
    SHORT_LAYOUT,
)


def _stored_name(raw: str) -> str:
    return raw.replace(": ", "_")


# Every column either layout may carry, as stored in landed Parquet files.
LANDING_COLUMNS: tuple[str, ...] = ("source_file",) + tuple(
    dict.fromkeys(_stored_name(c) for c in LONG_LAYOUT + SHORT_LAYOUT)
)
LANDING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LANDING_COLUMNS])

HOURLY_SCHEMA = "origin string, window_start timestamp_ntz, departures bigint"


def extract_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None, extracts: Sequence[str] | None = None
) -> DataFrame:
    """Landed extract lines as a stream, in one batch or, with a limit, oldest files first."""
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    lines = (
        spark.readStream.schema(LANDING_SCHEMA)
        .options(recursiveFileLookup=True, maxFileAge="36500d", **limit)
        .parquet(landing_dir)
    )
    return lines if extracts is None else lines.filter(F.col("source_file").isin(list(extracts)))


def clean_stream(
    lines: DataFrame,
    years: Sequence[int] = OVERRIDE_YEARS,
    override: Mapping[str, int] | None = DEFAULT_OVERRIDE,
) -> DataFrame:
    """Clean flight rows of a stream of lines of either layout, as in the batch build."""
    names = flight_plan.file_names_for(years, override)
    merged = (
        lines.filter(F.col("source_file").isin(names))
        .withColumn("source_year", flight_plan.source_year("source_file", override))
        # Each landed file carries one of the two carrier columns; the other is null.
        .withColumn("OP_CARRIER", F.coalesce("OP_CARRIER", "OP_UNIQUE_CARRIER"))
        .drop("OP_UNIQUE_CARRIER")
    )
    conformed = flight_plan.conform(merged, keep=["source_year"])
    return flight_plan.drop_incomplete(conformed).select(*CLEAN_NAMES)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    extracts: Sequence[str] | None = None,
) -> DataFrame:
    """Append every newly landed extract's clean rows to the flights table, exactly once.

    The table may hold built years already. Each micro-batch writes under a name
    made of the checkpoint and its number, so a batch that runs again after a
    failure replaces itself.
    """
    rows = clean_stream(extract_stream(spark, landing_dir, files_per_batch, extracts))
    stream = f"{zlib.crc32(checkpoint.encode()):08x}"

    def add(batch: DataFrame, number: int) -> None:
        flight_plan.add_flights(batch, table_path, f"stream-{stream}-{number}")

    _run(rows.writeStream.foreachBatch(add), checkpoint)
    return flight_plan.read_flights(spark, table_path)


def event_time() -> F.Column:
    """The flight date at its departure clock, without a time zone."""
    minutes = F.substring("dep_time", 4, 2).cast("int")
    clock = F.make_dt_interval(F.lit(0), hour_of_clock("dep_time"), minutes)
    return F.col("flight_date").cast("timestamp_ntz") + clock


def _last_batch(spark: SparkSession, windows: str, before: int | None = None) -> int | None:
    """The last batch, or the last one before a given batch, whose windows are stored."""
    numbers = [int(n) for n in storage.subfolders(spark, windows, "batch=")]
    return max((n for n in numbers if before is None or n < before), default=None)


def _windows(spark: SparkSession, windows: str, number: int, lateness: str) -> tuple[DataFrame, F.Column]:
    """The windows stored by a batch, and whether one can no longer change after it."""
    stored = spark.read.schema(f"{HOURLY_SCHEMA}, latest timestamp_ntz").parquet(f"{windows}/batch={number}")
    watermark = F.max("latest") - F.expr(f"INTERVAL {lateness}")
    passed = stored.agg(watermark.cast("string")).first()[0]
    ended = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(passed).cast("timestamp_ntz")
    return stored, F.coalesce(ended, F.lit(False))


def hourly_departures(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint: str,
    lateness: str = "14 days",
    files_per_batch: int | None = None,
    extracts: Sequence[str] | None = None,
) -> DataFrame:
    """Departures per origin in tumbling event-time hours, tolerating late-filed rows.

    Windows are appended to ``out_path`` once the watermark (latest event time
    minus ``lateness``) passes their end; rows that come later for them are left
    out. The returned table adds the windows still open, so it holds every window
    seen so far, each exactly once.

    A batch may hold years of flights, so its windows are kept as a table in the
    checkpoint folder, which needs no memory for each window. Both this table and
    the output are written under the batch's number: one that runs again after a
    failure replaces itself. The tables of earlier batches stay in the folder.
    """
    rows = clean_stream(extract_stream(spark, landing_dir, files_per_batch, extracts))
    windows = f"{checkpoint}/windows"

    def count(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        counts = batch.groupBy("origin", F.window("event_time", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("departures"), F.max("event_time").alias("latest")
        )
        earlier = _last_batch(session, windows, before=number)
        if earlier is not None:
            stored, ended = _windows(session, windows, earlier, lateness)
            both = stored.unionByName(counts).filter(~ended)
            counts = both.groupBy("origin", "window_start").agg(
                F.sum("departures").alias("departures"), F.max("latest").alias("latest")
            )
        counts.write.mode("overwrite").parquet(f"{windows}/batch={number}")
        stored, ended = _windows(session, windows, number, lateness)
        stored.filter(ended).drop("latest").write.mode("overwrite").parquet(f"{out_path}/batch={number}")

    _run(rows.select("origin", event_time().alias("event_time")).writeStream.foreachBatch(count), checkpoint)
    last = _last_batch(spark, windows)
    if last is None:  # nothing has landed yet
        return spark.createDataFrame([], HOURLY_SCHEMA)
    stored, ended = _windows(spark, windows, last, lateness)
    emitted = spark.read.schema(HOURLY_SCHEMA).parquet(out_path).drop("batch")
    return emitted.unionByName(stored.filter(~ended).drop("latest"))


def running_carrier_delays(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    extracts: Sequence[str] | None = None,
) -> DataFrame:
    """Running flights and mean departure delay per carrier, rewritten after every batch.

    The totals live in the query's state; each batch replaces the table with the
    current totals, so a retried batch writes the same table again.
    """
    totals = (
        clean_stream(extract_stream(spark, landing_dir, files_per_batch, extracts))
        .groupBy("carrier_code")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("dep_delay").alias("delay_sum"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "carrier_code", "flights", (F.col("delay_sum") / F.col("flights")).alias("avg_dep_delay")
        ).write.mode("overwrite").parquet(table_path)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.schema("carrier_code string, flights bigint, avg_dep_delay double").parquet(table_path)


def long_delay_alerts(
    spark: SparkSession,
    landing_dir: str,
    carriers: DataFrame,
    out_path: str,
    checkpoint: str,
    threshold: int = 180,
    files_per_batch: int | None = None,
    extracts: Sequence[str] | None = None,
) -> DataFrame:
    """One alert row per streamed clean flight delayed ``threshold`` minutes or more.

    Each alert carries the carrier's name from the (size-checked, broadcast)
    clean carrier list: one row per matching name, or a null name when none
    matches. Alerts go through the file sink, so none is lost or doubled.
    """
    late = clean_stream(extract_stream(spark, landing_dir, files_per_batch, extracts)).filter(
        F.col("dep_delay") >= threshold
    )
    names = sized_broadcast(carriers.select("carrier_code", "carrier_name"))
    alerts = late.join(names, "carrier_code", "left").select(*CLEAN_NAMES, "carrier_name")
    _run(alerts.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint)
    schema = T.StructType(list(FLIGHTS_SCHEMA.fields) + [T.StructField("carrier_name", T.StringType(), True)])
    return spark.read.schema(schema).parquet(out_path)
