"""Streaming jobs on a small landing folder built here, including a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from aerolake.specs import LONG_LAYOUT, SHORT_LAYOUT
from aerolake.streaming import flights_stream


def _line(layout, **values):
    stored = [c.replace(": ", "_") for c in layout]
    return {c: values.get(c) for c in stored}


def _land(spark, landing, name, layout, rows, mtime):
    stored = ["source_file"] + [c.replace(": ", "_") for c in layout]
    data = [tuple([name] + [r.get(c) for c in stored[1:]]) for r in rows]
    schema = ", ".join(f"`{c}` string" for c in stored)
    target = os.path.join(landing, name)
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(target)
    for f in os.listdir(target):
        os.utime(os.path.join(target, f), (mtime, mtime))


def _flight(layout, carrier_col, date, carrier, dep, delay, origin="AAA"):
    return _line(
        layout, FL_DATE=date, **{carrier_col: carrier}, OP_CARRIER_FL_NUM="10", ORIGIN=origin, DEST="BBB",
        DEP_TIME=dep, DEP_DELAY=delay, AIR_TIME="60.0", DISTANCE="400.0",
    )


def test_ingest_resumes_without_loss_or_duplicates(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    first = [
        _flight(LONG_LAYOUT, "OP_CARRIER", "2018-01-01", "AA", "905.0", "200.0"),
        _flight(LONG_LAYOUT, "OP_CARRIER", "2018-01-01", "AA", "905.0", "200.0"),  # a repeated line stays
        _flight(LONG_LAYOUT, "OP_CARRIER", "2018-01-02", "BB", "2400.0", "5.0"),  # invalid clock: dropped
    ]
    _land(spark, landing, "2018.csv", LONG_LAYOUT, first, 1_700_000_000)
    table, ck = os.path.join(root, "flights"), os.path.join(root, "ck")
    after_first = flights_stream.ingest(spark, landing, table, ck)
    assert after_first.count() == 2
    second = [_flight(SHORT_LAYOUT, "OP_UNIQUE_CARRIER", "2020-03-01", "CC", "1230.0", "-3.0")]
    _land(spark, landing, "20.csv", SHORT_LAYOUT, second, 1_700_100_000)
    after_second = flights_stream.ingest(spark, landing, table, ck)
    rows = after_second.collect()
    assert len(rows) == 3
    assert {(r["carrier_code"], r["source_year"]) for r in rows} == {("AA", 2018), ("CC", 2020)}
    assert flights_stream.ingest(spark, landing, table, ck).count() == 3


def test_hourly_windows_and_running_totals(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    rows = [
        _flight(LONG_LAYOUT, "OP_CARRIER", "2018-01-01", "AA", "905.0", "10.0"),
        _flight(LONG_LAYOUT, "OP_CARRIER", "2018-01-01", "AA", "959.0", "20.0"),
        _flight(LONG_LAYOUT, "OP_CARRIER", "2018-02-01", "BB", "1000.0", "200.0", origin="CCC"),
    ]
    _land(spark, landing, "2018.csv", LONG_LAYOUT, rows, 1_700_000_000)
    hourly = flights_stream.hourly_departures(spark, landing, os.path.join(root, "h"), os.path.join(root, "hck"))
    got = {(r["origin"], str(r["window_start"])): r["departures"] for r in hourly.collect()}
    assert got == {("AAA", "2018-01-01 09:00:00"): 2, ("CCC", "2018-02-01 10:00:00"): 1}
    running = flights_stream.running_carrier_delays(spark, landing, os.path.join(root, "r"), os.path.join(root, "rck"))
    assert {(r[0], r[1], r[2]) for r in running.collect()} == {("AA", 2, 15.0), ("BB", 1, 200.0)}
    carriers = spark.createDataFrame([("BB", "Bee Air"), ("BB", "Bee Air (1)")], "carrier_code string, carrier_name string")
    alerts = flights_stream.long_delay_alerts(
        spark, landing, carriers, os.path.join(root, "a"), os.path.join(root, "ack"), threshold=180
    )
    assert sorted(r["carrier_name"] for r in alerts.collect()) == ["Bee Air", "Bee Air (1)"]
    assert alerts.filter(F.col("dep_delay") < 180).count() == 0


def test_late_rows_within_lateness_count_and_restarts_count_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    hourly_out, hourly_ck = os.path.join(root, "h"), os.path.join(root, "hck")
    run_out, run_ck = os.path.join(root, "r"), os.path.join(root, "rck")
    alert_out, alert_ck = os.path.join(root, "a"), os.path.join(root, "ack")
    carriers = spark.createDataFrame([("AA", "Aye Air")], "carrier_code string, carrier_name string")

    first = [_flight(LONG_LAYOUT, "OP_CARRIER", "2018-02-01", "AA", "1000.0", "190.0")]
    _land(spark, landing, "2018.csv", LONG_LAYOUT, first, 1_700_000_000)
    flights_stream.hourly_departures(spark, landing, hourly_out, hourly_ck)
    flights_stream.running_carrier_delays(spark, landing, run_out, run_ck)
    flights_stream.long_delay_alerts(spark, landing, carriers, alert_out, alert_ck)

    # A file landing later holds a flight dated a week earlier: within the 14-day lateness.
    late = [_flight(SHORT_LAYOUT, "OP_UNIQUE_CARRIER", "2018-01-25", "AA", "1015.0", "200.0")]
    _land(spark, landing, "2019.csv", SHORT_LAYOUT, late, 1_700_100_000)
    hourly = flights_stream.hourly_departures(spark, landing, hourly_out, hourly_ck)
    got = {str(r["window_start"]): r["departures"] for r in hourly.collect()}
    assert got == {"2018-02-01 10:00:00": 1, "2018-01-25 10:00:00": 1}

    running = flights_stream.running_carrier_delays(spark, landing, run_out, run_ck).collect()
    assert [(r[0], r[1], r[2]) for r in running] == [("AA", 2, 195.0)]

    alerts = flights_stream.long_delay_alerts(spark, landing, carriers, alert_out, alert_ck)
    assert alerts.count() == 2
    assert flights_stream.long_delay_alerts(spark, landing, carriers, alert_out, alert_ck).count() == 2


def test_an_extract_of_several_files_is_taken_whole(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    # Made-up flights: the extract's first file holds its last day, so its other files are months older.
    for number, date in enumerate(["2018-12-31", "2018-01-01", "2018-06-01", "2018-01-01"]):
        rows = [_flight(LONG_LAYOUT, "OP_CARRIER", date, "AA", "905.0", "10.0")]
        _land(spark, os.path.join(landing, str(number)), "2018.csv", LONG_LAYOUT, rows, 1_700_000_000 + number)
    hourly = flights_stream.hourly_departures(spark, landing, os.path.join(root, "h"), os.path.join(root, "hck"))
    got = {str(r["window_start"]): r["departures"] for r in hourly.collect()}
    assert got == {"2018-01-01 09:00:00": 2, "2018-06-01 09:00:00": 1, "2018-12-31 09:00:00": 1}
    flights_stream.running_carrier_delays(spark, landing, os.path.join(root, "r"), os.path.join(root, "rck"))
    # One batch for all files, however many there are.
    assert [f for f in os.listdir(os.path.join(root, "rck", "commits")) if f.isdigit()] == ["0"]


def test_hourly_windows_are_emitted_once_they_can_no_longer_change(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ck = (os.path.join(root, name) for name in ("landing", "h", "hck"))

    def land(name, mtime, *dates):
        # Made-up flights, all departing at 10:00.
        rows = [_flight(LONG_LAYOUT, "OP_CARRIER", date, "AA", "1000.0", "5.0") for date in dates]
        _land(spark, landing, name, LONG_LAYOUT, rows, mtime)
        hourly = flights_stream.hourly_departures(spark, landing, out, ck).collect()
        emitted = {str(r["window_start"])[:10]: r["departures"] for r in spark.read.parquet(out).collect()}
        return {str(r["window_start"])[:10]: r["departures"] for r in hourly}, emitted

    seen, emitted = land("2016.csv", 1_700_000_000, "2018-01-01", "2018-01-18", "2018-02-01")
    assert seen == {"2018-01-01": 1, "2018-01-18": 1, "2018-02-01": 1}
    assert emitted == {"2018-01-01": 1}  # 18 January ends less than 14 days before the latest flight
    # The first window is closed; the other two still count what comes later.
    seen, emitted = land("2017.csv", 1_700_100_000, "2018-01-01", "2018-01-18", "2018-02-03")
    assert seen == {"2018-01-01": 1, "2018-01-18": 2, "2018-02-01": 1, "2018-02-03": 1}
    assert emitted == {"2018-01-01": 1, "2018-01-18": 2}
    # The windows lie in a table, not in state that an executor holds in memory.
    assert not os.path.exists(os.path.join(ck, "state"))


def test_hourly_departures_before_anything_has_landed(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.mkdir(landing)
    assert flights_stream.hourly_departures(spark, landing, os.path.join(root, "h"), os.path.join(root, "ck")).count() == 0


def test_extracts_are_chosen_by_name_from_shared_files(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    # Made-up flights: one file holds the lines of two extracts.
    lines = [
        _flight(LONG_LAYOUT, "OP_CARRIER", f"{year}-01-01", "AA", "905.0", "10.0") | {"source_file": f"{year}.csv"}
        for year in (2017, 2018)
    ]
    schema = ", ".join(f"`{c}` string" for c in lines[0])
    spark.createDataFrame([tuple(line.values()) for line in lines], schema).write.parquet(os.path.join(root, "long.parquet"))
    pattern = os.path.join(root, "{long,short}.parquet")
    table = flights_stream.ingest(spark, pattern, os.path.join(root, "f"), os.path.join(root, "ck"), extracts=["2018.csv"])
    assert [r["source_year"] for r in table.collect()] == [2018]
