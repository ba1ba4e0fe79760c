"""Header audit, count reconciliation, CSV conversion and partition rewrites."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from aerolake.operators import audits
from aerolake.plans import flights as flight_plan
from aerolake.sources import storage

LONG = "FL_DATE,OP_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,DEP_TIME,DEP_DELAY,TAXI_OUT,WHEELS_OFF,WHEELS_ON,TAXI_IN,CRS_ARR_TIME,ARR_TIME,ARR_DELAY,CANCELLED,CANCELLATION_CODE,DIVERTED,CRS_ELAPSED_TIME,ACTUAL_ELAPSED_TIME,AIR_TIME,DISTANCE,CARRIER_DELAY,WEATHER_DELAY,NAS_DELAY,SECURITY_DELAY,LATE_AIRCRAFT_DELAY,Unnamed: 27"
SHORT = "FL_DATE,OP_UNIQUE_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,DEP_TIME,DEP_DELAY,TAXI_OUT,WHEELS_OFF,WHEELS_ON,TAXI_IN,ARR_TIME,ARR_DELAY,AIR_TIME,DISTANCE,CARRIER_DELAY,WEATHER_DELAY,NAS_DELAY,SECURITY_DELAY,LATE_AIRCRAFT_DELAY,"


def test_audit_headers_reorder_matches_and_layouts_differ(spark):
    reordered = LONG.replace("ORIGIN,DEST", "DEST,ORIGIN")
    when = datetime.datetime(2024, 3, 4)
    rows = [
        ("f/2009.csv", "2009.csv", "flights", LONG, when),
        ("f/2014.csv", "2014.csv", "flights", reordered, when),
        ("f/2019.csv", "2019.csv", "flights", SHORT, when),
        ("l/a.dat", "a.dat", "lookups", "1,x", when),
    ]
    df = spark.createDataFrame(rows, "file_path string, file_name string, folder string, header_line string, landed_at timestamp")
    got = {r["file_name"]: r for r in audits.audit_headers(df, "flights").collect()}
    assert set(got) == {"2009.csv", "2014.csv", "2019.csv"}
    assert got["2009.csv"]["matches"] and got["2014.csv"]["matches"]
    b = got["2019.csv"]
    assert not b["matches"]
    assert len(b["missing"]) == 9 and b["extra"] == ["OP_UNIQUE_CARRIER", "_c20"]


def test_reconcile_flags_a_year_and_the_total(spark):
    expected = audits.counts_frame(spark, {2009: 10, 2010: 5})
    actual = audits.counts_frame(spark, {2009: 10, 2010: 4, 2011: 1})
    got = {r["source_year"]: (r["expected"], r["actual"], r["matches"]) for r in audits.reconcile_counts(expected, actual).collect()}
    assert got == {2009: (10, 10, True), 2010: (5, 4, False), 2011: (0, 1, False), None: (15, 15, True)}


def test_csv_conversion_round_trip_and_refusal(spark):
    # Made-up airport records with blanks, quotes, commas, nulls and the missing-code marker.
    rows = [
        (1, "  Padded Field ", 'Say "hi"', "A, B", "\\N", None, 1.5, -0.25, 10, "\\N", "U", "Zone/X"),
        (2, None, "", "C", "ABC", "ABCD", 12.0, 3.0, None, "-2", None, "Zone/Y"),
    ]
    schema = "_c0 bigint, _c1 string, _c2 string, _c3 string, _c4 string, _c5 string, _c6 double, _c7 double, _c8 int, _c9 string, _c10 string, _c11 string"
    df = spark.createDataFrame(rows, schema)
    target = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "airports")
    storage.write_csv_new(df, target)
    back = {r["_c0"]: r for r in storage.read_csv_text(spark, target, 12).collect()}
    assert back["1"]["_c1"] == "  Padded Field " and back["1"]["_c2"] == 'Say "hi"' and back["1"]["_c3"] == "A, B"
    assert back["1"]["_c4"] == "\\N" and back["1"]["_c5"] is None and back["1"]["_c6"] == "1.5"
    assert back["2"]["_c1"] is None and back["2"]["_c8"] is None
    with pytest.raises(AnalysisException):
        storage.write_csv_new(df, target)


def test_rebuilding_one_year_leaves_other_files_alone(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="rebuild-test-"), "flights")
    flight_plan.build_flights(spark, sf_small, path)
    def files(year):
        d = os.path.join(path, f"source_year={year}")
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(os.path.join(d, "**"), recursive=True)}
    before = {y: files(y) for y in (2013, 2015)}
    full = sorted(flight_plan.read_flights(spark, path).collect())
    again = flight_plan.rebuild_year(spark, sf_small, path, 2014)
    assert sorted(again.collect()) == full
    assert {y: files(y) for y in (2013, 2015)} == before
    assert sorted(flight_plan.rebuild_year(spark, sf_small, path, 2014).collect()) == full


def test_rebuild_repairs_a_partly_written_or_stale_year(spark, sf_small):
    import shutil

    path = os.path.join(tempfile.mkdtemp(prefix="repair-test-"), "flights")
    flight_plan.build_flights(spark, sf_small, path)
    full = sorted(flight_plan.read_flights(spark, path).collect())
    year_dir = glob.glob(os.path.join(path, "source_year=2014", "*", "*"))[0]
    parts = sorted(f for f in os.listdir(year_dir) if f.endswith(".parquet"))
    # Simulate a stopped run: the year lost its data files and picked up a stale file of another year.
    for f in parts:
        os.remove(os.path.join(year_dir, f))
    stale = glob.glob(os.path.join(path, "source_year=2013", "**", "*.parquet"), recursive=True)[0]
    shutil.copy(stale, os.path.join(year_dir, "stale.parquet"))
    assert sorted(flight_plan.read_flights(spark, path).collect()) != full
    repaired = flight_plan.rebuild_year(spark, sf_small, path, 2014)
    assert sorted(repaired.collect()) == full


def test_partitioned_writes_hold_no_rows_for_sorting(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with storage.unsorted_writes(spark):
        assert spark.conf.get(setting) == str(storage.OPEN_FOLDERS)
    assert spark.conf.get(setting) == before
    # More folders than a task keeps open at once.
    path = f"{tempfile.mkdtemp(prefix='storage-test-')}/table"
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", f"id % {3 * storage.OPEN_FOLDERS} as part")
    storage.write_partitions(rows, path, ["part"])
    assert sorted(map(tuple, spark.read.parquet(path).select("id", "part").collect())) == sorted(map(tuple, rows.collect()))
