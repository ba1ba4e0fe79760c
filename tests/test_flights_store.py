"""The stored flights table under loads, builds, merges and stops at any step. All rows are made up."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.plans import extracts, flights_store as store, monthly_report, reports, star_schema
from aerolake.specs import FLIGHTS_SCHEMA


def _flights(spark, numbers, year=2018, month=3):
    rows = [(datetime.date(year, month, 1 + n % 28), "AA", n, "X", "Y", "09:05", n % 40, 60, 400, year) for n in numbers]
    return spark.createDataFrame(rows, FLIGHTS_SCHEMA)


def _path():
    return tempfile.mkdtemp(prefix="store-test-") + "/flights"


def _numbers(spark, path):
    return sorted((r[0], r[1]) for r in store.read_flights(spark, path).select("source_year", "flight_number").collect())


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def _stop(*_, **__):
    raise RuntimeError("stopped for the test")


def test_a_load_leaves_all_other_files_alone(spark):
    path = _path()
    store.write_flights(_flights(spark, [1, 2]).union(_flights(spark, [3], 2017)), path, [2017, 2018])
    before = _files(path)
    for _ in range(2):
        store.add_flights(_flights(spark, [4, 4]), path, "new")
    after = _files(path)
    assert before.items() <= after.items() and len(after) > len(before)
    assert _numbers(spark, path) == [(2017, 3), (2018, 1), (2018, 2), (2018, 4), (2018, 4)]


def test_a_build_replaces_loads_whole_years_and_survives_stops(spark, monkeypatch):
    path = _path()
    store.add_flights(_flights(spark, [1]), path, "a")
    store.add_flights(_flights(spark, [2]).union(_flights(spark, [9], 2016)), path, "b")
    with monkeypatch.context() as patch:  # stopped after the new rows appeared, before the old ones were cleared
        patch.setattr(store, "_clear", _stop)
        with pytest.raises(RuntimeError):
            store.write_flights(_flights(spark, [5]), path, [2018])
    assert _numbers(spark, path) == [(2016, 9), (2018, 5)]
    store.write_flights(_flights(spark, [6]), path, [2018])
    assert _numbers(spark, path) == [(2016, 9), (2018, 6)]
    assert len(glob.glob(f"{path}/source_year=2018/**/*.parquet", recursive=True)) == 1
    store.write_flights(_flights(spark, []), path, [2018])
    assert _numbers(spark, path) == [(2016, 9)]
    store.add_flights(_flights(spark, [7]), path, "c")
    assert _numbers(spark, path) == [(2016, 9), (2018, 7)]


def test_merging_keeps_rows_and_survives_stops(spark, monkeypatch):
    path = _path()
    for load in range(5):
        store.add_flights(_flights(spark, [load, load, 99]), path, f"load-{load}")
    store.add_flights(_flights(spark, [1], 2017), path, "one")
    rows, lone = _numbers(spark, path), _files(f"{path}/source_year=2017")
    for name in ("_write", "_clear"):  # before the merged files appear, and before the old ones are cleared
        with monkeypatch.context() as patch:
            write = store._write
            patch.setattr(store, name, _stop if name == "_write" else lambda s, p, y, g: _stop() if list(g) else None)
            with pytest.raises(RuntimeError):
                store.merge_files(spark, path)
        assert _numbers(spark, path) == rows and store._write is write
    got = {r["source_year"]: tuple(r)[1:] for r in store.merge_files(spark, path).collect()}
    assert got[2017] == (1, 1, 1) and got[2018][0] == 15 and got[2018][2] == 1
    assert _numbers(spark, path) == rows and _files(f"{path}/source_year=2017") == lone
    files = _files(path)
    assert len(files) == 2
    again = store.merge_files(spark, path).collect()
    assert _files(path) == files and all(r["files_before"] == r["files_after"] for r in again)
    # A load that runs again after its rows were merged still replaces them.
    store.add_flights(_flights(spark, [3, 3, 99]), path, "load-3")
    assert _numbers(spark, path) == rows


def test_large_years_keep_files_of_about_the_target(spark):
    path = _path()
    numbers = spark.range(60000).select(F.expr("cast(pmod(xxhash64(id), 1000000) as int)").alias("n"))
    rows = _flights(spark, [1]).drop("flight_number").crossJoin(numbers).withColumnRenamed("n", "flight_number")
    for load in range(3):
        store.add_flights(rows.sample(0.5, load).repartition(6), path, str(load))
    count, target = store.read_flights(spark, path).count(), 60_000
    row = store.merge_files(spark, path, target).first()
    sizes = sorted(map(os.path.getsize, _files(path)))
    assert row["flights"] == count and 1 < row["files_after"] == len(sizes) <= row["files_before"] and sizes[1] >= target / 2
    files = _files(path)
    store.merge_files(spark, path, target)
    assert _files(path) == files


def test_merging_deals_rows_evenly_without_sorting_them(spark):
    path = _path()
    for load in range(2):
        store.add_flights(_flights(spark, [7] * 500), path, str(load))
    dealt = store._dealt(store.read_stored(spark, path), 4)
    # Spark sorts each task's rows before it deals them in turn.
    assert "RoundRobin" not in dealt._jdf.queryExecution().toString()
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    files = len(_files(path))
    assert len(sizes) == 4 and sum(sizes) == 1000 and max(sizes) - min(sizes) <= files


def test_refresh_redoes_only_touched_months(spark, monkeypatch):
    path, report = _path(), _path()
    old = _flights(spark, range(40), 2019, 12).union(_flights(spark, range(9), 2019, 11))
    store.write_flights(old, path, [2019])
    monthly_report.write_months(old, report)
    new = _flights(spark, range(5), 2020, 1).union(_flights(spark, range(7), 2019, 12).withColumn("source_year", F.lit(2020)))
    untouched = _files(f"{report}/flight_year=2019/flight_month=11")
    with monkeypatch.context() as patch:  # stopped between loading the flights and redoing the months
        patch.setattr(monthly_report, "write_months", _stop)
        with pytest.raises(RuntimeError):
            monthly_report.load_and_refresh(new, "20.csv", path, report)
    for _ in range(2):
        got = monthly_report.load_and_refresh(new, "20.csv", path, report)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, reports.carrier_monthly_delays(old.union(new)).collect()))
    assert untouched and _files(f"{report}/flight_year=2019/flight_month=11") == untouched


def test_star_schema_keeps_each_flight_once(spark):
    flights = _flights(spark, [1, 1, 2]).union(_flights(spark, [3]).withColumns({"carrier_code": F.lit("aa"), "dest": F.lit("?")}))
    carriers = spark.createDataFrame([("AA", "b"), ("AA", "B"), ("ZZ", "z")], "carrier_code string, carrier_name string")
    places = [("n", "c2", "k1", "X"), ("n", "c1", "k2", "X"), ("m", "c", "k", "W")]
    airports = spark.createDataFrame(places, "airport_name string, city string, country string, airport_code string")
    paths = star_schema.build(flights, carriers, airports, tempfile.mkdtemp(prefix="star-test-"))
    wide = star_schema.read_wide(spark, paths).orderBy("flight_number").collect()
    assert [r["flight_number"] for r in wide] == [1, 1, 2, 3]
    assert [r["carrier_name"] for r in wide] == ["B", "B", "B", None]
    assert all((r["origin_name"], r["origin_city"], r["origin_country"]) == ("n", "c1", "k2") for r in wide)
    assert wide[0]["dest_name"] is None and wide[3]["dest"] == "?"
    assert {r[0] for r in spark.read.parquet(paths["carriers"]).select("carrier_code").collect()} == {"AA", "aa", "ZZ"}
    assert spark.read.parquet(paths["airports"]).count() == 4


def test_preview_shows_a_few_later_flights(spark, sf_small):
    rows = jobs.flights_after_date_preview(spark, sf_small, 2019, "2019-06-30", 4).collect()
    assert len(rows) == 4 and all(r["flight_date"] > datetime.date(2019, 6, 30) for r in rows)


@pytest.mark.parametrize(
    "values, kind",
    [
        (["1", "-2147483648"], "INT"), (["1", "2147483648"], "BIGINT"), (["1", "9223372036854775808"], "DOUBLE"),
        (["905.0", "NaN", "1e5"], "DOUBLE"), (["true", "FALSE"], "BOOLEAN"), (["true", "1"], "STRING"),
        (["2019-01-05"], "DATE"), (["2019-1-5"], "STRING"), (["2019-02-30"], "STRING"), (["2019-01-05", "1"], "STRING"),
        ([], "STRING"),
    ],
)
def test_inferred_type_is_the_narrowest_that_fits(spark, values, kind):
    table = spark.createDataFrame([("f", v) for v in [None, *values]], "source_file string, `a b` string")
    assert list(map(tuple, extracts.infer_column_types(table, "t").collect())) == [("t", "a b", kind)]
