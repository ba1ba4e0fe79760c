"""The stored flights table under builds, rebuilds and streams, and jobs that read it. All rows are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from aerolake import jobs
from aerolake.functions import parsing
from aerolake.operators import graph
from aerolake.plans import extracts, flights as flight_plan, sketches
from aerolake.sources import landing, storage
from aerolake.specs import LONG_LAYOUT, SHORT_LAYOUT
from aerolake.streaming import flights_stream


def _tables(spark, lines):
    """A folder of extract tables with (file, date, airline, number) flights."""
    folder = tempfile.mkdtemp(prefix="table-test-")
    for name, layout, carrier in (
        ("flight_rows", LONG_LAYOUT, "OP_CARRIER"), ("flight_rows_b", SHORT_LAYOUT, "OP_UNIQUE_CARRIER")
    ):
        columns = ["source_file", *(c.replace(": ", "_") for c in layout)]
        rows = []
        for file, date, airline, number in lines:
            if (file in ("2019.csv", "20.csv")) == (name == "flight_rows_b"):
                values = {
                    "source_file": file, "FL_DATE": date, carrier: airline, "OP_CARRIER_FL_NUM": number, "ORIGIN": "AAA",
                    "DEST": "BBB", "DEP_TIME": "905.0", "DEP_DELAY": "1.0", "AIR_TIME": "60.0", "DISTANCE": "400.0",
                }
                rows.append(tuple(values.get(c) for c in columns))
        spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _numbers(table):
    return sorted((r["source_year"], r["flight_number"]) for r in table.select("source_year", "flight_number").collect())


FLIGHTS = [("2017.csv", "2017-01-02", "AA", "1"), ("2018.csv", "2018-01-02", "AA", "2")]
NEW = [("2019.csv", "2019-01-02", "AA", "3"), ("2019.csv", "2019-01-03", "AA", "4")]


def test_builds_and_streams_share_one_table(spark):
    path = tempfile.mkdtemp(prefix="shared-test-") + "/flights"
    flight_plan.build_flights(spark, _tables(spark, FLIGHTS), path, [2017, 2018])
    source = _tables(spark, FLIGHTS + NEW)
    landed = tempfile.mkdtemp(prefix="landed-test-")
    storage.read_parquet(spark, f"{source}/flight_rows_b.parquet").write.parquet(f"{landed}/2019.csv")
    everything = [(2017, 1), (2018, 2), (2019, 3), (2019, 4)]
    assert _numbers(flights_stream.ingest(spark, landed, path, path + "-checkpoint")) == everything
    # A second checkpoint at the same place stands for batches that run again after a failure.
    batch = flight_plan.clean_flights(spark, source, [2019])
    flight_plan.add_flights(batch, path, "batch-0")
    flight_plan.add_flights(batch, path, "batch-0")
    assert _numbers(flight_plan.read_flights(spark, path)) == sorted(everything + everything[2:])
    assert _numbers(flight_plan.rebuild_year(spark, source, path, 2019)) == everything


def test_a_year_without_rows_is_emptied(spark):
    path = tempfile.mkdtemp(prefix="emptied-test-") + "/flights"
    flight_plan.build_flights(spark, _tables(spark, FLIGHTS), path, [2017, 2018])
    kept = set(os.listdir(f"{path}/source_year=2017"))
    assert _numbers(flight_plan.rebuild_year(spark, _tables(spark, FLIGHTS[:1]), path, 2018)) == [(2017, 1)]
    assert set(os.listdir(f"{path}/source_year=2017")) == kept


def test_jobs_read_the_stored_table(spark):
    path = tempfile.mkdtemp(prefix="stored-test-") + "/flights"
    source = _tables(spark, FLIGHTS + NEW)
    flight_plan.build_flights(spark, source, path, [2017, 2018, 2019])
    with jobs.stored_flights(path):
        counts, late = jobs.count_flights_by_year(spark, source), jobs.sort_desc(spark, source, 2019)
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" not in plan and "source_year" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert late.count() == 2
    assert sorted(tuple(r)[:2] for r in counts.collect() if r[0]) == [(2017, 1), (2018, 1), (2019, 2)]


def test_sample_does_not_repeat_decisions_across_files(spark):
    # Many files of a few rows each: rows at one position of different files are drawn apart.
    source = tempfile.mkdtemp(prefix="sample-test-")
    one = _tables(spark, [("2017.csv", "2017-01-02", "AA", str(i)) for i in range(4000)])
    for name in ("flight_rows", "flight_rows_b"):
        spark.read.parquet(f"{one}/{name}.parquet").repartition(200).write.parquet(f"{source}/{name}.parquet")
    rows = flight_plan.clean_flights(spark, source, [2017], keep=["source_file", "line_index"])
    for seed in (1, 2, 3):
        assert abs(sketches.sample_by_line(rows, 0.25, seed).count() - 1000) < 5 * (4000 * 0.25 * 0.75) ** 0.5


def test_landing_folder_with_blanks(spark):
    folder = tempfile.mkdtemp(prefix="landing test ") + "/airline delay analysis"
    os.makedirs(folder)
    for name, header in (("2017.csv", "a,b"), ("2018.csv", "b,a")):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(header + "\n1,2\n")
    assert {r["file_name"]: r["header_line"] for r in landing.file_headers(spark, folder).collect()} == {
        "2017.csv": "a,b", "2018.csv": "b,a"
    }
    rows = [r for frame in landing.read_extracts(spark, folder) for r in frame.collect()]
    assert sorted((r["source_file"], r["a"], r["b"]) for r in rows) == [("2017.csv", "1", "2"), ("2018.csv", "2", "1")]


def test_csv_text_keeps_empty_text_and_line_breaks(spark):
    target = tempfile.mkdtemp(prefix="csv-test-") + "/out"
    rows = [("1", "", None), ("2", "two\nlines", "x")]
    storage.write_csv_new(spark.createDataFrame(rows, "_c0 string, _c1 string, _c2 string"), target)
    assert sorted(map(tuple, storage.read_csv_text(spark, target, 3).collect())) == rows


def test_layer_table_is_replaced(spark):
    root = tempfile.mkdtemp(prefix="layer-test-")
    for rows in ([(1,), (2,)], [(3,)]):
        path = storage.write_layer(spark.createDataFrame(rows, "a int"), root, "silver", "numbers")
    assert path == f"{root}/silver/numbers" and [r["a"] for r in spark.read.parquet(path).collect()] == [3]


@pytest.mark.parametrize(
    "text, number",
    [
        ("0.99999999999999999999", 0), ("2147483647.99999999999", 2147483647), ("2147483648", None), ("12\n", None),
        ("-.5", 0), ("-3.7", -3), ("+4.", 4), ("1e2", 100), ("1e10", None), (".", None), ("", None), (None, None),
    ],
)
def test_whole_number_edges(spark, text, number):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(parsing.whole_number("t")).first()[0] == number


def test_clock_and_date_reject_a_line_break(spark):
    frame = spark.createDataFrame([("905\n", "2019-01-05\n")], "c string, d string")
    assert tuple(frame.select(parsing.clock_time("c"), parsing.flight_date("d")).first()) == (None, None)


def test_delay_check_takes_extreme_values(spark):
    columns = ["source_file", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY"]
    rows = [("f", "d", "AA", "1", "900", "905.0", "-2147483648"), ("f", "d", "AA", "2", "900", "905.0", "5.0")]
    found = extracts.delay_consistency_check(spark.createDataFrame(rows, columns)).collect()
    assert [(r["OP_CARRIER_FL_NUM"], r["gap"]) for r in found] == [("1", (5 + 2**31) % 1440)]


def test_long_chains_are_followed_to_the_end(spark):
    chain = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}", 1) for i in range(12)], "src string, dst string, weight long")
    assert {r["airport_code"]: r["hops"] for r in graph.min_hops(chain, "n00").collect()}["n12"] == 12
    assert {r["component"] for r in graph.connected_components(chain).collect()} == {"n00"}
    with pytest.raises(ValueError):
        graph.random_walk_scores(chain, damping=1.0)


def test_column_types_and_timestamps(spark):
    table = spark.createDataFrame([("0905", "x"), ("2400", None)], "t string, u string")
    hours = [r[0] for r in table.select(parsing.format_timestamp(parsing.parse_timestamp("t", "HHmm"), "HH:mm")).collect()]
    assert hours == ["09:05", None]
    target = tempfile.mkdtemp(prefix="typed-test-") + "/out"
    numbers = spark.createDataFrame([("1", "1.5", "a"), ("2", "2", "b")], "i string, d string, s string")
    storage.write_csv_new(numbers, target, header=True)
    assert [t for _, t in storage.read_csv_inferred(spark, target).dtypes] == ["int", "double", "string"]
