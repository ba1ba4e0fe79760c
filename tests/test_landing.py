"""Building the flights table from landed CSV files with drifting headers."""

from __future__ import annotations

import csv
import os
import tempfile

import duckdb
import pytest

from aerolake.plans import flights as flight_plan
from aerolake.plans import reference_sql as ref
from aerolake.sources import landing, storage

from helpers import assert_same_rows, duckdb_rows


def _write_landing(source_dir: str) -> str:
    """Write every flight extract as its own CSV file, under its recorded header."""
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-test-"), "flights")
    os.makedirs(folder)
    con = duckdb.connect()
    headers = con.execute(
        f"SELECT file_name, header_line FROM '{source_dir}/file_headers.parquet' WHERE folder = 'flights'"
    ).fetchall()
    for name, header in headers:
        names = header.split(",")
        table = "flight_rows_b" if "OP_UNIQUE_CARRIER" in names else "flight_rows"
        stored = [
            (f"_c{i}" if n == "" else n.replace(": ", "_")) for i, n in enumerate(names)
        ]
        cols = ", ".join(f'"{c}"' for c in stored)
        rows = con.execute(
            f"SELECT {cols} FROM '{source_dir}/{table}.parquet' WHERE source_file = ?", [name]
        ).fetchall()
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            f.write(header + "\n")
            writer = csv.writer(f)
            for row in rows:
                writer.writerow(["" if v is None else v for v in row])
    return folder


@pytest.fixture(scope="module")
def landed(sf_small):
    return _write_landing(sf_small)


def test_layouts_are_grouped_by_ordered_header(spark, landed):
    groups = landing.layout_groups(spark, landed)
    by_file = {os.path.basename(p): layout for layout, paths in groups.items() for p in paths}
    assert len(by_file) == 12
    assert by_file["2014.csv"] != by_file["2013.csv"]  # the reordered header reads on its own
    assert by_file["2019.csv"] == by_file["20.csv"]
    assert by_file["2019.csv"][-1] == "_c20"


def test_extract_in_part_files_keeps_its_name(spark, tmp_path):
    (tmp_path / "2014.csv").mkdir()
    for part in "01":
        (tmp_path / "2014.csv" / f"part-{part}.csv").write_text(f"A,B\n{part},x\n")
    (tmp_path / "2015.csv").write_text("A,B\n2,x\n")
    assert landing.file_headers(spark, str(tmp_path)).count() == 2
    rows = [tuple(r) for frame in landing.read_extracts(spark, str(tmp_path)) for r in frame.collect()]
    assert sorted(rows) == [("0", "x", "2014.csv"), ("1", "x", "2014.csv"), ("2", "x", "2015.csv")]


def test_only_files_directly_in_the_folder_are_read(spark, tmp_path):
    for folder in ("old", "2013.csv.bak", "2014.csv"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part-0.csv").write_text("A,B\n1,x\n")
    (tmp_path / "old" / "2018.csv").write_text("A,B\n1,x\n")  # an earlier version of the file above it
    (tmp_path / "2018.csv").write_text("B,A\nx,2\n")
    rows = [(r["A"], r["source_file"]) for frame in landing.read_extracts(spark, str(tmp_path)) for r in frame.collect()]
    assert sorted(rows) == [("1", "2014.csv"), ("2", "2018.csv")]
    assert landing.read_extracts(spark, str(tmp_path / "missing")) == []


def test_build_from_csv_matches_expected_rows(spark, landed, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="landing-out-"), "flights")
    built = flight_plan.build_flights_from_csv(spark, landed, out)
    assert_same_rows(built.collect(), duckdb_rows(sf_small, ref.BUILD_FLIGHTS))


def test_build_from_csv_with_override(spark, landed, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="landing-out-"), "flights")
    built = flight_plan.build_flights_from_csv(
        spark, landed, out, years=range(2009, 2021), override={"20.csv": 2020}
    )
    assert_same_rows(built.collect(), duckdb_rows(sf_small, ref.BUILD_FLIGHTS_WITH_YEAR_OVERRIDE))


def test_missing_required_column_is_named(spark, tmp_path):
    path = tmp_path / "2015.csv"
    path.write_text("FL_DATE,ORIGIN,DEST\n2015-01-01,AAA,BBB\n")
    with pytest.raises(ValueError, match="carrier_code"):
        flight_plan.build_flights_from_csv(spark, str(tmp_path), str(tmp_path / "out"))


def test_airport_file_round_trip_then_clean(spark, sf_small, tmp_path):
    from aerolake import jobs

    target = str(tmp_path / "airports_csv")
    converted = jobs.convert_airports_to_csv(spark, sf_small, target)
    assert converted.count() == duckdb_rows(sf_small, "SELECT count(*) FROM airport_records")[0][0]
    cleaned = jobs.clean_airports_file(spark, target, str(tmp_path / "silver"))
    assert_same_rows(cleaned.collect(), duckdb_rows(sf_small, ref.CLEAN_AIRPORTS_TABLE))


def test_carrier_file_clean(spark, sf_small, tmp_path):
    from aerolake import jobs

    path = tmp_path / "carriers.csv"
    rows = duckdb_rows(sf_small, "SELECT Code, Description FROM carrier_codes")
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(["Code", "Description"])
        for code, name in rows:
            w.writerow(["" if code is None else code, "" if name is None else name])
    cleaned = jobs.clean_carriers_file(spark, str(path), str(tmp_path / "silver"))
    assert_same_rows(cleaned.collect(), duckdb_rows(sf_small, ref.CLEAN_CARRIERS_TABLE))


def test_catalogue_headers_give_the_same_groups(spark, landed, sf_small):
    from pyspark.sql import functions as F

    catalogue = spark.read.parquet(f"{sf_small}/file_headers.parquet").filter(F.col("folder") == "flights")
    scanned = landing.layout_groups(spark, landed)
    listed = landing.layout_groups(spark, landed, catalogue)
    norm = lambda g: {k: sorted(os.path.basename(p) for p in v) for k, v in g.items()}
    assert norm(scanned) == norm(listed)


def test_airport_csv_text_is_exact(spark, sf_small, tmp_path):
    from aerolake import jobs

    back = {r["_c0"]: r for r in jobs.convert_airports_to_csv(spark, sf_small, str(tmp_path / "a")).collect()}
    src = duckdb.connect().execute(f"SELECT * FROM '{sf_small}/airport_records.parquet'").fetchall()
    assert len(back) == len(src)
    for row in src:
        want = [None if v is None else (repr(v) if isinstance(v, float) else str(v)) for v in row]
        assert list(back[str(row[0])]) == want


def test_extract_names_need_no_pattern_search(spark):
    folder = tempfile.mkdtemp(prefix="landing-test-")
    lines = spark.createDataFrame([("1",), ("2",)], "A string").coalesce(1)
    storage.write_csv_new(lines, f"{folder}/2014.csv", header=True)
    with open(f"{folder}/2015.csv", "w") as file:
        file.write("A\n3\n")
    (rows,) = landing.read_extracts(spark, folder)
    assert {(r["A"], r["source_file"]) for r in rows.collect()} == {("1", "2014.csv"), ("2", "2014.csv"), ("3", "2015.csv")}
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()
