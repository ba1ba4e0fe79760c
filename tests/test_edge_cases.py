"""Edge cases on rows built here: cleaning rules, filters, lookup joins and plans."""

from __future__ import annotations

import datetime
import os
import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.functions import parsing
from aerolake.operators import lookups as lookup_ops
from aerolake.operators import transforms
from aerolake.plans import flights as flight_plan
from aerolake.plans import lookups, reports
from aerolake.specs import LONG_LAYOUT

LONG_STORED = ["source_file"] + [c.replace(": ", "_") for c in LONG_LAYOUT]


def _lines(spark, rows):
    data = [tuple(r.get(c) for c in LONG_STORED) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in LONG_STORED))


def _line(**kw):
    base = {
        "source_file": "2015.csv", "FL_DATE": "2015-03-01", "OP_CARRIER": "AA", "OP_CARRIER_FL_NUM": "12",
        "ORIGIN": "AAA", "DEST": "BBB", "DEP_TIME": "905.0", "DEP_DELAY": "-2.0", "AIR_TIME": "68.0",
        "DISTANCE": "199.0", "TAXI_OUT": "11.0",
    }
    base.update(kw)
    return base


def _clean(spark, rows):
    lines = flight_plan.select_years(_lines(spark, rows), years=[2015])
    return flight_plan.clean_lines([lines]).collect()


def test_null_only_in_a_discarded_column_keeps_the_row(spark):
    assert len(_clean(spark, [_line(TAXI_OUT=None, CANCELLATION_CODE=None)])) == 1


def test_null_or_unparsable_kept_column_drops_the_row(spark):
    rows = [_line(AIR_TIME=None), _line(DEP_TIME="2400.0"), _line(FL_DATE="3/1/2015"), _line(OP_CARRIER=None)]
    assert _clean(spark, rows) == []


def test_identical_flights_both_stay(spark):
    assert len(_clean(spark, [_line(), _line()])) == 2


def test_lines_of_other_years_are_ignored(spark):
    assert _clean(spark, [_line(source_file="2016.csv"), _line(source_file="20.csv")]) == []


def test_bad_airport_values_and_nulls_are_excluded(spark):
    # Made-up airport records: a known-bad name, a known-bad code, nulls, and the missing-code marker.
    rows = [
        (1, "PlÃ¡cido de Castro", "C", "K", "PCS"),
        (2, "Fine Field", "C", "K", "SIA"),
        (3, "Null Code", "C", "K", None),
        (4, None, "C", "K", "NNN"),
        (5, "Marker Field", "C", "K", "\\N"),
        (6, "  Padded  ", "C", "K", "PAD"),
    ]
    records = spark.createDataFrame(rows, "_c0 bigint, _c1 string, _c2 string, _c3 string, _c4 string")
    got = sorted(r["airport_code"] for r in lookups.clean_airports(records).collect())
    assert got == ["PAD", "\\N"]


def test_carriers_keep_exact_variants_and_drop_nulls(spark):
    rows = [("AA", "Aye"), ("AA", "Aye"), ("AA", "Aye "), ("aa", "Aye"), ("BB", None), (None, "Bee")]
    carriers = spark.createDataFrame(rows, "Code string, Description string")
    got = sorted(tuple(r) for r in lookups.clean_carriers(carriers).collect())
    assert got == [("AA", "Aye"), ("AA", "Aye "), ("aa", "Aye")]


def test_date_and_time_thresholds_are_strict(spark):
    rows = [
        (datetime.date(2019, 12, 30), "23:30"),
        (datetime.date(2019, 12, 31), "23:00"),
        (datetime.date(2019, 12, 31), "23:01"),
    ]
    df = spark.createDataFrame(rows, "flight_date date, dep_time string")
    got = transforms.filter_date_and_time(df, "flight_date", "2019-12-30", "dep_time", "23:00").collect()
    assert [(r[0], r[1]) for r in got] == [(datetime.date(2019, 12, 31), "23:01")]


def test_unknown_code_drops_and_two_names_double(spark):
    flights = spark.createDataFrame([("AA", 1), ("ZZ", 2), ("BB", 3)], "carrier_code string, n int")
    carriers = spark.createDataFrame([("AA", "Aye"), ("AA", "Aye (1)"), ("BB", "Bee")], "carrier_code string, carrier_name string")
    got = sorted(tuple(r) for r in lookup_ops.join_using(flights, carriers, "carrier_code").collect())
    assert got == [("AA", 1, "Aye"), ("AA", 1, "Aye (1)"), ("BB", 3, "Bee")]
    decoded = sorted(tuple(r) for r in lookup_ops.decode_lookup(flights, carriers, "carrier_code", "carrier_name").collect())
    assert decoded == [("Aye", 1), ("Aye (1)", 1), ("Bee", 3)]


def test_last_departures_breaks_ties_on_every_column(spark):
    rows = [
        (datetime.date(2019, 12, 31), "B", 2, "X", "Y", "23:59", 1, 60, 400, 2019),
        (datetime.date(2019, 12, 31), "A", 9, "X", "Y", "23:59", 1, 60, 400, 2019),
        (datetime.date(2019, 12, 31), "A", 1, "X", "Y", "23:59", 1, 60, 400, 2019),
    ]
    schema = (
        "flight_date date, carrier_code string, flight_number int, origin string, dest string, dep_time string, "
        "dep_delay int, air_time int, distance int, source_year int"
    )
    got = reports.last_departures(spark.createDataFrame(rows, schema), k=2).collect()
    assert [(r["carrier_code"], r["flight_number"]) for r in got] == [("A", 1), ("A", 9)]


def test_year_partition_filter_reaches_the_scan(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="plan-test-"), "flights")
    stored = flight_plan.build_flights(spark, sf_small, path)
    plan = stored.filter("source_year = 2019")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*source_year.*2019", plan)


CLOCK_RE = re.compile(r"[0-9]{1,4}(\.0+)?")
NUMBER_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _clock_model(raw):
    if raw is None or not CLOCK_RE.fullmatch(raw):
        return None
    n = int(raw.split(".")[0])
    h, m = divmod(n, 100)
    return f"{h:02d}:{m:02d}" if h < 24 and m < 60 else None


def _number_model(raw):
    if raw is None or not NUMBER_RE.fullmatch(raw):
        return None
    v = float(raw)
    if v != v or v in (float("inf"), float("-inf")):
        return None
    t = int(v)
    return t if -(2**31) <= t <= 2**31 - 1 else None


clock_text = st.one_of(
    st.integers(0, 9999).map(str),
    st.integers(0, 9999).map(lambda n: f"{n}.0"),
    st.integers(0, 9999).map(lambda n: f"{n}.00"),
    st.text(alphabet="0123456789.+- e", max_size=7),
)
number_text = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-(2**40), 2**40).map(str),
    st.text(alphabet="0123456789.+-eE ", max_size=8),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(clock_text, min_size=1, max_size=40))
def test_clock_parser_matches_its_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(parsing.clock_time("raw")).collect()]
    assert got == [_clock_model(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_number_parser_matches_its_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(parsing.whole_number("raw")).collect()]
    assert got == [_number_model(v) for v in values]


def test_route_changes_count_new_and_dropped_routes(spark):
    rows = [
        ("AA", 2015, "JFK", "LAX"), ("AA", 2015, "JFK", "LAX"),  # a repeated flight is one route
        ("AA", 2015, "LAX", "JFK"),  # the reverse direction is a route of its own
        ("AA", 2016, "JFK", "LAX"), ("AA", 2016, "BOS", "ORD"),
        ("AA", 2018, "BOS", "ORD"),  # no flights in 2017: every 2018 route is new
        ("BB", 2016, "JFK", "LAX"),  # another carrier's route does not count for AA
    ]
    flights = spark.createDataFrame(rows, "carrier_code string, source_year int, origin string, dest string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.route_changes_by_carrier(flights).collect()}
    assert got == {
        ("AA", 2015): (2, 2, 0),
        ("AA", 2016): (2, 1, 1),
        ("AA", 2018): (1, 1, 0),
        ("BB", 2016): (1, 1, 0),
    }


def test_repaired_airports_keep_all_complete_records(spark):
    # Made-up records: a known-bad spelling, a missing-code mark, a repeated row and a null city.
    rows = [(1, "PlÃ¡cido de Castro", "Rio", "Brazil", "RBR"), (2, "Old", "A", "B", "\\N"), (2, "Old", "A", "B", "\\N"), (3, "X", None, "B", "C")]
    records = spark.createDataFrame(rows, "_c0 long, _c1 string, _c2 string, _c3 string, _c4 string")
    got = sorted(map(tuple, lookups.repaired_airports(records).collect()))
    assert got == [(1, "Plácido de Castro", "Rio", "Brazil", "RBR", True), *[(2, "Old", "A", "B", "\\N", False)] * 2]
