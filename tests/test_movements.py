"""Connections, inbound delays and service periods against brute force. All rows are made up."""

from __future__ import annotations

import datetime
import random
import statistics
import tempfile

import pytest

from aerolake.operators.intervals import sums_within
from aerolake.plans import movements

MOVES = "origin string, dest string, dep_delay int, departed long, arrived long, arr_delay int"


def _moves(count):
    """A hub that most flights use, tight times with many ties, and flights without arrival or delay."""
    rng = random.Random(count)
    rows = []
    for _ in range(count):
        origin, dest = rng.choices(["HUB", "AAA", "BBB", "CCC"], [6, 2, 1, 1], k=2)
        departed = rng.randrange(0, 4 * 1440, 15)
        arrived = rng.choice([None, departed + rng.randrange(30, 200, 5)])
        rows.append((origin, dest, rng.randint(-5, 60), departed, arrived, rng.choice([None, rng.randint(-10, 90)])))
    return rows + rows[:20]


def _connections(rows, low, high):
    out = {}
    for origin, airport, _, _, arrived, _ in rows:
        if arrived is not None:
            n = sum(r[0] == airport and r[1] != origin and low <= r[3] - arrived <= high for r in rows)
            a, c, t = out.get(airport, (0, 0, 0))
            out[airport] = (a + 1, c + (n > 0), t + n)
    return out


@pytest.mark.parametrize("low, high", [(45, 180), (0, 0), (30, 2000)])
def test_connections_match_all_pairs(spark, low, high):
    rows = _moves(500)
    got = movements.connections(spark.createDataFrame(rows, MOVES), low, high).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == _connections(rows, low, high)
    assert movements.connections(spark.createDataFrame([], MOVES)).count() == 0


def test_inbound_delays_match_all_pairs(spark):
    rows = _moves(400) + [("ONE", "TWO", 5, 100, 160, 7), ("TWO", "ONE", 3, 160, 280, 0), ("TWO", "ONE", 3, 280, 300, 1), ("TWO", "ONE", 3, 281, 300, 1)]
    wanted = {}
    for origin, _, delay, departed, _, _ in rows:
        late = [r[5] for r in rows if r[1] == origin and r[4] is not None and r[5] is not None and 0 <= departed - r[4] <= 120]
        if late:
            wanted.setdefault(origin, []).append((statistics.fmean(late), delay))
    got = {r[0]: r for r in movements.inbound_delay_effect(spark.createDataFrame(rows, MOVES)).collect()}
    assert set(got) == set(wanted)
    for airport, pairs in wanted.items():
        x, y = zip(*pairs)
        row = got[airport]
        assert row["departures"] == len(pairs)
        assert row["avg_inbound_delay"] == pytest.approx(statistics.fmean(x)) and row["avg_dep_delay"] == pytest.approx(statistics.fmean(y))
        if len(set(x)) > 1 and len(set(y)) > 1:
            assert row["correlation"] == pytest.approx(statistics.correlation(x, y))
        else:
            assert row["correlation"] is None
    # Both ends of the window count: 160 and 280 are 0 and 120 minutes after the arrival at 160, 281 is not.
    assert got["TWO"]["departures"] == 2


def test_a_busy_airport_is_spread_over_blocks_of_time(spark):
    points = spark.createDataFrame([("HUB", t, 1) for t in range(0, 14400, 10)], "airport string, at long, n long")
    got = sums_within(points.select("airport", "at"), points, ["airport"], "at", 0, 50, ["n"])
    assert sorted(r["n"] for r in got.collect())[:6] == [1, 2, 3, 4, 5, 6] and got.count() == 1440
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "_block" in plan.split("Window")[1].split("\n")[0] and "Join" not in plan


def test_service_periods_break_after_thirty_days(spark):
    day = datetime.date(2018, 12, 10)
    dates = [day + datetime.timedelta(n) for n in (0, 0, 30, 61, 62)]  # 30 days apart across the year's end, then 31
    rows = [("AA", "X", "Y", d) for d in dates] + [("AA", "Z", "Z", dates[0]), ("aa", "X", "X", dates[-1] + datetime.timedelta(29))]
    flights = spark.createDataFrame(rows, "carrier_code string, origin string, dest string, flight_date date")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in movements.station_periods(flights).collect()}
    periods = {dates[0]: (dates[2], 2, 3, False), dates[3]: (dates[4], 2, 2, True)}
    assert got == {("AA", a, start): rest for a in "XY" for start, rest in periods.items()} | {
        ("AA", "Z", dates[0]): (dates[0], 1, 1, False), ("aa", "X", rows[-1][3]): (rows[-1][3], 1, 1, True)
    }
    assert movements.station_periods(flights.limit(0)).count() == 0


def test_connections_read_the_flights_once(spark):
    path = f"{tempfile.mkdtemp(prefix='moves-test-')}/moves"
    # Made-up flights: A to B lands at 100; from B one leaves for C at 150, one back to A at 160.
    flights = [("A", "B", 0, 100), ("B", "C", 150, 300), ("B", "A", 160, 260)]
    spark.createDataFrame(flights, "origin string, dest string, departed bigint, arrived bigint").write.parquet(path)
    found = movements.connections(spark.read.parquet(path))
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("A", 1, 0, 0), ("B", 1, 1, 1), ("C", 1, 0, 0)}
