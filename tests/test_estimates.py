"""Estimates, samples and the delay model checked against exact answers."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.plans import models
from aerolake.plans import reference_sql as ref

from helpers import duckdb_rows


@pytest.fixture(scope="module")
def exact_clean(sf_mid):
    return duckdb_rows(sf_mid, ref.CLEAN_FLIGHTS)


def test_distinct_routes_within_bound(spark, sf_mid):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_routes_by_carrier(spark, sf_mid).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in duckdb_rows(
            sf_mid,
            ref.CLEAN + "SELECT source_year, carrier_code, count(DISTINCT (origin, dest)) FROM clean GROUP BY 1, 2",
        )
    }
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        slack = 2 if n <= 100 else math.ceil(0.05 * n)
        assert abs(got[key] - n) <= slack, (key, got[key], n)


def test_delay_percentiles_within_rank_bound(spark, sf_mid, exact_clean):
    by_carrier = {}
    for row in exact_clean:
        by_carrier.setdefault(row[1], []).append(row[6])
    for r in jobs.approx_delay_percentiles(spark, sf_mid).collect():
        values = sorted(by_carrier[r["carrier_code"]])
        n = len(values)
        assert r["flights"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            pos = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            lo, hi = max(1, pos - slack), min(n, pos + slack)
            assert values[lo - 1] <= got <= values[hi - 1], (r["carrier_code"], q)


def test_heavy_routes_keep_every_heavy_hitter(spark, sf_mid, exact_clean):
    share = 0.0005
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_routes(spark, sf_mid, share).collect()}
    counts = {}
    for row in exact_clean:
        counts[(row[3], row[4])] = counts.get((row[3], row[4]), 0) + 1
    n = len(exact_clean)
    for route, c in counts.items():
        if c >= share * n:
            assert route in got
        if c < share * n / 2:
            assert route not in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.001 * n


def test_sample_is_reproducible_and_sized(spark, sf_mid, exact_clean):
    a = jobs.sample_flights_by_year(spark, sf_mid, 0.05, seed=7)
    b = jobs.sample_flights_by_year(spark, sf_mid, 0.05, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    per_year = {}
    for row in exact_clean:
        per_year[row[9]] = per_year.get(row[9], 0) + 1
    kept = {r[0]: r[1] for r in a.groupBy("source_year").count().collect()}
    for year, n in per_year.items():
        mean = n * 0.05
        assert abs(kept.get(year, 0) - mean) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1
    clean_rows = {}
    for row in exact_clean:
        clean_rows[tuple(row)] = clean_rows.get(tuple(row), 0) + 1
    for row, copies in a.groupBy(*a.columns).count().select(F.struct(*a.columns), "count").collect():
        assert copies <= clean_rows.get(tuple(row), 0)


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2.0
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1])
        i = j
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)


def test_delay_model_quality(spark, sf_mid):
    rows = jobs.predict_delay_probability(spark, sf_mid).select("delayed", "probability").collect()
    labels = [1 if r[0] else 0 for r in rows]
    probs = [r[1] for r in rows]
    assert all(0.0 <= p <= 1.0 for p in probs)
    bound = 0.6 if len(rows) >= 10_000 else 0.55
    assert _auc(labels, probs) >= bound
    assert abs(sum(probs) / len(probs) - sum(labels) / len(labels)) <= 0.05


def test_forecast_covers_every_carrier(spark, sf_mid):
    fc = jobs.forecast_monthly_flights(spark, sf_mid, horizon=6)
    carriers = {r[0] for r in jobs.clean(spark, sf_mid).select("carrier_code").distinct().collect()}
    rows = fc.collect()
    assert {r["carrier_code"] for r in rows} == carriers
    assert len(rows) == 6 * len(carriers)
    assert all(r["forecast_flights"] >= 0 for r in rows)



def _add_months(d, k):
    y, m = divmod(d.month - 1 + k, 12)
    return datetime.date(d.year + y, m + 1, 1)


def _forecast_by_hand(rows, horizon):
    """The seasonal forecast computed directly from (carrier, date) rows."""
    monthly = Counter((c, d.replace(day=1)) for c, d in rows)
    last = max(m for _, m in monthly)
    totals = Counter()
    for (_, m), n in monthly.items():
        totals[m] += n
    by_year = defaultdict(dict)
    for m, t in totals.items():
        by_year[m.year][m.month] = t
    ratios = defaultdict(list)
    for months in by_year.values():
        if len(months) == 12:
            mean = sum(months.values()) / 12
            for month, t in months.items():
                ratios[month].append(t / mean)
    season = {month: sum(v) / len(v) for month, v in ratios.items()}
    start = _add_months(last, -11)
    out = {}
    for carrier in {c for c, _ in monthly}:
        recent = {m: n for (c, m), n in monthly.items() if c == carrier and m >= start}
        level = 0.0
        if recent:
            first = min(recent)
            span = (last.year - first.year) * 12 + last.month - first.month + 1
            level = sum(n / season.get(m.month, 1.0) for m, n in recent.items()) / span
        for k in range(1, horizon + 1):
            month = _add_months(last, k)
            out[(carrier, month)] = level * season.get(month.month, 1.0)
    return out


def test_forecast_matches_direct_computation(spark):
    rows = []
    # A partial year (left out of the seasonal index), then two complete years.
    for year, month in [(2016, 11), (2016, 12)] + [(y, m) for y in (2017, 2018) for m in range(1, 13)]:
        rows += [("AA", datetime.date(year, month, 1 + i % 27)) for i in range(3 + month + (year - 2016) * 2)]
    rows += [("AA", datetime.date(2018, 7, 4))] * 5  # repeated rows each count
    rows += [("BB", datetime.date(2018, m, 10)) for m in (10, 11, 11, 12)]  # new carrier, three months
    rows += [("CC", datetime.date(2017, m, 2)) for m in range(1, 13)]  # stopped flying a year before the end
    df = spark.createDataFrame(rows, "carrier_code string, flight_date date")
    got = {(r[0], r[1]): r[2] for r in models.forecast_monthly(df, horizon=14).collect()}
    expected = _forecast_by_hand(rows, 14)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), key
    assert all(got[("CC", m)] == 0.0 for c, m in got if c == "CC")


def test_forecast_beats_a_flat_mean_on_a_held_out_year(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    clean = jobs.clean(spark, source)
    month = F.trunc("flight_date", "month").alias("forecast_month")
    actual = clean.filter(F.year("flight_date") == 2019).groupBy("carrier_code", month).agg(
        F.count(F.lit(1)).alias("flights")
    )
    forecast = models.forecast_monthly(clean.filter(F.col("flight_date") < "2019-01-01"), horizon=12)
    flat = clean.filter(F.year("flight_date") == 2018).groupBy("carrier_code").agg(
        (F.count(F.lit(1)) / 12).alias("flat")
    )
    scored = (
        actual.join(forecast, ["carrier_code", "forecast_month"], "full_outer")
        .join(flat, "carrier_code", "left")
        .fillna(0, ["flights", "forecast_flights", "flat"])
        .agg(
            F.sum(F.abs(F.col("forecast_flights") - F.col("flights"))).alias("seasonal"),
            F.sum(F.abs(F.col("flat") - F.col("flights"))).alias("flat"),
            F.sum("flights").alias("flights"),
        )
        .first()
    )
    assert scored["seasonal"] < scored["flat"]
    assert scored["seasonal"] / scored["flights"] < 0.1


def test_delay_model_scores_after_an_observed_write(spark, sf_small):
    # An observed write leaves session state that a fitted model's summary would drag into tasks.
    jobs.reconcile_counts(spark, sf_small).collect()
    assert jobs.predict_delay_probability(spark, sf_small).count() > 0


def test_sample_does_not_depend_on_file_splits(spark, sf_mid):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
        small_splits = sorted(jobs.sample_flights_by_year(spark, sf_mid, 0.05, seed=11).collect())
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(512 * 1024 * 1024))
        large_splits = sorted(jobs.sample_flights_by_year(spark, sf_mid, 0.05, seed=11).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert small_splits == large_splits


def test_training_rows_are_not_left_in_one_large_partition(spark, sf_small):
    flights = jobs.clean(spark, sf_small, range(2009, 2018)).coalesce(1)
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        rows = models.training_rows(flights)
        parts = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    assert sum(parts) == flights.count() and max(parts) < sum(parts) / 2
