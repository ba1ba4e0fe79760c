"""Physical plans: pushed filters, pruned columns, broadcast lookups, top-k, no Python."""

from __future__ import annotations

from aerolake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_flights_push_file_filter_and_prune_columns(spark, sf_small):
    plan = _plan(jobs.count_flights_by_year(spark, sf_small))
    assert "PushedFilters: [In(source_file" in plan
    assert "TAXI_OUT" not in plan and "CARRIER_DELAY" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_each_raw_field_is_checked_once_per_layout(spark, sf_small):
    # Two layouts, so every parsed raw column appears in exactly two pattern checks;
    # more would mean a parser repeats its guard inside the plan.
    plan = _plan(jobs.count_flights_by_year(spark, sf_small))
    for column in ("FL_DATE", "OP_CARRIER_FL_NUM", "DEP_TIME", "DEP_DELAY", "AIR_TIME", "DISTANCE"):
        assert plan.count(f"RLIKE({column}#") == 2, column


def test_last_departures_is_a_top_k(spark, sf_small):
    plan = _plan(jobs.last_departures(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    assert "2019.csv" in plan and "2018.csv" not in plan


def test_carrier_lookup_is_broadcast(spark, sf_small):
    plan = _plan(jobs.flights_with_carrier_names(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
