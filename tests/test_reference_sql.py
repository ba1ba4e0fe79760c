"""Every fully determined job against its reference SQL, on two data sets."""

from __future__ import annotations

import pytest

from aerolake import jobs
from aerolake.plans import reference_sql as ref

from helpers import assert_same_rows, duckdb_rows

CASES = {
    "build_flights": (jobs.build_flights, ref.BUILD_FLIGHTS),
    "build_flights_with_year_override": (jobs.build_flights_with_year_override, ref.BUILD_FLIGHTS_WITH_YEAR_OVERRIDE),
    "rebuild_flight_year": (jobs.rebuild_flight_year, ref.BUILD_FLIGHTS),
    "conform_flights": (jobs.conform_flights, ref.CONFORM_FLIGHTS_2019),
    "normalize_dep_time": (jobs.normalize_dep_time, ref.NORMALIZE_DEP_TIME),
    "parse_flight_date": (jobs.parse_flight_date, ref.PARSE_FLIGHT_DATE),
    "parse_whole_numbers": (jobs.parse_whole_numbers, ref.PARSE_WHOLE_NUMBERS),
    "clean_airports": (jobs.clean_airports, ref.CLEAN_AIRPORTS_TABLE),
    "clean_carriers": (jobs.clean_carriers, ref.CLEAN_CARRIERS_TABLE),
    "count_flights_by_year": (jobs.count_flights_by_year, ref.COUNT_FLIGHTS_BY_YEAR),
    "reconcile_counts": (jobs.reconcile_counts, ref.RECONCILED_COUNTS),
    "last_departures": (jobs.last_departures, ref.LAST_DEPARTURES_2019),
    "flights_with_carrier_names": (jobs.flights_with_carrier_names, ref.FLIGHTS_WITH_CARRIER_NAMES),
    "decode_carrier_names": (jobs.decode_carrier_names, ref.DECODED_CARRIER_NAMES),
    "flights_by_year_month": (jobs.flights_by_year_month, ref.FLIGHTS_BY_YEAR_MONTH),
    "year_over_year_carrier_growth": (jobs.year_over_year_carrier_growth, ref.YEAR_OVER_YEAR_CARRIER_GROWTH),
    "rolling_7day_delay_by_airport": (jobs.rolling_7day_delay_by_airport, ref.ROLLING_7DAY_DELAY_BY_AIRPORT),
    "median_air_time_by_route": (jobs.median_air_time_by_route, ref.MEDIAN_AIR_TIME_BY_ROUTE),
    "carrier_share_by_airport": (jobs.carrier_share_by_airport, ref.CARRIER_SHARE_BY_AIRPORT),
    "daily_first_and_last_departures": (jobs.daily_first_and_last_departures, ref.DAILY_FIRST_AND_LAST_DEPARTURES),
    "monthly_flights_pivot": (jobs.monthly_flights_pivot, ref.MONTHLY_FLIGHTS_PIVOT),
    "airports_by_country": (jobs.airports_by_country, ref.AIRPORTS_BY_COUNTRY),
    "delay_histogram": (jobs.delay_histogram, ref.DELAY_HISTOGRAM),
    "carrier_year_rollup": (jobs.carrier_year_rollup, ref.CARRIER_YEAR_ROLLUP),
    "carrier_monthly_delays": (jobs.carrier_monthly_delays, ref.CARRIER_MONTHLY_DELAYS),
    "airport_monthly_departures": (jobs.airport_monthly_departures, ref.AIRPORT_MONTHLY_DEPARTURES),
    "route_summary": (jobs.route_summary, ref.ROUTE_SUMMARY),
    "top_routes_per_year": (jobs.top_routes_per_year, ref.TOP_ROUTES_PER_YEAR),
    "carrier_ontime_ranking": (jobs.carrier_ontime_ranking, ref.CARRIER_ONTIME_RANKING),
    "departures_by_hour": (jobs.departures_by_hour, ref.DEPARTURES_BY_HOUR),
    "busiest_days": (jobs.busiest_days, ref.BUSIEST_DAYS),
    "weekday_delay_profile": (jobs.weekday_delay_profile, ref.WEEKDAY_DELAY_PROFILE),
    "flight_number_routes": (jobs.flight_number_routes, ref.FLIGHT_NUMBER_ROUTES),
    "delay_by_distance_band": (jobs.delay_by_distance_band, ref.DELAY_BY_DISTANCE_BAND),
    "unknown_carrier_codes": (jobs.unknown_carrier_codes, ref.UNKNOWN_CARRIER_CODES),
    "unknown_airport_codes": (jobs.unknown_airport_codes, ref.UNKNOWN_AIRPORT_CODES),
    "carrier_codes_with_many_names": (jobs.carrier_codes_with_many_names, ref.CARRIER_CODES_WITH_MANY_NAMES),
    "duplicate_airport_codes": (jobs.duplicate_airport_codes, ref.DUPLICATE_AIRPORT_CODES),
    "late_filed_flights": (jobs.late_filed_flights, ref.LATE_FILED_FLIGHTS),
    "repeated_flight_rows": (jobs.repeated_flight_rows, ref.REPEATED_FLIGHT_ROWS),
    "implausible_speeds": (jobs.implausible_speeds, ref.IMPLAUSIBLE_SPEEDS),
    "distance_conflicts": (jobs.distance_conflicts, ref.DISTANCE_CONFLICTS),
    "enrich_flights_gold": (jobs.enrich_flights_gold, ref.ENRICHED_FLIGHTS),
    "rejected_flight_rows": (jobs.rejected_flight_rows, ref.REJECTED_FLIGHT_ROWS),
    "delay_cause_totals": (jobs.delay_cause_totals, ref.DELAY_CAUSE_TOTALS),
    "cancellations_and_diversions": (jobs.cancellations_and_diversions, ref.CANCELLATIONS_AND_DIVERSIONS),
    "taxi_out_by_airport": (jobs.taxi_out_by_airport, ref.TAXI_OUT_BY_AIRPORT),
    "arrival_delay_by_route": (jobs.arrival_delay_by_route, ref.ARRIVAL_DELAY_BY_ROUTE),
    "delay_consistency_check": (jobs.delay_consistency_check, ref.DELAY_CONSISTENCY_CHECK),
    "rename_columns": (jobs.rename_columns, ref.RENAMED_CARRIER_COLUMNS),
    "drop_columns": (jobs.drop_columns, ref.KEPT_LONG_LAYOUT_COLUMNS),
    "name_positional": (jobs.name_positional, ref.NAMED_AIRPORT_POSITIONS),
    "align_layout": (jobs.align_layout, ref.ALIGNED_RAW_LINES),
    "replace_columns": (jobs.replace_columns, ref.TYPED_RAW_LINES),
    "drop_null_rows": (jobs.drop_null_rows, ref.COMPLETE_TYPED_LINES),
    "exclude_values": (jobs.exclude_values, ref.AIRPORTS_WITHOUT_BAD_VALUES),
    "filter_after_date": (jobs.filter_after_date, ref.FLIGHTS_2019_AFTER_JUNE),
    "filter_date_and_time": (jobs.filter_date_and_time, ref.FLIGHTS_2019_AFTER_NOVEMBER_LATE),
    "join_on_condition": (jobs.join_on_condition, ref.FLIGHTS_JOINED_ON_CARRIER_CODE),
    "distinct_rows": (jobs.distinct_rows, ref.DISTINCT_CARRIER_ROWS),
    "sort_desc": (jobs.sort_desc, ref.FLIGHTS_2019_BY_DEPARTURE_DESC),
    "union_periods": (jobs.union_periods, ref.CLEAN_FLIGHTS),
    "strip_pattern": (jobs.strip_pattern, ref.STRIPPED_CLOCKS),
    "pad_left": (jobs.pad_left, ref.PADDED_CLOCKS),
    "format_timestamp": (jobs.format_timestamp, ref.FORMATTED_CLOCKS),
    "cast_string": (jobs.cast_string, ref.CARRIER_CODES_AS_TEXT),
    "min_hops_from_airport": (jobs.min_hops_from_airport, ref.MIN_HOPS_FROM_BUSIEST_ORIGIN),
    "route_delay_percentiles": (jobs.route_delay_percentiles, ref.ROUTE_DELAY_PERCENTILES),
    "route_network_components": (jobs.route_network_components, ref.ROUTE_NETWORK_COMPONENTS),
    "null_profile_by_file": (jobs.null_profile_by_file, ref.NULL_PROFILE_BY_FILE),
    "route_changes_by_carrier": (jobs.route_changes_by_carrier, ref.ROUTE_CHANGES_BY_CARRIER),
    "airport_connections": (jobs.airport_connections, ref.AIRPORT_CONNECTIONS),
    "inbound_delay_effect": (jobs.inbound_delay_effect, ref.INBOUND_DELAY_EFFECT),
    "carrier_station_periods": (jobs.carrier_station_periods, ref.CARRIER_STATION_PERIODS),
    "peak_flights_aloft": (jobs.peak_flights_aloft, ref.PEAK_FLIGHTS_ALOFT),
    "build_star_schema": (jobs.build_star_schema, ref.STAR_SCHEMA),
    "refresh_monthly_report": (jobs.refresh_monthly_report, ref.MONTHLY_REPORT_WITH_2020),
    "write_carrier_layer": (jobs.write_carrier_layer, ref.CLEAN_CARRIERS_TABLE),
    "audit_headers": (jobs.audit_headers, ref.AUDIT_FLIGHT_HEADERS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    source_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    actual = job(spark, source_dir).collect()
    expected = duckdb_rows(source_dir, sql)
    assert_same_rows(actual, expected)
