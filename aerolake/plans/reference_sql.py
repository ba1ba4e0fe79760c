"""Reference SQL (DuckDB dialect) for the jobs whose result is fully determined.

Each constant computes, over views named after the landed tables, the same
rows as the job of the same name, written independently of the Spark plans so
tests can compare the two. Parsing rules are spelled out once as SQL fragments.
"""

from __future__ import annotations

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(x: str) -> str:
    d = f"TRY_CAST({x} AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') AND isfinite({d}) "
        f"AND trunc({d}) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc({d}) AS INTEGER) END)"
    )


def _clock(x: str) -> str:
    n = f"TRY_CAST(split_part({x}, '.', 1) AS INTEGER)"
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,4}}(\\.0+)?') AND {n} // 100 < 24 AND {n} % 100 < 60 "
        f"THEN lpad(CAST({n} // 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST({n} % 100 AS VARCHAR), 2, '0') END)"
    )


def _date(x: str) -> str:
    canon = (
        f"split_part({x}, '-', 1) || '-' || lpad(split_part({x}, '-', 2), 2, '0') || '-' "
        f"|| lpad(split_part({x}, '-', 3), 2, '0')"
    )
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST({canon} AS DATE) END)"


RAW_NINE = "source_file, FL_DATE, {carrier} AS carrier_raw, OP_CARRIER_FL_NUM, ORIGIN, DEST, DEP_TIME, DEP_DELAY, AIR_TIME, DISTANCE"
RAW_LINES = (
    f"SELECT {RAW_NINE.format(carrier='OP_CARRIER')} FROM flight_rows "
    f"UNION ALL SELECT {RAW_NINE.format(carrier='OP_UNIQUE_CARRIER')} FROM flight_rows_b"
)
TYPED_COLUMNS = (
    f"{_date('FL_DATE')} AS flight_date, carrier_raw AS carrier_code, "
    f"{_num('OP_CARRIER_FL_NUM')} AS flight_number, ORIGIN AS origin, DEST AS dest, "
    f"{_clock('DEP_TIME')} AS dep_time, {_num('DEP_DELAY')} AS dep_delay, "
    f"{_num('AIR_TIME')} AS air_time, {_num('DISTANCE')} AS distance"
)
NINE = "flight_date, carrier_code, flight_number, origin, dest, dep_time, dep_delay, air_time, distance"
COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in NINE.split(", "))
YEAR_FILES = ", ".join(f"'{y}.csv'" for y in range(2009, 2020))


def _clean(with_2020: bool = False) -> str:
    files = YEAR_FILES + (", '20.csv'" if with_2020 else "")
    year = "CASE WHEN source_file = '20.csv' THEN 2020 ELSE CAST(substr(source_file, 1, 4) AS INTEGER) END"
    return (
        f"SELECT {NINE}, source_year FROM (SELECT {TYPED_COLUMNS}, {year} AS source_year "
        f"FROM ({RAW_LINES}) l WHERE source_file IN ({files})) t WHERE {COMPLETE}"
    )


CLEAN_FLIGHTS = _clean()
CLEAN_FLIGHTS_WITH_2020 = _clean(True)
CLEAN = f"WITH clean AS ({CLEAN_FLIGHTS}) "
CLEAN_CARRIERS = (
    "SELECT DISTINCT Code AS carrier_code, Description AS carrier_name FROM carrier_codes "
    "WHERE Code IS NOT NULL AND Description IS NOT NULL"
)
CLEAN_AIRPORTS = (
    "SELECT _c1 AS airport_name, _c2 AS city, _c3 AS country, _c4 AS airport_code FROM airport_records "
    "WHERE _c1 IS NOT NULL AND _c2 IS NOT NULL AND _c3 IS NOT NULL AND _c4 IS NOT NULL "
    "AND _c1 <> 'PlÃ¡cido de Castro' AND _c4 <> 'SIA'"
)
NAMED = f"SELECT f.carrier_code, flight_date, flight_number, origin, dest, dep_time, dep_delay, air_time, distance, source_year, c.carrier_name FROM clean f JOIN ({CLEAN_CARRIERS}) c ON f.carrier_code = c.carrier_code"

BUILD_FLIGHTS = CLEAN_FLIGHTS
BUILD_FLIGHTS_WITH_YEAR_OVERRIDE = CLEAN_FLIGHTS_WITH_2020
CONFORM_FLIGHTS_2019 = f"SELECT {TYPED_COLUMNS} FROM ({RAW_LINES}) l WHERE source_file = '2019.csv'"
NORMALIZE_DEP_TIME = (
    "SELECT raw, " + _clock("raw") + " AS dep_time FROM (SELECT DISTINCT DEP_TIME AS raw FROM "
    "(SELECT DEP_TIME FROM flight_rows UNION ALL SELECT DEP_TIME FROM flight_rows_b) WHERE DEP_TIME IS NOT NULL)"
)
PARSE_FLIGHT_DATE = (
    "SELECT raw, " + _date("raw") + " AS flight_date FROM (SELECT DISTINCT FL_DATE AS raw FROM "
    "(SELECT FL_DATE FROM flight_rows UNION ALL SELECT FL_DATE FROM flight_rows_b) WHERE FL_DATE IS NOT NULL)"
)
PARSE_WHOLE_NUMBERS = (
    "SELECT raw, " + _num("raw") + " AS value FROM (SELECT DISTINCT raw FROM ("
    + " UNION ALL ".join(
        f"SELECT {c} AS raw FROM {t}"
        for t in ("flight_rows", "flight_rows_b")
        for c in ("OP_CARRIER_FL_NUM", "DEP_DELAY", "AIR_TIME", "DISTANCE")
    )
    + ") WHERE raw IS NOT NULL)"
)
CLEAN_AIRPORTS_TABLE = CLEAN_AIRPORTS
CLEAN_CARRIERS_TABLE = CLEAN_CARRIERS
COUNT_FLIGHTS_BY_YEAR = CLEAN + "SELECT source_year, count(*) AS flights FROM clean GROUP BY source_year"
RECONCILED_COUNTS = (
    CLEAN
    + "SELECT source_year, count(*) AS expected, count(*) AS actual, true AS matches FROM clean GROUP BY source_year "
    "UNION ALL SELECT NULL, count(*), count(*), true FROM clean"
)
LAST_DEPARTURES_2019 = (
    CLEAN
    + f"SELECT {NINE} FROM clean WHERE source_year = 2019 AND flight_date > DATE '2019-12-30' AND dep_time > '23:00' "
    "ORDER BY dep_time DESC, flight_date DESC, carrier_code, flight_number, origin, dest, dep_delay, air_time, distance LIMIT 10"
)
FLIGHTS_WITH_CARRIER_NAMES = CLEAN + NAMED
DECODED_CARRIER_NAMES = (
    CLEAN
    + "SELECT flight_date, c.carrier_name AS carrier_code, flight_number, origin, dest, dep_time, dep_delay, air_time, "
    f"distance, source_year FROM clean f JOIN ({CLEAN_CARRIERS}) c ON f.carrier_code = c.carrier_code"
)
FLIGHTS_BY_YEAR_MONTH = (
    CLEAN + f"SELECT {NINE}, source_year, CAST(year(flight_date) AS INTEGER) AS flight_year, "
    "CAST(month(flight_date) AS INTEGER) AS flight_month FROM clean"
)
YEAR_OVER_YEAR_CARRIER_GROWTH = (
    CLEAN
    + "SELECT a.carrier_code, a.source_year, a.flights, b.flights AS prev_flights, "
    "(a.flights - b.flights) / CAST(b.flights AS DOUBLE) AS growth FROM "
    "(SELECT carrier_code, source_year, count(*) AS flights FROM clean GROUP BY 1, 2) a LEFT JOIN "
    "(SELECT carrier_code, source_year, count(*) AS flights FROM clean GROUP BY 1, 2) b "
    "ON a.carrier_code = b.carrier_code AND b.source_year = a.source_year - 1"
)
ROLLING_7DAY_DELAY_BY_AIRPORT = (
    CLEAN
    + "SELECT d.origin, d.flight_date, count(*) AS flights_7d, avg(c.dep_delay) AS avg_delay_7d FROM "
    "(SELECT DISTINCT origin, flight_date FROM clean) d JOIN clean c ON c.origin = d.origin "
    "AND c.flight_date BETWEEN d.flight_date - INTERVAL 6 DAY AND d.flight_date GROUP BY 1, 2"
)
MEDIAN_AIR_TIME_BY_ROUTE = (
    CLEAN + "SELECT origin, dest, count(*) AS flights, median(air_time) AS median_air_time FROM clean GROUP BY 1, 2"
)
CARRIER_SHARE_BY_AIRPORT = (
    CLEAN
    + "SELECT source_year, origin, carrier_code, count(*) AS flights, "
    "count(*) / CAST(sum(count(*)) OVER (PARTITION BY source_year, origin) AS DOUBLE) AS share "
    "FROM clean GROUP BY 1, 2, 3"
)
DAILY_FIRST_AND_LAST_DEPARTURES = (
    CLEAN
    + "SELECT origin, flight_date, count(*) AS flights, min(dep_time) AS first_dep_time, "
    "max(dep_time) AS last_dep_time FROM clean GROUP BY 1, 2"
)
MONTHLY_FLIGHTS_PIVOT = (
    CLEAN
    + "SELECT carrier_code, CAST(year(flight_date) AS INTEGER) AS flight_year, "
    + ", ".join(f"count(*) FILTER (WHERE month(flight_date) = {m}) AS m{m:02d}" for m in range(1, 13))
    + ", count(*) AS total FROM clean GROUP BY 1, 2"
)
AIRPORTS_BY_COUNTRY = (
    f"SELECT country, count(*) AS airports, count(*) FILTER (WHERE airport_code <> '\\N') AS with_code "
    f"FROM ({CLEAN_AIRPORTS}) GROUP BY country"
)
DELAY_HISTOGRAM = (
    CLEAN
    + "SELECT source_year, CAST(floor(dep_delay / 15.0) * 15 AS INTEGER) AS bucket, count(*) AS flights "
    "FROM clean GROUP BY 1, 2"
)
CARRIER_YEAR_ROLLUP = (
    CLEAN + "SELECT source_year, carrier_code, count(*) AS flights FROM clean GROUP BY ROLLUP (source_year, carrier_code)"
)
MONTHLY_DELAY_AGGS = (
    "count(*) AS flights, avg(dep_delay) AS avg_dep_delay, "
    "avg(CASE WHEN dep_delay >= 15 THEN 1.0 ELSE 0.0 END) AS delayed_share"
)
CARRIER_MONTHLY_DELAYS = (
    CLEAN
    + "SELECT carrier_code, CAST(year(flight_date) AS INTEGER) AS flight_year, "
    f"CAST(month(flight_date) AS INTEGER) AS flight_month, {MONTHLY_DELAY_AGGS} FROM clean GROUP BY 1, 2, 3"
)
AIRPORT_MONTHLY_DEPARTURES = (
    CLEAN
    + "SELECT origin, CAST(year(flight_date) AS INTEGER) AS flight_year, CAST(month(flight_date) AS INTEGER) "
    "AS flight_month, count(*) AS departures, count(DISTINCT dest) AS destinations, avg(dep_delay) AS avg_dep_delay "
    "FROM clean GROUP BY 1, 2, 3"
)
ROUTE_SUMMARY = (
    CLEAN
    + "SELECT origin, dest, count(*) AS flights, count(DISTINCT carrier_code) AS carriers, avg(air_time) AS "
    "avg_air_time, min(distance) AS min_distance, max(distance) AS max_distance FROM clean GROUP BY 1, 2"
)
TOP_ROUTES_PER_YEAR = (
    CLEAN
    + "SELECT source_year, CAST(rank AS INTEGER) AS rank, origin, dest, flights FROM (SELECT source_year, origin, "
    "dest, count(*) AS flights, row_number() OVER (PARTITION BY source_year ORDER BY count(*) DESC, origin, dest) "
    "AS rank FROM clean GROUP BY 1, 2, 3) WHERE rank <= 10"
)
CARRIER_ONTIME_RANKING = (
    CLEAN
    + "SELECT source_year, carrier_code, flights, on_time_share, CAST(rank() OVER (PARTITION BY source_year "
    "ORDER BY on_time_share DESC) AS INTEGER) AS rank FROM (SELECT source_year, carrier_code, count(*) AS flights, "
    "avg(CASE WHEN dep_delay < 15 THEN 1.0 ELSE 0.0 END) AS on_time_share FROM clean GROUP BY 1, 2)"
)
DEPARTURES_BY_HOUR = (
    CLEAN
    + "SELECT source_year, CAST(substr(dep_time, 1, 2) AS INTEGER) AS dep_hour, count(*) AS flights, "
    "avg(dep_delay) AS avg_dep_delay FROM clean GROUP BY 1, 2"
)
BUSIEST_DAYS = (
    CLEAN
    + "SELECT source_year, CAST(rank AS INTEGER) AS rank, flight_date, flights FROM (SELECT source_year, flight_date, "
    "count(*) AS flights, row_number() OVER (PARTITION BY source_year ORDER BY count(*) DESC, flight_date) AS rank "
    "FROM clean GROUP BY 1, 2) WHERE rank <= 5"
)
WEEKDAY_DELAY_PROFILE = (
    CLEAN
    + "SELECT source_year, CAST(isodow(flight_date) AS INTEGER) AS weekday, "
    f"{MONTHLY_DELAY_AGGS} FROM clean GROUP BY 1, 2"
)
FLIGHT_NUMBER_ROUTES = (
    CLEAN
    + "SELECT source_year, carrier_code, flight_number, count(*) AS flights, count(DISTINCT (origin, dest)) AS routes "
    "FROM clean GROUP BY 1, 2, 3"
)
DELAY_BY_DISTANCE_BAND = (
    CLEAN
    + "SELECT CAST(floor(distance / 500.0) * 500 AS INTEGER) AS band, count(*) AS flights, avg(dep_delay) AS "
    "avg_dep_delay, avg(air_time) AS avg_air_time FROM clean GROUP BY 1"
)
UNKNOWN_CARRIER_CODES = (
    CLEAN
    + "SELECT carrier_code, count(*) AS flights, min(flight_date) AS first_date, max(flight_date) AS last_date "
    f"FROM clean WHERE carrier_code NOT IN (SELECT carrier_code FROM ({CLEAN_CARRIERS})) GROUP BY 1"
)
UNKNOWN_AIRPORT_CODES = (
    CLEAN
    + "SELECT airport_code, count(*) FILTER (WHERE side = 'o') AS as_origin, count(*) FILTER (WHERE side = 'd') "
    "AS as_dest FROM (SELECT origin AS airport_code, 'o' AS side FROM clean UNION ALL SELECT dest, 'd' FROM clean) "
    f"WHERE airport_code NOT IN (SELECT airport_code FROM ({CLEAN_AIRPORTS})) GROUP BY 1"
)
CARRIER_CODES_WITH_MANY_NAMES = (
    "SELECT carrier_code, count(DISTINCT carrier_name) AS names, list_sort(list(DISTINCT carrier_name)) AS all_names "
    f"FROM ({CLEAN_CARRIERS}) GROUP BY 1 HAVING count(*) >= 2"
)
DUPLICATE_AIRPORT_CODES = (
    "SELECT airport_code, count(*) AS rows, list_sort(list(airport_name)) AS names "
    f"FROM ({CLEAN_AIRPORTS}) GROUP BY 1 HAVING count(*) >= 2"
)
LATE_FILED_FLIGHTS = (
    CLEAN
    + "SELECT source_year, CAST(year(flight_date) AS INTEGER) AS flight_year, count(*) AS flights, "
    "min(flight_date) AS first_date, max(flight_date) AS last_date FROM clean "
    "WHERE year(flight_date) <> source_year GROUP BY 1, 2"
)
REPEATED_FLIGHT_ROWS = (
    CLEAN + f"SELECT {NINE}, source_year, count(*) AS copies FROM clean GROUP BY ALL HAVING count(*) >= 2"
)
IMPLAUSIBLE_SPEEDS = (
    CLEAN
    + f"SELECT {NINE}, source_year, mph FROM (SELECT *, CASE WHEN air_time > 0 THEN distance * 60.0 / air_time END "
    "AS mph FROM clean) WHERE mph IS NULL OR mph < 60 OR mph > 700"
)
DISTANCE_CONFLICTS = (
    CLEAN
    + "SELECT origin, dest, list_sort(list(DISTINCT distance)) AS distances, count(*) AS flights FROM clean "
    "GROUP BY 1, 2 HAVING count(DISTINCT distance) >= 2"
)
ENRICHED_FLIGHTS = (
    CLEAN
    + "SELECT n.carrier_code, n.carrier_name, n.flight_date, n.flight_number, n.origin, n.dest, n.dep_time, "
    "n.dep_delay, n.air_time, n.distance, n.source_year, o.city AS origin_city, o.country AS origin_country, "
    f"d.city AS dest_city, d.country AS dest_country FROM ({NAMED}) n "
    f"LEFT JOIN ({CLEAN_AIRPORTS}) o ON n.origin = o.airport_code "
    f"LEFT JOIN ({CLEAN_AIRPORTS}) d ON n.dest = d.airport_code"
)
TYPED_WITH_PREFIX = ", ".join(
    f"{expr} AS t_{name}"
    for expr, name in zip(
        [
            _date("FL_DATE"), "carrier_raw", _num("OP_CARRIER_FL_NUM"), "ORIGIN", "DEST",
            _clock("DEP_TIME"), _num("DEP_DELAY"), _num("AIR_TIME"), _num("DISTANCE"),
        ],
        NINE.split(", "),
    )
)
REJECTED_FLIGHT_ROWS = (
    "SELECT source_file, FL_DATE, carrier_raw, OP_CARRIER_FL_NUM, ORIGIN, DEST, DEP_TIME, DEP_DELAY, AIR_TIME, "
    "DISTANCE, failed_columns FROM (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN t_{c} IS NULL THEN '{c}' END" for c in NINE.split(", "))
    + f"], lambda x: x IS NOT NULL) AS failed_columns FROM (SELECT l.*, {TYPED_WITH_PREFIX} FROM ({RAW_LINES}) l "
    f"WHERE source_file IN ({YEAR_FILES}))) WHERE len(failed_columns) > 0"
)

ALL_LINES_YEAR = "CASE WHEN source_file = '20.csv' THEN 2020 ELSE TRY_CAST(regexp_extract(source_file, '^([0-9]{4})\\.csv$', 1) AS INTEGER) END"
CAUSES = ("CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY")
CAUSE_OUT = ("carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes", "late_aircraft_minutes")
CAUSE_LINES = " UNION ALL ".join(
    f"SELECT source_file, {carrier} AS carrier_code, " + ", ".join(f"{_num(c)} AS {c}" for c in CAUSES) + f" FROM {t}"
    for t, carrier in (("flight_rows", "OP_CARRIER"), ("flight_rows_b", "OP_UNIQUE_CARRIER"))
)
DELAY_CAUSE_TOTALS = (
    f"SELECT {ALL_LINES_YEAR} AS source_year, carrier_code, count(*) AS lines, count(*) FILTER (WHERE "
    + " OR ".join(f"{c} IS NOT NULL" for c in CAUSES)
    + ") AS delayed_lines, "
    + ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {o}" for c, o in zip(CAUSES, CAUSE_OUT))
    + f" FROM ({CAUSE_LINES}) WHERE carrier_code IS NOT NULL GROUP BY 1, 2"
)
CANCELLATIONS_AND_DIVERSIONS = (
    f"SELECT {ALL_LINES_YEAR} AS source_year, OP_CARRIER AS carrier_code, count(*) AS lines, "
    f"count(*) FILTER (WHERE {_num('CANCELLED')} = 1) AS cancelled, "
    f"count(*) FILTER (WHERE {_num('DIVERTED')} = 1) AS diverted, "
    f"count(*) FILTER (WHERE {_num('CANCELLED')} = 1) / CAST(count(*) AS DOUBLE) AS cancel_share "
    "FROM flight_rows WHERE OP_CARRIER IS NOT NULL GROUP BY 1, 2"
)
TAXI_OUT_BY_AIRPORT = (
    f"SELECT source_year, origin, count(*) AS lines, avg(taxi) AS avg_taxi_out, max(taxi) AS max_taxi_out FROM "
    f"(SELECT {ALL_LINES_YEAR} AS source_year, ORIGIN AS origin, {_num('TAXI_OUT')} AS taxi FROM "
    "(SELECT source_file, ORIGIN, TAXI_OUT FROM flight_rows UNION ALL SELECT source_file, ORIGIN, TAXI_OUT FROM "
    "flight_rows_b)) WHERE origin IS NOT NULL AND taxi IS NOT NULL GROUP BY 1, 2"
)
ARRIVAL_DELAY_BY_ROUTE = (
    "SELECT origin, dest, count(*) AS lines, avg(arr) AS avg_arr_delay, avg(CASE WHEN arr >= 15 THEN 1.0 ELSE 0.0 "
    f"END) AS late_share FROM (SELECT ORIGIN AS origin, DEST AS dest, {_num('ARR_DELAY')} AS arr FROM "
    "(SELECT ORIGIN, DEST, ARR_DELAY FROM flight_rows UNION ALL SELECT ORIGIN, DEST, ARR_DELAY FROM flight_rows_b)) "
    "WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr IS NOT NULL GROUP BY 1, 2"
)


def _minutes(n: str) -> str:
    return f"(floor({n} / 100.0) * 60 + (({n} % 100) + 100) % 100)"


DELAY_CONSISTENCY_CHECK = (
    "SELECT source_file, FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, CRS_DEP_TIME, DEP_TIME, DEP_DELAY, "
    "CAST(gap AS INTEGER) AS gap FROM (SELECT *, ((("
    + _minutes("dep") + " - " + _minutes("crs") + " - delay) % 1440) + 1440) % 1440 AS gap FROM "
    f"(SELECT *, {_num('CRS_DEP_TIME')} AS crs, {_num('DEP_TIME')} AS dep, {_num('DEP_DELAY')} AS delay "
    "FROM flight_rows) WHERE crs IS NOT NULL AND dep IS NOT NULL AND delay IS NOT NULL) WHERE gap <> 0"
)

CLEAN_2020 = f"WITH clean AS ({CLEAN_FLIGHTS_WITH_2020}) "
INGESTED_FLIGHTS = CLEAN_FLIGHTS_WITH_2020
HOURLY_DEPARTURES = (
    CLEAN_2020
    + "SELECT origin, CAST(flight_date AS TIMESTAMP) + to_hours(CAST(substr(dep_time, 1, 2) AS INTEGER)) "
    "AS window_start, count(*) AS departures FROM clean GROUP BY 1, 2"
)
RUNNING_CARRIER_DELAYS = (
    CLEAN_2020 + "SELECT carrier_code, count(*) AS flights, avg(dep_delay) AS avg_dep_delay FROM clean GROUP BY 1"
)
LONG_DELAY_ALERTS = (
    CLEAN_2020
    + f"SELECT f.*, c.carrier_name FROM clean f LEFT JOIN ({CLEAN_CARRIERS}) c ON f.carrier_code = c.carrier_code "
    "WHERE f.dep_delay >= 180"
)

# Single operators over whole tables.
RENAMED_CARRIER_COLUMNS = "SELECT Code AS carrier_code, Description AS carrier_name FROM carrier_codes"
KEPT_LONG_LAYOUT_COLUMNS = (
    "SELECT source_file, FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, DEP_TIME, DEP_DELAY, AIR_TIME, "
    "DISTANCE FROM flight_rows"
)
NAMED_AIRPORT_POSITIONS = (
    "SELECT _c1 AS airport_name, _c2 AS city, _c3 AS country, _c4 AS airport_code FROM airport_records"
)
ALIGNED_RAW_LINES = (
    "SELECT source_file, FL_DATE AS flight_date, carrier_raw AS carrier_code, OP_CARRIER_FL_NUM AS flight_number, "
    "ORIGIN AS origin, DEST AS dest, DEP_TIME AS dep_time, DEP_DELAY AS dep_delay, AIR_TIME AS air_time, "
    f"DISTANCE AS distance FROM ({RAW_LINES})"
)
TYPED_RAW_LINES = f"SELECT source_file, {TYPED_COLUMNS} FROM ({RAW_LINES}) l"
COMPLETE_TYPED_LINES = f"SELECT * FROM ({TYPED_RAW_LINES}) WHERE {COMPLETE}"
AIRPORTS_WITHOUT_BAD_VALUES = (
    f"SELECT * FROM ({NAMED_AIRPORT_POSITIONS}) WHERE airport_name <> 'PlÃ¡cido de Castro' AND airport_code <> 'SIA'"
)
FLIGHTS_2019_AFTER_JUNE = CLEAN + f"SELECT {NINE}, source_year FROM clean WHERE source_year = 2019 AND flight_date > DATE '2019-06-30'"
FLIGHTS_2019_AFTER_NOVEMBER_LATE = (
    CLEAN
    + f"SELECT {NINE}, source_year FROM clean WHERE source_year = 2019 AND flight_date > DATE '2019-11-30' "
    "AND dep_time > '23:00'"
)
FLIGHTS_JOINED_ON_CARRIER_CODE = (
    CLEAN + f"SELECT f.*, c.carrier_code AS code, c.carrier_name AS name FROM clean f JOIN ({CLEAN_CARRIERS}) c "
    "ON f.carrier_code = c.carrier_code"
)
DISTINCT_CARRIER_ROWS = "SELECT DISTINCT Code, Description FROM carrier_codes"
FLIGHTS_2019_BY_DEPARTURE_DESC = (
    CLEAN + f"SELECT {NINE}, source_year FROM clean WHERE source_year = 2019 "
    "ORDER BY dep_time DESC, flight_date, carrier_code, flight_number, origin, dest, dep_delay, air_time, distance"
)
RAW_CLOCKS = (
    "(SELECT DISTINCT DEP_TIME AS raw FROM (SELECT DEP_TIME FROM flight_rows UNION ALL "
    "SELECT DEP_TIME FROM flight_rows_b) WHERE DEP_TIME IS NOT NULL)"
)
STRIPPED_CLOCKS = f"SELECT raw, regexp_replace(raw, '\\.0', '', 'g') AS value FROM {RAW_CLOCKS}"
PADDED_CLOCKS = f"SELECT raw, lpad(regexp_replace(raw, '\\.0', '', 'g'), 4, '0') AS value FROM {RAW_CLOCKS}"
FORMATTED_CLOCKS = (
    "SELECT raw, strftime(try_strptime(lpad(regexp_replace(raw, '\\.0', '', 'g'), 4, '0'), '%H%M'), '%H:%M') "
    f"AS value FROM {RAW_CLOCKS}"
)
CARRIER_CODES_AS_TEXT = (
    "SELECT DISTINCT raw, raw AS value FROM (SELECT OP_CARRIER AS raw FROM flight_rows UNION ALL "
    "SELECT OP_UNIQUE_CARRIER FROM flight_rows_b) WHERE raw IS NOT NULL"
)
CARRIER_LIST_TEXT = "SELECT Code, Description FROM carrier_codes"

# Route network: breadth-first hops and connected components by recursive search.
MIN_HOPS_FROM_BUSIEST_ORIGIN = (
    "WITH RECURSIVE clean AS (" + CLEAN_FLIGHTS + "), "
    "edges AS (SELECT DISTINCT origin AS src, dest AS dst FROM clean), "
    "start AS (SELECT origin FROM clean GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1), "
    "bfs(node, hops) AS (SELECT origin, 0 FROM start UNION "
    "SELECT e.dst, b.hops + 1 FROM bfs b JOIN edges e ON e.src = b.node WHERE b.hops < 64) "
    "SELECT node AS airport_code, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node"
)
ROUTE_NETWORK_COMPONENTS = (
    "WITH RECURSIVE clean AS (" + CLEAN_FLIGHTS + "), "
    "links AS (SELECT DISTINCT origin AS a, dest AS b FROM clean UNION SELECT DISTINCT dest, origin FROM clean), "
    "reach(node, member) AS (SELECT a, a FROM links UNION SELECT l.b, r.member FROM reach r JOIN links l ON l.a = r.node), "
    "labels AS (SELECT node, min(member) AS component FROM reach GROUP BY node) "
    "SELECT node AS airport_code, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels"
)

ROUTE_DELAY_PERCENTILES = (
    CLEAN
    + "SELECT origin, dest, n AS flights, "
    "CAST(max(CASE WHEN rn = ceil(0.5 * n) THEN dep_delay END) AS INTEGER) AS p50_delay, "
    "CAST(max(CASE WHEN rn = ceil(0.9 * n) THEN dep_delay END) AS INTEGER) AS p90_delay FROM "
    "(SELECT origin, dest, dep_delay, row_number() OVER (PARTITION BY origin, dest ORDER BY dep_delay) AS rn, "
    "count(*) OVER (PARTITION BY origin, dest) AS n FROM clean) GROUP BY origin, dest, n"
)


def _null_counts(table: str) -> str:
    return (
        f'UNPIVOT (SELECT source_file, count(*) AS "#lines", count(COLUMNS(* EXCLUDE (source_file))) '
        f'FROM {table} GROUP BY source_file) '
        f'ON COLUMNS(* EXCLUDE (source_file, "#lines")) INTO NAME column_name VALUE non_null'
    )


NULL_PROFILE_BY_FILE = (
    'SELECT source_file, column_name, "#lines" AS lines, "#lines" - non_null AS nulls, '
    '("#lines" - non_null) / "#lines" AS null_share '
    f"FROM ({_null_counts('flight_rows')} UNION ALL {_null_counts('flight_rows_b')})"
)

_HEADER_NAMES = (
    "list_distinct(list_transform(string_split(header_line, ','), "
    "lambda x, i: CASE WHEN x = '' THEN '_c' || (i - 1) ELSE x END))"
)

AUDIT_FLIGHT_HEADERS = (
    f"WITH files AS (SELECT file_name, {_HEADER_NAMES} AS names FROM file_headers WHERE folder = 'flights'), "
    "base AS (SELECT names AS base FROM files ORDER BY file_name COLLATE \"binary\" LIMIT 1) "
    "SELECT file_name, "
    "len(list_filter(base, lambda b: NOT list_contains(names, b))) = 0 "
    "AND len(list_filter(names, lambda n: NOT list_contains(base, n))) = 0 AS matches, "
    "list_sort(list_filter(base, lambda b: NOT list_contains(names, b))) AS missing, "
    "list_sort(list_filter(names, lambda n: NOT list_contains(base, n))) AS extra "
    "FROM files, base"
)

ROUTE_CHANGES_BY_CARRIER = (
    CLEAN
    + ", served AS (SELECT DISTINCT carrier_code, source_year, origin, dest FROM clean) "
    "SELECT s.carrier_code, s.source_year, count(*) AS routes, "
    "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM served p WHERE p.carrier_code = s.carrier_code "
    "AND p.source_year = s.source_year - 1 AND p.origin = s.origin AND p.dest = s.dest)) AS new_routes, "
    "(SELECT count(*) FROM served p WHERE p.carrier_code = s.carrier_code AND p.source_year = s.source_year - 1 "
    "AND NOT EXISTS (SELECT 1 FROM served q WHERE q.carrier_code = p.carrier_code AND q.source_year = s.source_year "
    "AND q.origin = p.origin AND q.dest = p.dest)) AS dropped_routes "
    "FROM served s GROUP BY s.carrier_code, s.source_year"
)

# Airport movements. Moments are minutes since 1970-01-01.
def _minute(clock: str) -> str:
    return f"(CAST(substr({clock}, 1, 2) AS INTEGER) * 60 + CAST(substr({clock}, 4, 2) AS INTEGER))"


MOVES = (
    "WITH lines AS (SELECT {columns}, {arrival} AS arr_time, {delay} AS arr_delay FROM ("
    "SELECT *, OP_CARRIER AS carrier_raw FROM flight_rows UNION ALL BY NAME "
    "SELECT *, OP_UNIQUE_CARRIER AS carrier_raw FROM flight_rows_b) l WHERE source_file IN ({files})), "
    "moves AS (SELECT origin, dest, dep_delay, arr_delay, day + {dep} AS departed, "
    "day + {arr} + CASE WHEN arr_time < dep_time THEN 1440 ELSE 0 END AS arrived "
    "FROM (SELECT *, date_diff('day', DATE '1970-01-01', flight_date) * 1440 AS day FROM lines WHERE {complete}) t) "
).format(
    columns=TYPED_COLUMNS, arrival=_clock("ARR_TIME"), delay=_num("ARR_DELAY"), files=YEAR_FILES,
    dep=_minute("dep_time"), arr=_minute("arr_time"), complete=COMPLETE,
)
AIRPORT_CONNECTIONS = MOVES + (
    "SELECT dest AS airport_code, count(*) AS arrivals, count(*) FILTER (WHERE n > 0) AS connected_arrivals, "
    "CAST(sum(n) AS BIGINT) AS connections FROM (SELECT a.dest, a.id, count(d.departed) AS n "
    "FROM (SELECT *, row_number() OVER () AS id FROM moves WHERE arrived IS NOT NULL) a LEFT JOIN moves d ON d.origin = a.dest "
    "AND d.departed BETWEEN a.arrived + 45 AND a.arrived + 180 AND d.dest <> a.origin GROUP BY a.dest, a.id) GROUP BY dest"
)
INBOUND_DELAY_EFFECT = MOVES + (
    "SELECT origin AS airport_code, count(*) AS departures, avg(inbound) AS avg_inbound_delay, avg(dep_delay) AS avg_dep_delay, "
    "CASE WHEN min(inbound) < max(inbound) AND min(dep_delay) < max(dep_delay) THEN corr(inbound, dep_delay) END AS correlation "
    "FROM (SELECT d.origin, d.id, d.dep_delay, avg(a.arr_delay) AS inbound FROM (SELECT *, row_number() OVER () AS id FROM moves) d "
    "JOIN moves a ON a.dest = d.origin AND a.arr_delay IS NOT NULL AND a.arrived BETWEEN d.departed - 120 AND d.departed "
    "GROUP BY d.origin, d.id, d.dep_delay) GROUP BY origin"
)
CARRIER_STATION_PERIODS = CLEAN + (
    ", served AS (SELECT carrier_code, origin AS airport_code, flight_date FROM clean UNION ALL "
    "SELECT carrier_code, dest, flight_date FROM clean WHERE dest <> origin), "
    "days AS (SELECT carrier_code, airport_code, flight_date, count(*) AS flights FROM served GROUP BY ALL), "
    "marked AS (SELECT *, CASE WHEN flight_date - lag(flight_date) OVER w > 30 THEN 1 ELSE 0 END AS starts FROM days "
    "WINDOW w AS (PARTITION BY carrier_code, airport_code ORDER BY flight_date)), "
    "numbered AS (SELECT *, sum(starts) OVER (PARTITION BY carrier_code, airport_code ORDER BY flight_date) AS period FROM marked) "
    "SELECT carrier_code, airport_code, min(flight_date) AS period_start, max(flight_date) AS period_end, count(*) AS service_days, "
    "CAST(sum(flights) AS BIGINT) AS flights, (SELECT max(flight_date) FROM clean) - max(flight_date) <= 30 AS still_open "
    "FROM numbered GROUP BY carrier_code, airport_code, period"
)
PEAK_FLIGHTS_ALOFT = CLEAN + (
    ", flown AS (SELECT DISTINCT * EXCLUDE (source_year), flight_date + CAST(dep_time AS TIME) AS left_at FROM clean WHERE air_time > 0), "
    "moments AS (SELECT DISTINCT carrier_code, left_at FROM flown), "
    "counted AS (SELECT m.carrier_code, m.left_at, count(*) AS aloft FROM moments m JOIN flown f ON f.carrier_code = m.carrier_code "
    "AND f.left_at <= m.left_at AND f.left_at + f.air_time * INTERVAL 1 MINUTE > m.left_at GROUP BY ALL) "
    "SELECT carrier_code, CAST(year(left_at) AS INT) AS flight_year, aloft AS peak, left_at AS peak_at FROM counted "
    "QUALIFY row_number() OVER (PARTITION BY carrier_code, year(left_at) ORDER BY aloft DESC, left_at) = 1"
)
MONTHLY_REPORT_WITH_2020 = CARRIER_MONTHLY_DELAYS.replace(CLEAN_FLIGHTS, CLEAN_FLIGHTS_WITH_2020)
COMPACTED_FLIGHTS = f"SELECT source_year, count(*) AS flights FROM ({CLEAN_FLIGHTS_WITH_2020}) GROUP BY source_year"
_PLACES = (
    f"(SELECT airport_code, min(ROW(airport_name, city, country)) AS place FROM ({CLEAN_AIRPORTS}) GROUP BY airport_code)"
)
STAR_SCHEMA = CLEAN + (
    f"SELECT f.*, c.carrier_name, o.place[1] AS origin_name, o.place[2] AS origin_city, o.place[3] AS origin_country, "
    f"d.place[1] AS dest_name, d.place[2] AS dest_city, d.place[3] AS dest_country FROM clean f "
    f"LEFT JOIN (SELECT carrier_code, min(carrier_name) AS carrier_name FROM ({CLEAN_CARRIERS}) GROUP BY carrier_code) c "
    f"ON c.carrier_code = f.carrier_code LEFT JOIN {_PLACES} o ON o.airport_code = f.origin "
    f"LEFT JOIN {_PLACES} d ON d.airport_code = f.dest"
)
LANDED_LINES = (
    "WITH lines AS (SELECT source_file, count(*) AS lines FROM (SELECT source_file FROM flight_rows UNION ALL "
    "SELECT source_file FROM flight_rows_b) GROUP BY source_file), "
    f"written AS (SELECT source_year, count(*) AS written FROM ({CLEAN_FLIGHTS_WITH_2020}) GROUP BY source_year), "
    "account AS (SELECT source_file AS file_name, 'flights' AS table_name, lines, coalesce(written, 0) AS written FROM lines "
    "LEFT JOIN written ON source_year = CASE WHEN source_file = '20.csv' THEN 2020 "
    "ELSE CAST(substr(source_file, 1, 4) AS INTEGER) END UNION ALL "
    f"SELECT 'carrier_list.csv', 'carriers', (SELECT count(*) FROM carrier_codes), (SELECT count(*) FROM ({CLEAN_CARRIERS})) "
    "UNION ALL SELECT 'airports.dat', 'airports', (SELECT count(*) FROM airport_records), "
    f"(SELECT count(*) FROM ({CLEAN_AIRPORTS}))) SELECT *, lines - written AS dropped FROM account"
)
