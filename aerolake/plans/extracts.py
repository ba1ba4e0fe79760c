"""Analyses of the raw extract lines, including the columns silver discards.

These read the landed lines directly (cause delays, taxi times, cancellation
flags, per-column nulls), resolving each column by name in each layout, so a
layout that lacks a column simply contributes no lines to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.parsing import clock_minutes, whole_number
from aerolake.operators import transforms
from aerolake.plans import flights as flight_plan
from aerolake.sources import storage
from aerolake.specs import DEFAULT_OVERRIDE, DELAY_CAUSES, FLIGHT_COLUMNS, FLIGHT_NAMES

CARRIER_ALIASES = ("OP_CARRIER", "OP_UNIQUE_CARRIER")


def _pick(df: DataFrame, aliases: Sequence[str]) -> str | None:
    return next((a for a in aliases if a in df.columns), None)


def raw_lines(
    spark: SparkSession,
    source_dir: str,
    columns: Mapping[str, Sequence[str]],
    override: Mapping[str, int] | None = DEFAULT_OVERRIDE,
    tables: Sequence[str] = (flight_plan.LONG_TABLE, flight_plan.SHORT_TABLE),
) -> DataFrame:
    """Every landed line with ``source_file``, ``source_year`` and the named raw columns.

    ``columns`` maps an output name to the raw aliases it may come from; a layout
    without any alias contributes nulls. All values stay text.
    """
    parts = []
    for table in tables:
        raw = storage.read_table(spark, source_dir, table)
        cols = [F.col("source_file"), flight_plan.source_year("source_file", override).alias("source_year")]
        for name, aliases in columns.items():
            alias = _pick(raw, aliases)
            cols.append((F.col(f"`{alias}`") if alias else F.lit(None).cast("string")).alias(name))
        parts.append(raw.select(*cols))
    return transforms.union_all(parts)


def delay_cause_totals(lines: DataFrame) -> DataFrame:
    """Minutes of arrival delay by cause per year and carrier (lines with a carrier)."""
    parsed = lines.filter(F.col("carrier_code").isNotNull()).select(
        "source_year", "carrier_code", *[whole_number(raw).alias(raw) for raw, _ in DELAY_CAUSES]
    )
    any_cause = F.lit(False)
    for raw, _ in DELAY_CAUSES:
        any_cause = any_cause | F.col(raw).isNotNull()
    return parsed.groupBy("source_year", "carrier_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(any_cause).alias("delayed_lines"),
        *[F.coalesce(F.sum(raw), F.lit(0)).cast("bigint").alias(out) for raw, out in DELAY_CAUSES],
    )


def cancellations_and_diversions(lines: DataFrame) -> DataFrame:
    """Cancelled and diverted lines per year and carrier (long layout carries the flags)."""
    return (
        lines.filter(F.col("carrier_code").isNotNull())
        .groupBy("source_year", "carrier_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(whole_number("CANCELLED") == 1).alias("cancelled"),
            F.count_if(whole_number("DIVERTED") == 1).alias("diverted"),
        )
        .withColumn("cancel_share", F.col("cancelled") / F.col("lines"))
    )


def taxi_out_by_airport(lines: DataFrame) -> DataFrame:
    """Taxi-out minutes per origin and year, skipping lines without origin or taxi time."""
    taxi = whole_number("TAXI_OUT")
    return (
        flight_plan.evaluate_once(lines.select("source_year", F.col("ORIGIN").alias("origin"), taxi.alias("taxi")))
        .filter(F.col("origin").isNotNull() & F.col("taxi").isNotNull())
        .groupBy("source_year", "origin")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("taxi").alias("avg_taxi_out"),
            F.max("taxi").alias("max_taxi_out"),
        )
    )


def arrival_delay_by_route(lines: DataFrame) -> DataFrame:
    """Arrival delay per directed route over lines with origin, destination and delay."""
    return (
        flight_plan.evaluate_once(
            lines.select(
                F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"), whole_number("ARR_DELAY").alias("arr")
            )
        )
        .filter(F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("arr").isNotNull())
        .groupBy("origin", "dest")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("arr").alias("avg_arr_delay"),
            F.avg(F.when(F.col("arr") >= 15, 1.0).otherwise(0.0)).alias("late_share"),
        )
    )


def delay_consistency_check(lines: DataFrame) -> DataFrame:
    """Lines whose departure delay disagrees with scheduled and actual departure times.

    Times are ``hhmm`` whole numbers turned into minutes after midnight; a line is
    inconsistent when actual - scheduled - delay is not a whole number of days.
    """
    # 64 bits: any three 32-bit values can be subtracted.
    crs, dep, delay = (whole_number(c).cast("bigint") for c in ("CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY"))
    shown = [
        "source_file", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY",
    ]
    parsed = flight_plan.evaluate_once(lines.select(*shown, crs.alias("crs"), dep.alias("dep"), delay.alias("delay")))
    gap = F.pmod(clock_minutes(F.col("dep")) - clock_minutes(F.col("crs")) - F.col("delay"), F.lit(1440)).cast("int")
    return parsed.withColumn("gap", gap).filter(F.col("gap") != 0).select(*shown, "gap")


def null_profile_by_file(raw: DataFrame) -> DataFrame:
    """Nulls per raw column of every extract file, one aggregation pass per table."""
    columns = [c for c in raw.columns if c != "source_file"]
    wide = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count(F.col(f"`{c}`")).alias(f"nn{i}") for i, c in enumerate(columns)]
    )
    stacked = wide.select(
        "source_file",
        "lines",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"nn{i}").alias("non_null"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("c"),
    )
    return stacked.select(
        "source_file",
        F.col("c.column_name").alias("column_name"),
        "lines",
        (F.col("lines") - F.col("c.non_null")).alias("nulls"),
        ((F.col("lines") - F.col("c.non_null")) / F.col("lines")).alias("null_share"),
    )


# Candidate types, narrowest first: INT, BIGINT, DOUBLE, BOOLEAN, DATE, else STRING.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _type_code(c: F.Column) -> F.Column:
    """Narrowest candidate a single value fits: 0 INT, 1 BIGINT, 2 DOUBLE, 10 BOOLEAN, 20 DATE, 99 none.

    The numeric candidates nest (an INT text is also BIGINT and DOUBLE text), so a
    column's type is the widest numeric code when all its values are numeric.
    """
    # Casts run only on text already shaped like a number: a failed cast is costly.
    as_long = F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))
    is_long = as_long.isNotNull()
    return (
        F.when(is_long & as_long.between(-(2**31), 2**31 - 1), 0)
        .when(is_long, 1)
        .when(c.rlike(DECIMAL_TEXT) | (c == F.lit("NaN")), 2)
        .when(F.lower(c).isin("true", "false"), 10)
        .when(c.rlike(ISO_DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), 20)
        .otherwise(99)
    )


def infer_column_types(table: DataFrame, table_name: str, exclude: Sequence[str] = ("source_file",)) -> DataFrame:
    """The narrowest type every non-null value of each column parses as, in one pass.

    The table is unpivoted to (column_name, value) pairs, so one small type-code
    expression runs per value; each column then keeps only its smallest and
    largest code, combined inside each task before the shuffle.
    """
    columns = [c for c in table.columns if c not in exclude]
    pairs = table.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    codes = (
        pairs.filter(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.min(_type_code(F.col("value"))).alias("lo"), F.max(_type_code(F.col("value"))).alias("hi"))
    )
    names = table.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    lo, hi = F.col("lo"), F.col("hi")
    inferred = (
        F.when(hi.isNull(), "STRING")
        .when(hi == 0, "INT")
        .when(hi == 1, "BIGINT")
        .when(hi == 2, "DOUBLE")
        .when((lo == 10) & (hi == 10), "BOOLEAN")
        .when((lo == 20) & (hi == 20), "DATE")
        .otherwise("STRING")
    )
    return names.join(codes, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", inferred.alias("inferred_type")
    )


def rejected_lines(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int],
    override: Mapping[str, int] | None = None,
) -> DataFrame:
    """Lines the clean build drops, with the raw fields and the target columns that failed."""
    raw_names = {
        "flight_date": "FL_DATE", "carrier_code": "carrier_raw", "flight_number": "OP_CARRIER_FL_NUM",
        "origin": "ORIGIN", "dest": "DEST", "dep_time": "DEP_TIME", "dep_delay": "DEP_DELAY",
        "air_time": "AIR_TIME", "distance": "DISTANCE",
    }
    failed = F.array_compact(F.array(*[F.when(F.col(t).isNull(), F.lit(t)) for t in FLIGHT_NAMES]))
    parts = []
    for lines in flight_plan.extract_lines(spark, source_dir, years, override):
        found = transforms.resolve_aliases(lines.columns, FLIGHT_COLUMNS)
        raw_cols = [F.col(f"`{found[t]}`").alias(f"raw_{t}") for t in FLIGHT_NAMES]
        typed = [
            (t.parser(F.col(f"`{found[t.name]}`")) if t.parser else F.col(f"`{found[t.name]}`")).alias(t.name)
            for t in FLIGHT_COLUMNS
        ]
        parts.append(
            flight_plan.evaluate_once(lines.select("source_file", *raw_cols, *typed))
            .withColumn("failed_columns", failed)
            .filter(F.size("failed_columns") > 0)
            .select("source_file", *[F.col(f"raw_{t}").alias(raw_names[t]) for t in FLIGHT_NAMES], "failed_columns")
        )
    return transforms.union_all(parts)


REJECTED_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in (
        "source_file", "FL_DATE", "carrier_raw", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
        "DEP_TIME", "DEP_DELAY", "AIR_TIME", "DISTANCE",
    )]
    + [T.StructField("failed_columns", T.ArrayType(T.StringType(), True), True)]
)
