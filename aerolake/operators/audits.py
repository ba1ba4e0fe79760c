"""Checks that return tables: header drift between files and count reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def header_names(header_line: F.Column) -> F.Column:
    """Split a header line at every comma; a blank name at position i becomes ``_c<i>``."""
    return F.transform(
        F.split(header_line, ",", -1),
        lambda name, i: F.when(name == "", F.concat(F.lit("_c"), i.cast("string"))).otherwise(name),
    )


def audit_headers(file_headers: DataFrame, folder: str = "flights") -> DataFrame:
    """Compare each file's set of header names with the first file by binary name order.

    Returns (file_name, matches, missing, extra); order and repeats are ignored,
    case is not. The baseline is found by an aggregate and joined back on the
    folder, so the whole listing never passes through the driver.
    """
    files = file_headers.filter(F.col("folder") == folder).select(
        "folder", "file_name", F.array_distinct(header_names(F.col("header_line"))).alias("names")
    )
    baseline = files.groupBy("folder").agg(F.min_by("names", "file_name").alias("base"))
    joined = files.join(F.broadcast(baseline), "folder")
    missing = F.array_sort(F.array_except("base", "names"))
    extra = F.array_sort(F.array_except("names", "base"))
    return joined.select(
        "file_name",
        ((F.size(missing) == 0) & (F.size(extra) == 0)).alias("matches"),
        missing.alias("missing"),
        extra.alias("extra"),
    )


COUNTS_SCHEMA = T.StructType(
    [T.StructField("source_year", T.IntegerType(), True), T.StructField("n", T.LongType(), False)]
)


def counts_frame(spark: SparkSession, counts: Mapping[int, int]) -> DataFrame:
    """A small (source_year, n) table from per-year counts gathered during a write."""
    return spark.createDataFrame([(int(y), int(n)) for y, n in sorted(counts.items()) if n], COUNTS_SCHEMA)


def reconcile_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Per-year expected against actual row counts, plus a total row (year null).

    ``expected`` and ``actual`` hold (source_year, n). A year missing on one side
    counts 0 there; ``matches`` flags every disagreement, including the total.
    """
    per_year = expected.withColumnRenamed("n", "expected").join(
        actual.withColumnRenamed("n", "actual"), "source_year", "full_outer"
    ).select(
        "source_year",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
    )
    total = per_year.agg(
        F.lit(None).cast("int").alias("source_year"),
        F.coalesce(F.sum("expected"), F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce(F.sum("actual"), F.lit(0)).cast("bigint").alias("actual"),
    )
    return per_year.unionByName(total).withColumn("matches", F.col("expected") == F.col("actual"))
