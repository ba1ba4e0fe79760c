"""Small-memory estimates and reproducible samples of clean flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.specs import CLEAN_NAMES


def approx_distinct_routes(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct directed routes per year and carrier (HyperLogLog++).

    Each group keeps a fixed-size register array whatever its volume, so a
    carrier holding a large share of rows costs no more memory than any other.
    """
    return flights.groupBy("source_year", "carrier_code").agg(
        F.approx_count_distinct(F.struct("origin", "dest"), rsd).alias("routes")
    )


def approx_delay_percentiles(flights: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median, 90th and 99th percentile of departure delay per carrier (GK summaries).

    A summary's rank error is at most ``1 / accuracy`` of the carrier's rows
    (0.1% by default, a tenth of the 1% a report needs). Its size grows with
    ``accuracy``, and every task sends one summary per carrier to the merge, so
    a larger value mostly buys shuffle volume.
    """
    q = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        flights.groupBy("carrier_code")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
        .select(
            "carrier_code",
            "flights",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_routes(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all rows, with their counts.

    Counts are combined inside each task before the shuffle (one pass over the
    flights); the route key space is bounded by airport pairs, so the combined
    table is small. The total is summed from that table, not from the flights.
    """
    routes = flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights")).checkpoint()
    total = routes.agg(F.sum("flights")).first()[0] or 0
    return routes.filter(F.col("flights") >= F.lit(share * total))


def sample_by_line(flights: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each clean row independently with probability ``fraction``.

    The decision hashes the seed with the row's landed file and line position
    (``source_file``, ``line_index``), so repeated rows are drawn separately and
    the same seed gives the same sample however the files are split into tasks.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "source_file", "line_index"), F.lit(1 << 53)) / float(1 << 53)
    return flights.filter(u < F.lit(fraction)).select(*CLEAN_NAMES)
