"""The stored flights table: builds, added loads and merged files, each visible as a whole or not at all.

Files lie in ``source_year=Y/generation=G/load=L``. Readers see the highest
generation of each year. A build or a merge writes a new generation, which
appears by one rename, and only then clears the older ones. So whenever a run
stops, every year is complete, and the next run clears what is left over. A load
adds a folder of its own to the year's generation and leaves all other files as
they are; loading again replaces only that folder.

One job may write the table at a time. Any number may read it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.sources import storage
from aerolake.specs import CLEAN_NAMES, FLIGHTS_SCHEMA

PARTITIONS = ("source_year", "generation", "load")

#: Rows also name the load that brought them, which merging keeps.
STORED_SCHEMA = T.StructType(
    [
        *FLIGHTS_SCHEMA,
        T.StructField("written_by", T.StringType(), True),
        T.StructField("generation", T.IntegerType(), True),
        T.StructField("load", T.StringType(), True),
    ]
)
BUILD = "build"
MERGED = "merged"

#: Size of a merged data file, about.
TARGET_BYTES = 128 << 20


def _generations(spark: SparkSession, path: str) -> dict[int, list[int]]:
    """The generations of each year that hold a load, ascending."""
    found: dict[int, list[int]] = {}
    for year in storage.subfolders(spark, path, "source_year="):
        for generation in storage.subfolders(spark, f"{path}/source_year={year}", "generation="):
            if storage.subfolders(spark, f"{path}/source_year={year}/generation={generation}", "load="):
                found.setdefault(int(year), []).append(int(generation))
    return {year: sorted(generations) for year, generations in found.items()}


def _current(generations: dict[int, list[int]]) -> Column:
    """Whether a row belongs to its year's highest generation."""
    years: dict[int, list[int]] = {}
    for year, held in generations.items():
        years.setdefault(held[-1], []).append(year)
    if len(years) == 1:
        return F.col("generation").eqNullSafe(next(iter(years)))
    each = [F.col("source_year").isin(y) & (F.col("generation") == g) for g, y in sorted(years.items())]
    return reduce(lambda a, b: a | b, each, F.lit(False))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows with the columns that say how they were written."""
    return storage.read_parquet(spark, path, STORED_SCHEMA).filter(_current(_generations(spark, path)))


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The stored flights table, read back with its declared schema."""
    return read_stored(spark, path).select(*CLEAN_NAMES)


def _write(rows: DataFrame, path: str, generation: Column, load: str) -> None:
    placed = rows.withColumns({"generation": generation.cast("int"), "load": F.lit(load)})
    storage.write_partitions(placed, path, PARTITIONS)


def _clear(spark: SparkSession, path: str, year: int, generations: Iterable[int]) -> None:
    """Replace generations of a year by nothing."""
    inside = T.StructType([f for f in STORED_SCHEMA if f.name not in ("source_year", "generation")])
    for generation in generations:
        nothing = spark.createDataFrame([], inside).write.mode("overwrite").partitionBy("load")
        nothing.parquet(f"{path}/source_year={year}/generation={generation}")


def write_flights(clean: DataFrame, path: str, years: Sequence[int], written_by: Column | None = None) -> None:
    """Write the clean flights of ``years``, replacing all that the table held of these years.

    Other years' files stay as they are. A requested year that has no rows any
    more is emptied. ``written_by`` may name the file that a row comes from.
    """
    spark = clean.sparkSession
    before = _generations(spark, path)
    generation = 1 + max((held[-1] for held in before.values()), default=0)
    rows = clean.select(*CLEAN_NAMES, (F.lit(BUILD) if written_by is None else written_by).alias("written_by"))
    _write(rows, path, F.lit(generation), BUILD)
    for year in set(years) & set(before):
        _clear(spark, path, year, before[year])


def add_flights(clean: DataFrame, path: str, load: str) -> None:
    """Add clean flights to their years; adding again under the same name replaces what that load added.

    Only where the load's earlier rows were merged with others in the meantime
    is a year written anew.
    """
    spark = clean.sparkSession
    before = _generations(spark, path)
    rows = clean.select(*CLEAN_NAMES).withColumn("written_by", F.lit(load))
    again: list[int] = []
    if before:
        merged = read_stored(spark, path).filter((F.col("load") == MERGED) & (F.col("written_by") == load))
        again = [row["source_year"] for row in merged.select("source_year").distinct().collect()]
    for year in again:
        others = read_stored(spark, path).filter((F.col("source_year") == year) & ~F.col("written_by").eqNullSafe(load))
        both = others.select(*rows.columns).unionByName(rows.filter(F.col("source_year") == year))
        _write(both, path, F.lit(before[year][-1] + 1), MERGED)
        _clear(spark, path, year, before[year])
    generation = F.lit(1)
    for year, held in before.items():
        generation = F.when(F.col("source_year") == year, held[-1]).otherwise(generation)
    _write(rows.filter(~F.col("source_year").isin(again)) if again else rows, path, generation, load)


def _files(spark: SparkSession, path: str, target_bytes: int) -> DataFrame:
    """Per year: its flights, its data files, their bytes, and how many are smaller than half the target."""
    names = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
    each = read_stored(spark, path).select("source_year", *names).groupBy("source_year", "file", "size")
    return each.agg(F.count(F.lit(1)).alias("n")).groupBy("source_year").agg(
        F.sum("n").alias("flights"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.count_if(F.col("size") * 2 < target_bytes).alias("small"),
    )


def _dealt(rows: DataFrame, parts: int) -> DataFrame:
    """Stored rows dealt evenly to ``parts`` partitions by their place in their file.

    A row that is read again goes to the same partition, so no task has to sort its rows first.
    """
    place = F.hash("_metadata.file_path") + F.col("_metadata.row_index")
    part = F.pmod(place, F.lit(parts)).cast("int")
    return rows.withColumn("part", part).repartitionById(parts, F.col("part")).drop("part")


def merge_files(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of every year; returns (source_year, flights, files_before, files_after).

    Afterwards each year holds the same rows, in files of about ``target_bytes``,
    at most one of them smaller than half of that. Years that are so already are
    left alone. Older generations that a stopped run left behind are cleared.
    """
    for year, held in _generations(spark, path).items():
        _clear(spark, path, year, held[:-1])
    before = {row["source_year"]: row for row in _files(spark, path, target_bytes).collect()}
    waiting, most = dict(before), {year: row["files"] for year, row in before.items()}
    while waiting := {year: row for year, row in waiting.items() if row["small"] > 1}:
        generations = _generations(spark, path)
        for year, row in waiting.items():
            # Many small files hold less when merged, so a second pass may need fewer; each pass takes fewer files.
            most[year] = max(1, min(most[year] - 1, round(row["bytes"] / target_bytes)))
            rows = read_stored(spark, path).filter(F.col("source_year") == year).drop("generation", "load")
            _write(_dealt(rows, most[year]), path, F.lit(generations[year][-1] + 1), MERGED)
            _clear(spark, path, year, generations[year])
        after = _files(spark, path, target_bytes).filter(F.col("source_year").isin(list(waiting)))
        waiting = {row["source_year"]: row for row in after.collect()}
    counts = [(year, row["files"]) for year, row in before.items()]
    earlier = spark.createDataFrame(counts, "source_year int, files_before bigint")
    after = _files(spark, path, target_bytes).select("source_year", "flights", F.col("files").alias("files_after"))
    return after.join(earlier, "source_year").select("source_year", "flights", "files_before", "files_after")
