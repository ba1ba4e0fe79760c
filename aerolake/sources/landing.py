"""Landed CSV extracts: find each file's header and read files grouped by layout.

Spark's CSV reader applies one header to every file of a scan by position, so
files whose headers differ (new columns, a renamed column or just a different
order) must never share a scan. Each file is read up to its first line to find
its header, and the rest of it is left unread; files with the same
ordered header are then read together, all fields as text, each row tagged with
its file name. Only one small row per file (its name and header) reaches the
driver, to group the paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import transforms
from aerolake.operators.audits import header_names
from aerolake.sources import storage


def source_file() -> Column:
    """The extract's name on each row: its file's, or its folder's for a part file such as ``2014.csv/part-00000.csv``.

    Plain text functions, as a pattern search through the path would cost more than reading the row.
    """
    name = F.col("_metadata.file_name")
    folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    return F.when(name.startswith("part-") & folder.endswith(".csv"), folder).otherwise(name)


def extract_files(spark: SparkSession, landing_dir: str) -> dict[str, str]:
    """The extracts directly in ``landing_dir`` by path, each with a file that starts with its header.

    An extract is a file, or a folder named like one (``2014.csv``) that holds its
    part files. Other folders, such as an archive of earlier versions, aren't read.
    """
    found = {}
    for name, path, folder in storage.folder_entries(spark, landing_dir):
        if not folder:
            found[path] = path
        elif name.endswith(".csv"):
            parts = [part for part_name, part, _ in storage.folder_entries(spark, path) if part_name.startswith("part-")]
            # All parts start with the same header, so one of them is enough.
            found |= {path: part for part in parts[:1]}
    return found


def file_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """(file_path, file_name, header_line) for every extract directly in ``landing_dir``.

    All first lines are found in one job, which reads no file beyond its first line.
    """
    first_lines = [
        spark.read.text(path).limit(1).select(
            F.lit(extract).alias("file_path"),
            F.lit(extract.rsplit("/", 1)[-1]).alias("file_name"),
            F.col("value").alias("header_line"),
        )
        for extract, path in extract_files(spark, landing_dir).items()
    ]
    empty = spark.createDataFrame([], "file_path string, file_name string, header_line string")
    return transforms.union_all(first_lines) if first_lines else empty


def layout_groups(
    spark: SparkSession, landing_dir: str, headers: DataFrame | None = None
) -> dict[tuple[str, ...], list[str]]:
    """Paths of the landed files grouped by their ordered header names.

    ``headers`` may supply (file_path, header_line) from a landing catalogue that
    recorded each file's first line when it arrived; no file is then opened to find its header. Catalogue paths are
    taken relative to ``landing_dir`` by file name.
    """
    if headers is None:
        listing = file_headers(spark, landing_dir).select("file_path", "header_line")
    else:
        base = landing_dir.rstrip("/")
        listing = headers.select(
            F.concat(F.lit(base + "/"), F.element_at(F.split("file_path", "/"), -1)).alias("file_path"),
            "header_line",
        )
    rows = listing.select("file_path", header_names(F.col("header_line")).alias("names")).collect()
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in rows:
        groups.setdefault(tuple(row["names"]), []).append(row["file_path"])
    return {layout: sorted(paths) for layout, paths in groups.items()}


def read_extracts(
    spark: SparkSession, landing_dir: str, sep: str = ",", headers: DataFrame | None = None, **options
) -> list[DataFrame]:
    """One DataFrame per header layout: every field as text, plus ``source_file``.

    ``options`` are passed on to Spark's CSV reader.
    """
    frames = []
    for _, paths in sorted(layout_groups(spark, landing_dir, headers).items()):
        frames.append(storage.read_csv_header(spark, paths, sep=sep, **options).withColumn("source_file", source_file()))
    return frames
