"""Readers and writers: the only code that touches storage.

Raw extracts are read with every field as text (schema-on-read, parsed later by
``aerolake.functions.parsing``); silver and reporting tables are Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quoting of delimited text: fields may be wrapped in double quotes and a quote
# inside a quoted field is written twice, as most CSV exporters do.
CSV_QUOTING = {"quote": '"', "escape": '"'}

# Reads a quoted empty field as empty text and only an unquoted one as null: no
# field can equal the null marker. By default both are null.
EXACT = {"nullValue": "\x01"}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_csv_header(spark: SparkSession, path: str | Sequence[str], sep: str = ",", **options) -> DataFrame:
    """Headered CSV with every column read as nullable text; a blank header becomes ``_c<i>``.

    ``options`` are further options of Spark's CSV reader, such as ``EXACT``.
    """
    return spark.read.options(header=True, sep=sep, inferSchema=False, **CSV_QUOTING, **options).csv(path)


def read_csv_headerless(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    infer: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Headerless delimited text with positional names ``_c0``, ``_c1``, ...

    Pass ``schema`` in production runs: inference costs a full extra pass.
    """
    reader = spark.read.options(header=False, sep=sep, **CSV_QUOTING)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Headered CSV with column types inferred from the data (an extra full pass)."""
    return spark.read.options(header=True, sep=sep, inferSchema=True, **CSV_QUOTING).csv(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table; an explicit schema skips footer-based inference."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def write_layer(df: DataFrame, root: str, layer: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Replace table ``name`` of ``layer`` (such as ``silver``) under ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{layer}/{name}"
    write_table(df, path, partition_by)
    return path


#: So many folders may one task write at once; only beyond that it sorts its rows by folder.
OPEN_FOLDERS = 32


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes in this block keep a file open per folder, instead of holding a task's rows to sort them."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Dynamic partition overwrite stages the new files. At job commit it deletes
    each written partition and moves the new one into its place, so other
    partitions stay untouched and running again is idempotent. A stop between
    these two steps leaves a partition missing until the next run.
    """
    with unsorted_writes(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )


def folder_entries(spark: SparkSession, path: str) -> list[tuple[str, str, bool]]:
    """(name, path, is a folder) of what lies directly in a folder of any file system; nothing if it doesn't exist.

    Hidden entries, whose names start with ``_`` or ``.``, are left out.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [(s.getPath().getName(), s.getPath().toString(), s.isDirectory()) for s in files.listStatus(folder)]
    return sorted(entry for entry in found if entry[0][0] not in "_.")


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the folders in ``path`` that start with it."""
    return [name[len(prefix) :] for name, _, folder in folder_entries(spark, path) if folder and name.startswith(prefix)]


def write_csv_new(df: DataFrame, path: str, header: bool = False, partition_by: Sequence[str] = ()) -> None:
    """Write comma-separated text to a new folder; fail if ``path`` exists.

    Blanks are kept, quotes inside fields are doubled and nulls become empty fields.
    """
    (
        df.write.mode("errorifexists")
        .partitionBy(*partition_by)
        .options(
            header=header,
            **CSV_QUOTING,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: int) -> DataFrame:
    """Read back headerless CSV written by ``write_csv_new`` with all columns as text.

    Empty fields are null and quoted empty ones are empty text; fields may hold line breaks.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(columns)])
    return (
        spark.read.schema(schema)
        .options(header=False, mode="FAILFAST", multiLine=True, **EXACT, **CSV_QUOTING)
        .csv(path)
    )
