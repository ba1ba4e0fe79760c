"""The flights fact table: raw yearly extracts to typed, null-free silver rows.

Each extract layout is projected onto the nine target columns by name in a
single ``select`` that Catalyst fuses with the scan, so conforming and cleaning
cost one pipelined, code-generated pass over only the raw columns they need.
The file-name filter becomes an ``In`` predicate on ``source_file`` that the
Parquet scan evaluates, and the year of a row is its file's year.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import transforms
from aerolake.plans.flights_store import add_flights, read_flights, write_flights
from aerolake.sources import landing, storage
from aerolake.specs import (
    CLEAN_NAMES,
    DEFAULT_OVERRIDE,
    DEFAULT_YEARS,
    FLIGHT_COLUMNS,
    FLIGHT_NAMES,
    OVERRIDE_YEARS,
)

LONG_TABLE = "flight_rows"
SHORT_TABLE = "flight_rows_b"
FILE_YEAR_PATTERN = r"^([0-9]{4})\.csv\z"


def raw_extracts(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """The landed lines of both header layouts, all fields text, with ``source_file``."""
    return [
        storage.read_table(spark, source_dir, LONG_TABLE),
        storage.read_table(spark, source_dir, SHORT_TABLE),
    ]


def file_names_for(years: Sequence[int], override: Mapping[str, int] | None = None) -> list[str]:
    """Extract file names that belong to ``years``: ``YYYY.csv`` plus overridden names."""
    override = dict(override or {})
    wanted = set(years)
    names = {f"{y}.csv" for y in wanted if f"{y}.csv" not in override}
    names |= {name for name, year in override.items() if year in wanted}
    return sorted(names)


def source_year(file_col: Column | str = "source_file", override: Mapping[str, int] | None = None) -> Column:
    """The period of a line: its file's override year, else the digits of ``YYYY.csv``."""
    f = F.col(file_col) if isinstance(file_col, str) else file_col
    by_name = F.regexp_extract(f, FILE_YEAR_PATTERN, 1)
    year = F.when(by_name != "", by_name.cast("int"))
    for name, y in sorted((override or {}).items()):
        year = F.when(f == F.lit(name), F.lit(y)).otherwise(year)
    return year.cast("int")


def check_layout(df: DataFrame) -> dict[str, str]:
    """Check an extract's header before any data is read; fail naming missing columns."""
    return transforms.resolve_aliases(df.columns, FLIGHT_COLUMNS)


def conform(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw lines of either layout to the nine typed flight columns; no line is dropped.

    A value that fails to parse becomes null. Columns in ``keep`` pass through first.
    """
    return transforms.align_layout(lines, FLIGHT_COLUMNS, parse=True, keep=keep)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pin computed columns so that each expression is evaluated once per row.

    A filter on parsed columns is otherwise pushed below the projection that
    computes them, and every parser then runs twice: in the filter and again in
    the projection. A filter on a generator's output stays above the generator,
    so passing the row through a one-element ``inline`` keeps one evaluation.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def drop_incomplete(conformed: DataFrame) -> DataFrame:
    """Remove rows with a null in any of the nine flight columns (parsers run once)."""
    return transforms.drop_null_rows(evaluate_once(conformed), FLIGHT_NAMES)


def select_years(
    raw: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    override: Mapping[str, int] | None = None,
    with_line_id: bool = False,
) -> DataFrame:
    """The lines of one layout's extracts that belong to ``years``, with ``source_year``.

    The header is checked first, so a layout missing a required column fails
    before any data is read. With ``with_line_id`` each line also carries
    ``line_index``, a hash of its stored file's name and its position there, which
    identifies a line independently of how Spark splits files.
    """
    check_layout(raw)
    if with_line_id:
        raw = raw.withColumn("line_index", F.xxhash64("_metadata.file_name", "_metadata.row_index"))
    names = file_names_for(years, override)
    return raw.filter(F.col("source_file").isin(names)).withColumn(
        "source_year", source_year("source_file", override)
    )


def extract_lines(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = DEFAULT_YEARS,
    override: Mapping[str, int] | None = None,
    with_line_id: bool = False,
) -> list[DataFrame]:
    """Lines of the extracts of ``years`` per layout table, with ``source_year`` added."""
    return [select_years(raw, years, override, with_line_id) for raw in raw_extracts(spark, source_dir)]


def clean_lines(lines: Sequence[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Conform and clean year-tagged lines of any number of layouts into one table."""
    parts = [
        drop_incomplete(conform(frame, keep=[*keep, "source_year"])).select(*keep, *CLEAN_NAMES)
        for frame in lines
    ]
    return transforms.union_all(parts)


def clean_flights(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = DEFAULT_YEARS,
    override: Mapping[str, int] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The clean flights of ``years``, computed from the landed extract tables (not stored).

    Columns: the nine flight columns and ``source_year``, plus any ``keep`` columns
    (such as ``source_file`` or ``line_index``) in front.
    """
    lines = extract_lines(spark, source_dir, years, override, with_line_id="line_index" in keep)
    return clean_lines(lines, keep)


def build_flights_from_csv(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    years: Sequence[int] = DEFAULT_YEARS,
    override: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the flights table straight from landed ``YYYY.csv`` extracts of any layouts.

    Files are grouped by their ordered header and each group is read in its own
    scan; the rest is the same plan as for the extract tables.
    """
    lines = [select_years(frame, years, override) for frame in landing.read_extracts(spark, landing_dir)]
    write_flights(clean_lines(lines), table_path, years)
    return read_flights(spark, table_path)


def conform_extract(spark: SparkSession, source_dir: str, source_file: str = "2019.csv") -> DataFrame:
    """All lines of one extract, either layout, as the nine typed columns; none dropped."""
    parts = []
    for raw in raw_extracts(spark, source_dir):
        check_layout(raw)
        parts.append(conform(raw.filter(F.col("source_file") == source_file)))
    return transforms.union_all(parts)


def year_counts_observation(years: Sequence[int]) -> tuple[Observation, list[Column]]:
    """Per-year row counters evaluated while a write runs (no extra pass)."""
    obs = Observation("clean_rows_per_year")
    metrics = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col("source_year") == F.lit(y)).alias(f"y{y}") for y in years
    ]
    return obs, metrics


def build_flights(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    years: Sequence[int] = DEFAULT_YEARS,
    override: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the flights table for ``years`` at ``table_path`` and return it as stored."""
    write_flights(clean_flights(spark, source_dir, years, override), table_path, years)
    return read_flights(spark, table_path)


def build_flights_with_override(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    years: Sequence[int] = OVERRIDE_YEARS,
    override: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build over a range that includes files named without a four-digit year."""
    return build_flights(spark, source_dir, table_path, years, override or DEFAULT_OVERRIDE)


def rebuild_year(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    year: int,
    override: Mapping[str, int] | None = None,
) -> DataFrame:
    """Re-run the build for one year, replacing all that the table holds of it.

    Other years' files are not touched, and running again gives the same table.
    """
    write_flights(clean_flights(spark, source_dir, [year], override), table_path, [year])
    return read_flights(spark, table_path)
