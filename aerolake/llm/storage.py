"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolake.session import fresh_folder


def stored(rows: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Writes ``rows`` once to a new folder on the shared storage and returns the table.

    What made the rows is not run again, whoever reads them and whichever
    executor is lost. ``compression`` may name a codec other than the session's,
    such as ``zstd`` for tables of whole texts.
    """
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
