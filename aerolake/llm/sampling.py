"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, group: str, key: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each group, or all of a smaller one, chosen by a hash of ``key``.

    Counts the groups first, then filters, so the large columns are never sorted
    or shuffled. The choice depends on the rows alone, not on how they are split.
    Rows whose group is null are left out.
    """
    counts = rows.filter(F.col(group).isNotNull()).groupBy(group).count().collect()
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key).cast("string")), F.lit(1 << 30))
    chosen = [
        (F.col(group) == F.lit(r[group])) & (place < F.lit(int(min(1.0, per_group / r["count"]) * (1 << 30))))
        for r in counts
    ]
    return rows.filter(reduce(lambda a, b: a | b, chosen, F.lit(False)))
