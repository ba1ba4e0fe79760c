"""Column-name-driven DataFrame transforms: projection, filtering, dedup, union.

Each function takes and returns a DataFrame and knows nothing about flights, so
it composes with ``DataFrame.transform``. All of them are plain logical-plan
operators that Catalyst collapses, prunes and pushes down.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.specs import TargetColumn


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*names)


def name_positional(df: DataFrame, positions: Mapping[int, str]) -> DataFrame:
    """Keep only the given zero-based positions of a headerless read, named."""
    return df.select(*[F.col(f"_c{i}").alias(name) for i, name in sorted(positions.items())])


def resolve_aliases(columns: Sequence[str], targets: Sequence[TargetColumn]) -> dict[str, str]:
    """Map each target column to the first of its raw aliases present.

    Raises ``ValueError`` naming every target that has no alias in ``columns``.
    """
    present = set(columns)
    found: dict[str, str] = {}
    missing: list[str] = []
    for target in targets:
        alias = next((a for a in target.aliases if a in present), None)
        if alias is None:
            missing.append(f"{target.name} (expected one of {', '.join(target.aliases)})")
        else:
            found[target.name] = alias
    if missing:
        raise ValueError("no source column for: " + "; ".join(missing))
    return found


def align_layout(
    df: DataFrame,
    targets: Sequence[TargetColumn],
    parse: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project any raw layout onto the target columns by name, in one ``select``.

    With ``parse`` each target is typed by its parser; otherwise the raw text is
    kept under the target name. Columns in ``keep`` pass through unchanged.
    """
    found = resolve_aliases(df.columns, targets)
    cols: list[Column] = []
    for target in targets:
        raw = F.col(f"`{found[target.name]}`")
        value = target.parser(raw) if (parse and target.parser is not None) else raw
        if parse and target.parser is None:
            value = value.cast(target.dtype)
        cols.append(value.alias(target.name))
    return df.select(*[F.col(k) for k in keep], *cols)


def replace_columns(df: DataFrame, mapping: Mapping[str, Column]) -> DataFrame:
    """Overwrite columns with expressions, keeping their positions."""
    return df.withColumns(dict(mapping))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null (or NaN) in any of ``subset`` (all columns if None)."""
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def exclude_values(df: DataFrame, exclusions: Mapping[str, Sequence[str]]) -> DataFrame:
    """Remove rows whose column equals one of its listed values.

    SQL null logic applies: a null in a tested column also removes the row.
    """
    cond = reduce(
        lambda acc, item: acc & ~F.col(item[0]).isin(list(item[1])),
        exclusions.items(),
        F.lit(True),
    )
    return df.filter(cond)


def filter_after_date(df: DataFrame, date_col: str, after: str) -> DataFrame:
    """Keep rows strictly after a date given as ``'YYYY-MM-DD'`` text."""
    return df.filter(F.col(date_col) > F.lit(after).cast("date"))


def filter_date_and_time(
    df: DataFrame, date_col: str, after_date: str, time_col: str, after_time: str
) -> DataFrame:
    """Keep rows strictly after a date and, independently, strictly after a clock time.

    The time is compared as zero-padded ``'HH:MM'`` text, so ``'23:00'`` itself is excluded.
    """
    return df.filter(
        (F.col(date_col) > F.lit(after_date).cast("date")) & (F.col(time_col) > F.lit(after_time))
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates (partial and final hash aggregate)."""
    return df.dropDuplicates()


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def sort_desc(df: DataFrame, column: str, *tiebreak: str) -> DataFrame:
    """Sort by one column descending (nulls last), then by tie-breakers ascending."""
    return df.orderBy(F.col(column).desc_nulls_last(), *[F.col(c).asc() for c in tiebreak])


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows; no order is promised."""
    return df.limit(n)
