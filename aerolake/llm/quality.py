"""Expected grade of a text by ordinal regression on its hashed words.

A cumulative-link model: one weighted sum of the text's features serves all
grades, and ordered thresholds cut it, so P(grade > j) = sigmoid(sum - threshold j).
Features are the distinct words in lower case, their first letters, the runs of
symbols, words in capitals and words said five times in a row, each hashed to one of 2**36 buckets. The model is fitted on a bounded sample of
graded texts and applied to whole texts in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm import runs
from aerolake.llm.sampling import sample_per_group
from aerolake.llm.sparse import SparseRows, minimise

BUCKET_BITS = 36
#: Letters that stand for a word's stem, so that its endings share a weight.
STEM = 4
REPEATS = 5
#: Scripts without spaces between words stay far below this between two marks.
LONGEST_WORD = 200
CAPITALS, STEMS, AGAIN = (np.uint64(x) for x in (0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x27D4EB2F165667C5))


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and buckets of all features, with repeats."""
    points, offsets = runs.code_points(texts)
    kinds = runs.classes()[points]
    small = runs.lower_case()[points]
    starts, ends = runs.runs(kinds)
    used = (kinds[starts] == runs.LETTER) | (kinds[starts] == runs.SYMBOL)
    starts, ends = starts[used], ends[used]
    changed = np.concatenate(([0], np.cumsum(points != small)))
    capitals = (changed[ends] - changed[starts] == ends - starts) & (ends - starts > 1)
    hashed = runs.hash_runs(small, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    long = (kinds[starts] == runs.LETTER) & (ends - starts > STEM)
    stems = runs.mix(STEMS + runs.hash_runs(small, starts[long], starts[long] + STEM))
    words = np.flatnonzero(kinds[starts] == runs.LETTER)
    first, last = words[: 1 - REPEATS], words[REPEATS - 1 :]
    again = (text[first] == text[last]) & (hashed[first] == hashed[last])
    for i in range(1, REPEATS - 1):
        again &= hashed[words[i : i + len(first)]] == hashed[first]
    again = first[again]
    marks = [np.full(n, runs.mix(np.full(1, mark))[0]) for n, mark in ((capitals.sum(), CAPITALS), (len(again), AGAIN))]
    hashed = np.concatenate((hashed, stems, *marks))
    return np.concatenate((text, text[long], text[capitals], text[again])), hashed >> np.uint64(64 - BUCKET_BITS)


def readable(texts: list[str]) -> np.ndarray:
    """Whether words make up a tenth or more of each text's characters, white space aside.

    Runs of over ``LONGEST_WORD`` letters aren't words. Empty texts, bare numbers and
    strings of marks aren't readable.
    """
    points, offsets = runs.code_points(texts)
    kinds = runs.classes()[points]
    starts, ends = runs.runs(kinds)
    sizes = ends - starts
    text = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(text, sizes * ((kinds[starts] == runs.LETTER) & (sizes <= LONGEST_WORD)), len(texts))
    filled = np.bincount(text, sizes * (kinds[starts] != runs.SPACE), len(texts))
    return (words > 0) & (words >= 0.1 * filled)


def distinct(text: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's feature numbers once, sorted by text."""
    key = np.unique(text.astype(np.uint64) << np.uint64(BUCKET_BITS) | number.astype(np.uint64))
    return (key >> np.uint64(BUCKET_BITS)).astype(np.int64), (key & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


@dataclass
class GradeModel:
    """The weights of some buckets, in ascending order, and ascending thresholds between the grades 0, 1, ..."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str]) -> np.ndarray:
        """P(grade > j) for each text and threshold j; 0 for texts without readable words."""
        text, bucket = features(texts)
        number = np.searchsorted(self.buckets[:-1], bucket)
        known = self.buckets[number] == bucket
        text, number = distinct(text[known], number[known])
        score = np.bincount(text, self.weights[number], len(texts))
        return readable(texts)[:, None] / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit(texts: list[str], grades: np.ndarray, evidence: float = 5.0, steps: int = 100, penalty: float = 1e-4) -> GradeModel:
    """Fits the model on the features that bear on the grade; all others get no weight.

    A feature is used if its texts reach some grade less often than all texts do,
    by ``evidence`` standard errors; words that only chance ties to a grade would
    otherwise add up in long texts. Weights are never positive: a text is good
    unless something tells against it, however short it is.
    """
    columns, owners = [], []
    for start, end in runs.slices(texts):
        text, bucket = distinct(*features(texts[start:end]))
        owners.append(text + start)
        columns.append(bucket)
    row = np.concatenate(owners)
    buckets, column = np.unique(np.concatenate(columns), return_inverse=True)
    texts_with = np.bincount(column)
    telling = np.zeros(len(buckets), bool)
    for level in range(int(grades.max())):
        better = grades > level
        apart = np.bincount(column, (better - better.mean())[row])
        telling |= -apart > evidence * better.std() * np.sqrt(texts_with + 1)
    telling[0] |= not telling.any()  # a model has one weight at least
    kept = telling[column]
    names = np.flatnonzero(telling)
    data = SparseRows(row[kept], np.searchsorted(names, column[kept]), np.ones(kept.sum()), (len(texts), len(names)))
    levels = int(grades.max())
    # Thresholds are the first one and the logarithms of the gaps, so they stay in order.
    start = np.concatenate((np.zeros(len(names)), [-1.0], np.zeros(levels - 1)))

    def thresholds(at):
        return at[len(names)] + np.concatenate(([0.0], np.cumsum(np.exp(at[len(names) + 1 :]))))

    def gradient(at):
        cut = thresholds(at)
        tail = 1 / (1 + np.exp(np.clip(cut - data.times(at[: len(names)])[:, None], -50, 50)))
        # The probability of a grade is the difference of two tails.
        upper = np.column_stack((np.ones(len(texts)), tail))[np.arange(len(texts)), grades]
        lower = np.column_stack((tail, np.zeros(len(texts))))[np.arange(len(texts)), grades]
        chance = np.maximum(upper - lower, 1e-12)
        slope = -(upper * (1 - upper) - lower * (1 - lower)) / chance / len(texts)
        by_cut = np.zeros((len(texts), levels + 2))
        each = np.arange(len(texts))
        by_cut[each, grades] += upper * (1 - upper) / chance / len(texts)
        by_cut[each, grades + 1] -= lower * (1 - lower) / chance / len(texts)
        cuts = by_cut[:, 1:-1].sum(axis=0)
        gaps = np.array([cuts[j:].sum() for j in range(1, levels)]) * np.exp(at[len(names) + 1 :])
        return np.concatenate((data.transposed_times(slope) + penalty * at[: len(names)], [cuts.sum()], gaps))

    most = np.where(np.arange(len(start)) < len(names), 0.0, np.inf)
    at = minimise(gradient, start, steps, rate=0.2, most=most)
    return GradeModel(buckets[names].astype(np.uint64), at[: len(names)], thresholds(at))


def fit_on(graded: DataFrame) -> GradeModel:
    """Fits on all rows of (text, grade), which the driver must be able to hold: pass a bounded sample.

    Null texts count as empty; rows without a grade are left out. Without rows of
    two grades nothing tells texts apart, and all readable ones get the highest grade.
    """
    rows = graded.filter("grade is not null").toArrow()
    grades = rows["grade"].to_numpy().astype(np.int64)
    if len(np.unique(grades)) < 2:
        return GradeModel(np.zeros(1, np.uint64), np.zeros(1), np.full(max(1, grades.max(initial=0)), -50.0))
    return fit([t or "" for t in rows["text"].to_pylist()], grades)


def graded_sample(docs: DataFrame, labels: DataFrame, size: int = 6000) -> DataFrame:
    """(text, grade) of about ``size`` labelled documents, or all if there are fewer, with grades as frequent as among all.

    ``labels`` has (doc_id, quality, toxic). Grade 0 is toxic text, 1 is text of
    low quality and 2 is good text. Toxic text is the lowest grade so that many
    insults can't push a text past its own grade, which would keep each one's weight small.
    """
    rated = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rows = labels.select("doc_id", rated.alias("grade"), F.lit(0).alias("all")).filter("grade is not null")
    chosen = sample_per_group(rows, "all", "doc_id", size).drop("all")
    # The sample's size is bounded, so it can be sent to every scan of the documents.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")


def grade(text: Column, model: GradeModel) -> Column:
    """A struct of ``expected_grade`` and ``tail``, the chance of the highest grade.

    Null and empty texts, and others without readable words, get 0 for both.
    """

    @F.arrow_udf("expected_grade double, tail double")
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            none = np.empty((0, len(model.thresholds)))
            tails = np.concatenate([none, *map(model.tails, runs.texts(batch))])
            yield pa.StructArray.from_arrays(
                [pa.array(tails.sum(axis=1)), pa.array(tails[:, -1].copy())], ["expected_grade", "tail"]
            )

    return graded(text)
