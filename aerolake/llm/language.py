"""Language of a text, in two steps: its family, then the language within the family.

Both steps are one-versus-one linear support vector machines on the frequencies
of letter trigrams, hashed to buckets. Close languages are told apart by a machine
of their own, which need not spend weights on the easy differences. Languages are
those of the labelled texts; ``FAMILIES`` only groups them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm import runs
from aerolake.llm.sparse import SparseRows, minimise

#: Language codes by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
BUCKET_BITS = 16
#: Frequencies are small; machines see them times this.
SCALE = 100.0


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, each text's first one, and how many it has.

    Case doesn't count, and everything but letters counts as a blank.
    """
    points, offsets = runs.code_points(texts)
    letter = runs.classes()[points] == runs.LETTER
    small = np.where(letter, runs.lower_case()[points], 32).astype(np.uint64)
    around = small << np.uint64(16)
    around[1:] |= small[:-1] << np.uint64(32)
    around[:-1] |= small[1:]
    at = np.flatnonzero(letter)
    firsts = np.searchsorted(at, offsets)
    return (runs.mix(around[at]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), firsts[:-1], np.diff(firsts)


@dataclass
class LanguageModel:
    """One column of ``weights`` and one bias per machine; ``pairs`` says which two classes each tells apart."""

    languages: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and a score from 0 to 1."""
        bucket, firsts, counts = trigrams(texts)
        margins = np.tile(self.biases, (len(texts), 1))
        full = np.flatnonzero(counts)
        if len(full):
            for column in range(len(self.pairs)):
                sums = np.add.reduceat(self.weights[column][bucket], firsts[full], dtype=np.float64)
                margins[full, column] += SCALE * sums / counts[full]
        names, scores = [], np.zeros(len(texts))
        families: dict[str, list[str]] = {}
        for language in self.languages:
            families.setdefault(family(language), []).append(language)
        for i, text in enumerate(texts):
            if not self.languages or not counts[i] and not any(map(str.isalpha, text)):
                names.append(UNKNOWN)
                continue
            group, sure = self._winner(list(families), margins[i], "family")
            language, also = self._winner(families[group], margins[i], "language")
            names.append(language)
            scores[i] = sure * also
        return names, scores

    def _winner(self, classes: list[str], margins: np.ndarray, level: str) -> tuple[str, float]:
        """The class with most votes of its machines, ties to the larger sum of margins, and how clear its closest vote was."""
        won = {c: [0, 0.0, 1.0] for c in classes}
        for a, b in combinations(classes, 2):
            margin = margins[self.pairs.index((f"{level}:{a}", f"{level}:{b}"))]
            for name, its in ((a, margin), (b, -margin)):
                won[name][0] += its > 0
                won[name][1] += its
                won[name][2] = min(won[name][2], 1 / (1 + np.exp(np.clip(-3 * its, -50, 50))))
        best = max(classes, key=lambda c: won[c][:2])
        return best, won[best][2]


def fit(texts: list[str], languages: list[str], steps: int = 60, penalty: float = 1e-4) -> LanguageModel:
    """Fits one machine for each two families, and for each two languages of a family."""
    columns, values = [], []
    for start, end in runs.slices(texts):
        bucket, firsts, counts = trigrams(texts[start:end])
        for first, count in zip(firsts, counts):
            found, times = np.unique(bucket[first : first + count], return_counts=True)
            columns.append(found)
            values.append(SCALE * times / max(count, 1))
    known = sorted(set(languages))
    families = list(dict.fromkeys(map(family, known)))
    tasks = [("family", a, b) for a, b in combinations(families, 2)]
    tasks += [("language", a, b) for a, b in combinations(known, 2) if family(a) == family(b)]
    names = {"family": np.array([family(x) for x in languages]), "language": np.array(languages)}
    pairs, weights, biases = [], [], []
    for level, a, b in tasks:
        rows = np.flatnonzero(np.isin(names[level], (a, b)))
        data = SparseRows.from_lists([columns[i] for i in rows], [values[i] for i in rows], 1 << BUCKET_BITS)
        side = np.where(names[level][rows] == a, 1.0, -1.0)
        share = 0.5 / np.where(side > 0, (side > 0).sum(), (side < 0).sum())  # both classes weigh the same

        def gradient(at, data=data, side=side, share=share):
            short = np.maximum(0, 1 - side * (data.times(at[:-1]) + at[-1]))
            slope = -2 * side * short * share
            return np.concatenate((data.transposed_times(slope) + penalty * at[:-1], [slope.sum()]))

        at = minimise(gradient, np.zeros((1 << BUCKET_BITS) + 1), steps, rate=0.02)
        pairs.append((f"{level}:{a}", f"{level}:{b}"))
        weights.append(at[:-1].astype(np.float32))
        biases.append(at[-1])
    return LanguageModel(known, pairs, np.array(weights).reshape(len(pairs), 1 << BUCKET_BITS), np.array(biases))


def fit_on(labelled: DataFrame) -> LanguageModel:
    """Fits on all rows of (text, lang), which the driver must be able to hold: pass a bounded sample.

    Rows without a text or a language are left out; with no row left, every
    text is of unknown language.
    """
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang").toArrow()
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``; texts that are null or have no letter are ``und`` with score 0."""

    @F.arrow_udf("lang_pred string, score double")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names: list[str] = []
            scores: list[np.ndarray] = [np.empty(0)]
            for part in runs.texts(batch):
                found, score = model.predict(part)
                names += found
                scores.append(score)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"]
            )

    return identified(text)
