"""Fill-in-the-middle: training texts whose middle is moved to the end.

A text is cut at two token borders, where a token is a word with the white space
before it. Marks show which part follows.

The borders are found on a wavelet matrix over the classes of the text's bytes.
It answers how many bytes of a class come before a position. A token ends where
white space follows a word, so that class counts tokens, and bisection on its
counts finds the n-th border. The count of continuation bytes turns a position
in bytes into one in characters. Each level of the matrix takes one bit a byte
and one running count for every 64 bytes, and all texts of a batch share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Classes of UTF-8 bytes.
CONTINUATION, WORD, GAP, BLANK = range(4)  # GAP is the white space right after a word

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Bytes of text in one matrix, about; a longer text has one of its own.
MATRIX_BYTES = 1 << 23


class WaveletMatrix:
    """Counts of each symbol before any position of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed[: (len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((bit, words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``ends``."""
        at = np.append(ends, 0)  # where the symbol's run starts is followed too
        for bit, words, before, zeros in self.levels:
            part = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[at >> 6] + np.bitwise_count(part)
            at = zeros + ones if symbol >> bit & 1 else at - ones
        return at[:-1] - at[-1]

    def select(self, symbol: int, counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The position in [low, high) at which ``symbol`` occurs for the ``counts``-th time in the sequence."""
        low, high = low.copy(), high.copy()
        while (low + 1 < high).any():
            middle = (low + high) // 2
            reached = self.rank(symbol, middle) >= counts
            high, low = np.where(reached, middle, high), np.where(reached, low, middle)
        return low


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that begin at ``starts``."""
    white = _WHITE[data]
    classes = np.where((data & 0xC0) == 0x80, CONTINUATION, WORD).astype(np.uint8)
    after_word = np.concatenate(([False], ~white[:-1]))[: len(data)]
    after_word[starts] = False
    classes[white] = BLANK
    classes[white & after_word] = GAP
    return classes


def cut_points(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of tokens, and the characters of its prefix and its middle.

    Text i is ``data[offsets[i]:offsets[i + 1]]``. Of n tokens, the smaller of the
    two draws modulo n + 1 are the prefix; the middle ends after the larger.
    """
    starts, ends = offsets[:-1], offsets[1:]
    filled = ends > starts
    matrix = WaveletMatrix(byte_classes(data, starts[filled]), 2)
    gaps = matrix.rank(GAP, offsets)
    tokens = np.diff(gaps) + filled
    points = []
    for taken in np.sort([draw % (tokens + 1) for draw in draws], axis=0):
        border = matrix.select(GAP, gaps[:-1] + taken, starts, np.maximum(ends, starts + 1))
        at = np.where(taken == 0, starts, np.where(taken == tokens, ends, border))
        points.append(at - starts - matrix.rank(CONTINUATION, at) + matrix.rank(CONTINUATION, starts))
    return tokens, points[0], points[1] - points[0]


def _batches(values: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, end, bytes, offsets) for consecutive texts of about ``MATRIX_BYTES`` together; nulls are empty."""
    values = values.cast(pa.large_string()).fill_null("")
    if not len(values):
        return
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, values.offset * 8)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(values):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + MATRIX_BYTES, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def cuts(text: Column, first: Column, second: Column) -> Column:
    """A struct of ``n`` tokens, ``prefix_chars`` and ``middle_chars`` for ``text``, cut by two whole-number draws.

    Null texts count as empty: no tokens and empty parts.
    """

    @F.arrow_udf("struct<n:bigint,prefix_chars:bigint,middle_chars:bigint>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            numbers = [draw.to_numpy(zero_copy_only=False) for draw in draws]
            columns = [np.zeros(len(texts), np.int64) for _ in range(3)]
            for start, end, data, offsets in _batches(texts):
                for column, part in zip(columns, cut_points(data, offsets, [n[start:end] for n in numbers])):
                    column[start:end] = part
            yield pa.StructArray.from_arrays(list(map(pa.array, columns)), ["n", "prefix_chars", "middle_chars"])

    return found(text, first, second)


def draws(key: Column, seed: int = 42) -> list[Column]:
    """Four numbers below 2**32 drawn for ``key``, the same in every run; a null key counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def form(text: Column, choice: Column, order: Column, moved: int = 50, suffix_first: int = 80) -> Column:
    """How a text is written: ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix first).

    ``moved`` percent of the texts get their middle moved, ``suffix_first``
    percent of these with the suffix first. Null and empty texts stay plain, and
    so do those that hold a mark themselves.
    """
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = F.coalesce(text == "", F.lit(True)) | marked | (choice % 100 >= moved)
    return F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")


def rearranged(text: Column, form: Column, prefix_chars: Column, middle_chars: Column) -> Column:
    """``text`` with its parts in the order of ``form``, each after its mark; null gives empty text."""

    def part(start: Column, length: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), length.cast("int"))

    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), prefix_chars))
    suffix = F.concat(F.lit(SUFFIX), part(prefix_chars + middle_chars, F.length(text)))
    middle = F.concat(F.lit(MIDDLE), part(prefix_chars, middle_chars))
    moved = F.when(form == "psm", F.concat(prefix, suffix, middle)).when(form == "spm", F.concat(suffix, prefix, middle))
    return F.coalesce(moved, text, F.lit(""))


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` was given."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
