"""Byte-level byte-pair encoding and decoding of whole texts.

A split pattern cuts each text into pieces, and each piece is merged on its own.
The merges of a piece follow a segment tree over its byte positions: every leaf
holds the rank of the pair that starts there, every inner node the smallest rank
below it, so the root names the leftmost pair to merge next. A merge changes two
live neighbours and removes one position, three point updates of logarithmic
cost. Pieces of similar length are merged side by side in numpy, one tree each.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.runs import parts, texts

# The published split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int64(1 << 62)
#: Pieces whose ids are remembered per worker; the memory starts anew when full.
REMEMBERED = 200_000
#: Bytes merged side by side at once, which bounds the trees' memory.
SIDE_BY_SIDE = 1 << 16
#: Bytes of text encoded together.
PART = 1 << 19


class Vocabulary:
    """The tokens of a rank file, and the rank that each pair of tokens merges into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merged = {
            ranks[left] << 32 | ranks[right]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := token[:cut]) in ranks and (right := token[cut:]) in ranks
        }
        self.bits = len(merged).bit_length() + 2
        self.slots = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int64)
        waiting = np.fromiter(merged.keys(), np.int64, len(merged))
        ranks_of = np.fromiter(merged.values(), np.int64, len(merged))
        self.probes = 0
        while len(waiting):  # open addressing: every round places the pairs that find a free slot
            at = self.slot(waiting, self.probes)
            free = self.slots[at] < 0
            self.slots[at[free]] = waiting[free]
            self.values[at[free]] = ranks_of[free]
            left = self.slots[at] != waiting
            self.values[at[~left]] = ranks_of[~left]
            waiting, ranks_of = waiting[left], ranks_of[left]
            self.probes += 1

    def slot(self, pairs: np.ndarray, probe: int) -> np.ndarray:
        spread = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((spread >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each (left, right) merges into; ``NO_PAIR`` where they don't or one is missing (-1)."""
        pairs = np.where((left < 0) | (right < 0), np.int64(-2), left << 32 | right)
        out = np.full(pairs.shape, NO_PAIR, np.int64)
        open_pairs = np.flatnonzero(pairs >= 0)
        for probe in range(self.probes):
            if not len(open_pairs):
                break
            wanted = pairs[open_pairs]
            at = self.slot(wanted, probe)
            held = self.slots[at]
            hit = held == wanted
            out[open_pairs[hit]] = self.values[at[hit]]
            open_pairs = open_pairs[~hit & (held >= 0)]
        return out


def merge_pieces(pieces: list[bytes], width: int, vocabulary: Vocabulary) -> list[bytes]:
    """The encoded ids of non-empty pieces of at most ``width`` bytes each; ``width`` is a power of two."""
    n = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    rows = np.repeat(np.arange(n), lengths)
    columns = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # Positions 1 to width hold the bytes; 0 and width + 1 stand for the ends.
    ids = np.full((n, width + 2), -1, np.int64)
    ids[rows, columns + 1] = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.minimum(np.arange(width + 2) + 1, width + 1), (n, 1))
    before = np.tile(np.maximum(np.arange(width + 2) - 1, 0), (n, 1))
    # Rank and position share a leaf's number, so the smallest one is the leftmost of the lowest rank.
    shift = np.int64(width.bit_length())
    none = NO_PAIR
    tree = np.full((n, 2 * width), none, np.int64)
    ranks = vocabulary.pair_ranks(ids[:, 1:-1].ravel(), ids[:, 2:].ravel()).reshape(n, width)
    tree[:, width:] = np.where(ranks < none, ranks << shift | np.arange(width), none)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    live = np.flatnonzero(tree[:, 1] < none)
    while len(live):
        top = tree[live, 1]
        at = (top & ((np.int64(1) << shift) - 1)) + 1
        gone = after[live, at]
        following, previous = after[live, gone], before[live, at]
        ids[live, at] = merged = top >> shift
        ids[live, gone] = -1
        after[live, at] = following
        before[live, following] = at
        update = np.concatenate((gone, at, previous))
        owner = np.concatenate((live, live, live))
        new = np.concatenate((
            np.full(len(live), none),
            vocabulary.pair_ranks(merged, ids[live, following]),
            vocabulary.pair_ranks(ids[live, previous], merged),
        ))
        inside = update > 0
        update, owner, new = update[inside] - 1, owner[inside], new[inside]
        node = update + width
        tree[owner, node] = np.where(new < none, new << shift | update, none)
        while node[0] > 1:
            node = node >> 1
            tree[owner, node] = np.minimum(tree[owner, 2 * node], tree[owner, 2 * node + 1])
        live = live[tree[live, 1] < none]
    kept = ids >= 0
    encoded = ids[kept].astype("<u4").tobytes()
    ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
    return [encoded[start:end] for start, end in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts to token ids and back, remembering the pieces it has merged."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Merges new pieces, grouped by length so that a group's trees have one size."""
        names = list(pieces)
        data = [piece.encode("utf-8", "replace") for piece in names]
        order = sorted(range(len(data)), key=list(map(len, data)).__getitem__)
        start = 0
        while start < len(order):
            width = 1 << max(1, (len(data[order[start]]) - 1).bit_length())
            end = start + max(1, SIDE_BY_SIDE // width)
            part = [i for i in order[start:end] if len(data[i]) <= width]
            merged = merge_pieces([data[i] for i in part], width, self.vocabulary)
            self.known.update(zip([names[i] for i in part], merged))
            start += len(part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        self.learn({piece for pieces in split for piece in pieces if piece not in known})
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoder(name: str) -> Encoder:
    return Encoder(Vocabulary(read_ranks(SparkFiles.get(name))))


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The token ids of ``text`` as a binary column of little-endian unsigned 32-bit integers.

    ``ranks_path`` is a rank file the driver can read; Spark ships it to the
    executors. Null and empty texts have no tokens. Whole texts are encoded,
    and text that looks like a special token is ordinary text.
    """
    spark.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(name)
        for batch in batches:
            yield pa.array((ids for part in texts(batch, PART) for ids in encoder.encode(part)), pa.binary())

    return ids(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The UTF-8 bytes that a column made by ``encode`` stands for; null stays null."""
    spark.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    @F.arrow_udf("binary")
    def text(encoded: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(name)
        for batch in encoded:
            decoded = (None if x is None else encoder.decode(x) for part in parts(batch, PART) for x in part)
            yield pa.array(decoded, pa.binary())

    return text(ids)
